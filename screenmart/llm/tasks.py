"""Helpers for running NumPy and Arrow functions on executors in size-bounded chunks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import screenmart
from screenmart.execution import new_scratch_path
from screenmart.llm.arrays import CHUNK_BYTES, chunk_slices
from screenmart.llm.corpus import document_text
from screenmart.sources.folders import Folder

Columns = Mapping[str, np.ndarray | pa.Array | list]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = threading.Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not need to be installed on them."""
    package_dir = Path(screenmart.__file__).parent
    with _SHIP_LOCK:
        # A package imported from an archive has already been distributed via --py-files.
        if spark.sparkContext not in _shipped_contexts and package_dir.is_dir():
            staging_dir = Folder(spark, new_scratch_path(spark, "library"))
            staging_dir.create_bytes("screenmart-tasks.zip", _zip_package(package_dir))
            spark.sparkContext.addPyFile(f"{staging_dir.path}/screenmart-tasks.zip")
            _shipped_contexts.add(spark.sparkContext)


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Apply ``func`` to the document text as an Arrow UDF and return the result as a struct column."""
    to_batch = _make_batch_builder(spark, schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_batch(func(texts[row_slice])).to_struct_array()
                for row_slice in chunk_slices(texts)
            ]
        )

    return F.arrow_udf(process_texts, StructType.fromDDL(schema))(document_text())


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    payload_col: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks with about ``chunk_bytes`` bytes in ``payload_col``. It may return any number of rows."""
    to_batch = _make_batch_builder(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch[payload_col], chunk_bytes):
                yield to_batch(func(batch[row_slice]))

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    group_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller is responsible for bounding the group size."""
    to_batch = _make_batch_builder(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_batch(func(pa.concat_batches(group.to_batches())))]
        )

    return df.groupBy(group_col).applyInArrow(process_group, schema)
