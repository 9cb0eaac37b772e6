"""Unpivot helpers that let a single scan and aggregation cover many columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenmart.functions.names import column


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per record. Values may be column expressions or literals."""
    structs = [
        F.struct([F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(structs))


def unpivot_columns(
    cols: Sequence[str], name: str = "column_name", value: str = "value"
) -> Column:
    """Return a generator column that emits one row per input column, with its name and its value cast to string."""
    return explode_records(
        {name: col, value: column(col).cast("string")} for col in cols
    )
