"""Versioned table storage with write-then-publish commits, so an interrupted job leaves the previous state usable.

Spark writes every change to a new folder. Once all writes have succeeded, a small numbered manifest lists the
folders that now make up a group of tables, and the catalog is updated to point to them::

    <root>/<layer>/<table>/<unique folder>/part-*.parquet
    <root>/<layer>/_releases/<group>/<number>.json

Readers resolve tables only through manifests, so they never see a partially written table or a group that mixes
tables from different runs. Nothing is overwritten or deleted; ``Warehouse.stale_folders`` lists what can be expired.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenmart.execution import new_scratch_path
from screenmart.sources import catalog
from screenmart.sources.folders import Folder
from screenmart.sources.partitions import repartition_for_write

_PARTITION_COLUMN = "partition_label"
_RELEASES_DIR = "_releases"


def _list_partitions(folder: Folder) -> dict[str, int | None]:
    names = [name for name in folder.names() if name.startswith(_PARTITION_COLUMN)]
    return {f"{folder.path}/{name}": int(name.split("=")[1]) for name in names}


class Warehouse:
    """The layers stored under one root folder. Each layer is a catalog namespace, named ``prefix + layer``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.prefix = prefix
        self.file_format = file_format

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder, with a unique namespace prefix."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def namespace(self, layer: str) -> str:
        """Return the layer's catalog namespace."""
        return self.prefix + layer

    def open(self, name: str) -> "Release":
        """Load the latest release of ``layer.group``, or an empty release if none has been published."""
        layer, group = name.split(".")
        manifest_folder = self.root / f"{layer}/{_RELEASES_DIR}/{group}"
        latest_file = manifest_folder.last_name("*.json")
        if latest_file is None:
            return Release(self, name, manifest_folder)
        manifest = json.loads(manifest_folder.read_text(latest_file))
        tables = {
            table: TableFiles(**files) for table, files in manifest["tables"].items()
        }
        return Release(
            self,
            name,
            manifest_folder,
            int(latest_file.removesuffix(".json")),
            tables,
            manifest["notes"],
        )

    def write_table(self, name: str, df: DataFrame, **notes: object) -> DataFrame:
        """Create or replace ``layer.table``, including its schema, and return the stored rows."""
        release = self.open(name)
        stored_df = release.replace(release.group, df)
        release.publish(**notes)
        return stored_df

    def read_table(self, name: str) -> DataFrame:
        """Read a table that forms its own group, such as one created by ``write_table``."""
        return self.open(name).read()

    def sql(self, statement: str, layer: str) -> DataFrame:
        """Run SQL against a layer's latest tables. Table names may be unqualified."""
        for release in self._releases(layer):
            release.register()
            # A streaming file sink adds files without a new release, so the session's cached listing may be stale.
            for table in release.tables:
                self.spark.catalog.refreshTable(f"{self.namespace(layer)}.{table}")
        return catalog.run_sql(self.spark, statement, self.namespace(layer))

    def compact(self, name: str) -> None:
        """Compact each table or partition in a group into a single folder, without changing its rows."""
        release = self.open(name)
        release.compact()
        release.publish(**release.notes)

    def stale_folders(self) -> list[str]:
        """List table folders that no current release references. Expire them only when no job or reader is active."""
        layers = self.root.names()
        releases = [release for layer in layers for release in self._releases(layer)]
        referenced = {
            folder
            for release in releases
            for files in release.tables.values()
            for folder in files.folders
        }
        tables = {
            f"{release.layer}/{table}"
            for release in releases
            for table in release.tables
        }
        all_folders = {
            f"{self.root.path}/{table}/{name}"
            for table in tables
            for name in (self.root / table).names()
        }
        referenced_parents = all_folders & {
            folder.rpartition(f"/{_PARTITION_COLUMN}=")[0] for folder in referenced
        }
        partitions = {
            path
            for folder in referenced_parents
            for path in _list_partitions(Folder(self.spark, folder))
        }
        return sorted((all_folders | partitions) - referenced_parents - referenced)

    def _releases(self, layer: str) -> list["Release"]:
        return [
            self.open(f"{layer}.{group}")
            for group in (self.root / f"{layer}/{_RELEASES_DIR}").names()
        ]


@dataclass(frozen=True)
class TableFiles:
    """A table's schema and a mapping from each of its folders to a partition label (None if unpartitioned)."""

    schema: dict
    folders: dict[str, int | None]


@dataclass
class Release:
    """A consistent snapshot of a group of tables. Changes are not visible to other readers until ``publish``."""

    warehouse: Warehouse
    name: str
    history: Folder
    number: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    @property
    def layer(self) -> str:
        return self.name.split(".")[0]

    @property
    def group(self) -> str:
        return self.name.split(".")[1]

    @property
    def version(self) -> str:
        """The snapshot identifier, which downstream layers can record for lineage."""
        return f"{self.name}@{self.number}"

    def read(
        self, table: str | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partitions. ``table`` defaults to the group name."""
        table = table or self.group
        if table not in self.tables:
            raise LookupError(
                f"{self.layer}.{table} has not been stored in {self.warehouse.root.path}"
            )
        files = self.tables[table]
        folders = [
            path
            for path, label in files.folders.items()
            if partitions is None or label in partitions
        ]
        return self._scan(StructType.fromJson(files.schema), folders)

    def read_or_empty(
        self,
        table: str,
        template_df: DataFrame,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with the schema of ``template_df`` if the table is missing."""
        return (
            self.read(table, partitions)
            if table in self.tables
            else template_df.limit(0)
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table's rows and schema, and return the stored rows."""
        self.tables[table] = TableFiles(
            df.schema.jsonValue(), self._write(table, df, None)
        )
        return self.read(table)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        replacing: Collection[int] = (),
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the appended rows as stored.

        ``partition_expr`` gives each row an integer partition label. Existing partitions listed in ``replacing`` are
        dropped from the release.
        """
        retained_folders = {}
        if table in self.tables:
            files = self.tables[table]
            expected_schema = StructType.fromJson(files.schema).simpleString()
            if df.schema.simpleString() != expected_schema:
                raise ValueError(
                    f"{self.layer}.{table} holds {expected_schema}, not {df.schema.simpleString()}"
                )
            retained_folders = {
                path: label
                for path, label in files.folders.items()
                if label not in replacing
            }
        new_folders = self._write(table, df, partition_expr)
        if not retained_folders and not new_folders:
            # An empty partitioned write produces no data files, but the catalog needs one to point to.
            new_folders = self._write(table, df.limit(0), None)
        self.tables[table] = TableFiles(
            df.schema.jsonValue(), retained_folders | new_folders
        )
        return self._scan(df.schema, list(new_folders))

    def compact(
        self,
        after_release: int = 0,
        tidy: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    ) -> None:
        """Compact the folders written after release number ``after_release`` into one per table or partition.

        ``tidy`` optionally maps table names to functions that filter out obsolete rows during compaction.
        """
        label_in_path = F.regexp_extract(
            "_metadata.file_path", rf"{_PARTITION_COLUMN}=(-?\d+)/[^/]*$", 1
        ).cast("bigint")
        for table, files in list(self.tables.items()):
            table_root = f"{self.warehouse.root.path}/{self.layer}/{table}/"
            paths = (
                path
                for path in files.folders
                if len(files.folders) > 1 and path.startswith(table_root)
            )
            recent_paths = [
                path
                for path in paths
                if int(path.removeprefix(table_root).split("-")[0]) > after_release
            ]
            folder_counts = Counter(files.folders[path] for path in recent_paths)
            paths_to_compact = {
                path for path in recent_paths if folder_counts[files.folders[path]] > 1
            }
            if not paths_to_compact:
                continue
            df = self._scan(StructType.fromJson(files.schema), sorted(paths_to_compact))
            partition_expr = None
            if folder_counts[None] < 2:
                df = df.withColumn(_PARTITION_COLUMN, label_in_path)
                partition_expr = F.col(_PARTITION_COLUMN)
            df = tidy[table](df) if tidy and table in tidy else df
            retained_folders = {
                path: label
                for path, label in files.folders.items()
                if path not in paths_to_compact
            }
            new_folders = self._write(
                table,
                (
                    df
                    if partition_expr is None
                    else repartition_for_write(df, partition_expr)
                ),
                partition_expr,
            )
            self.tables[table] = TableFiles(
                files.schema, retained_folders | new_folders
            )

    def attach(self, table: str, path: str, schema: StructType) -> None:
        """Add existing external files to the release as a table, without copying them."""
        self.tables[table] = TableFiles(
            schema.jsonValue(), {Folder(self.warehouse.spark, path).path: None}
        )

    def new_folder(self, table: str) -> Folder:
        """Return a unique output folder for a write in this release."""
        return (
            self.warehouse.root
            / f"{self.layer}/{table}/{self.number + 1}-{uuid.uuid4().hex[:12]}"
        )

    def commit(self, **notes: object) -> None:
        """Commit this as the group's latest release. Fail if another job has committed since it was opened."""
        manifest = {
            "tables": {table: asdict(files) for table, files in self.tables.items()},
            "notes": notes,
        }
        self.history.create_text(f"{self.number + 1:010}.json", json.dumps(manifest))
        self.number, self.notes = self.number + 1, notes

    def publish(self, **notes: object) -> None:
        """Commit the release and register it in the catalog."""
        self.commit(**notes)
        self.register()

    def register(self) -> None:
        """Sync the catalog with this release, updating entries in place in table creation order.

        Two keys in ``notes`` affect this. ``rekeyed`` names a table that is incompatible with the other tables of
        earlier releases, so it is unregistered until they are updated. ``shown`` maps tables to SQL row filters.
        """
        spark = self.warehouse.spark
        root = self.warehouse.root.path
        file_format = self.warehouse.file_format
        namespace = self.warehouse.namespace(self.layer)
        comment = f"{self.version} in {root}"
        outdated = [
            table
            for table in self.tables
            if catalog.table_comment(spark, f"{namespace}.{table}") != comment
        ]
        if not outdated:
            return
        catalog.ensure_namespace(spark, namespace, f"{root}/{self.layer}")
        if self.notes.get("rekeyed") in outdated:
            catalog.unregister_table(spark, f"{namespace}.{self.notes['rekeyed']}")
        for table in outdated:
            name, files, row_filter = (
                f"{namespace}.{table}",
                self.tables[table],
                self.notes.get("shown", {}).get(table),
            )
            if (
                list(files.folders.values()) == [None]
                and not row_filter
                and catalog.table_kind(spark, name) != "VIEW"
            ):
                (folder,), schema = files.folders, StructType.fromJson(files.schema)
                catalog.register_table(
                    spark, name, folder, schema, file_format, comment
                )
            else:
                relative_paths = ",".join(
                    folder.removeprefix(f"{root}/") for folder in files.folders
                )
                pattern = (
                    f"{root}/{{{relative_paths}}}"
                    if len(files.folders) > 1
                    else next(iter(files.folders))
                )
                catalog.register_view(
                    spark, name, pattern, file_format, comment, row_filter or "true"
                )

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        return self.warehouse.spark.read.load(
            folders, format=self.warehouse.file_format, schema=schema
        )

    def _write(
        self, table: str, df: DataFrame, partition_expr: Column | None
    ) -> dict[str, int | None]:
        folder = self.new_folder(table)
        if partition_expr is None:
            df.write.save(folder.path, self.warehouse.file_format)
            return {folder.path: None}
        df.withColumn(_PARTITION_COLUMN, partition_expr).write.save(
            folder.path, self.warehouse.file_format, partitionBy=_PARTITION_COLUMN
        )
        return _list_partitions(folder)
