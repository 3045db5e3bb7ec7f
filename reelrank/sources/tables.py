"""Published tables, stored as plain files or in an external system so that any consumer can read them."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.layouts import Layout
from reelrank.session import run_concurrently, create_literal_table
from reelrank.sources.folders import Folder

SUPERSEDED = "_superseded"
# Readers load a whole row group into memory, so keep row groups small when a single row can be megabytes.
LONG_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "20",
}

_DRAFTS, _PENDING = "_drafts", "_pending"
_READ_OPTIONS = {
    "json": {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST"},
}


class FileTable:
    """A table whose directory contains only the current snapshot. Concurrent writers are not supported."""

    def __init__(self, root: Folder, layout: Layout, file_format: str):
        self.layout = layout
        self.name = f"{layout.name}.{file_format}"
        self._root = root
        self._format = file_format
        self._own_version: str | None = None

    @property
    def path(self) -> str:
        """The table's directory, or that of the pending snapshot if a swap was interrupted."""
        return f"{self._root.path}/{self._pending() or self.name}"

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return Folder(self._root.spark, self.path).has()

    def version(self) -> str:
        """Return a version string that changes whenever the data changes."""
        return Folder(self._root.spark, self.path).version()

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Return the current rows. The DataFrame becomes unreadable once the table is replaced."""
        if missing_ok and not self.exists():
            return create_literal_table(self._root.spark, [], self.layout.schema)
        options = _READ_OPTIONS.get(self._format, {})
        return self._root.spark.read.load(
            self.path, self._format, self.layout.schema, **options
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`, which may be derived from its current data, and return the stored rows."""
        return replace_tables_atomically(self._root, {self: rows})[0]

    def upsert(self, rows: DataFrame) -> None:
        """Upsert `rows` by key, rewriting the entire table."""
        key_cols = list(self.layout.key)
        unchanged = self.read(missing_ok=True).join(
            rows.select(*key_cols), key_cols, "left_anti"
        )
        self.replace(unchanged.unionByName(conform_to_layout(rows, self.layout)))

    def append(self, rows: DataFrame) -> None:
        """Append `rows` as new files. A single-file table written by another tool is converted to a directory."""
        if Folder(self._root.spark, self.path).is_file():
            self.replace(self.read().union(conform_to_layout(rows, self.layout)))
        else:
            self.save(rows, self.path)

    def save(self, rows: DataFrame, path: str) -> None:
        """Write `rows` in this table's layout. Files have disjoint key ranges, so a lookup only reads one of them."""
        rows = conform_to_layout(rows, self.layout)
        lookup_cols = self.layout.lookup
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true" for column in lookup_cols
        }
        options |= {"parquet.bloom.filter.adaptive.enabled": "true"}
        options |= LONG_ROW_OPTIONS if self.layout.long_rows else {}
        (rows.orderBy(*lookup_cols) if lookup_cols else rows).write.options(
            **options
        ).save(path, self._format, "append")

    def settle(self) -> None:
        """Promote any pending snapshot. The previous one is archived, or deleted if this instance wrote it."""
        if pending_dir := self._pending():
            if (
                Folder(self._root.spark, f"{self._root.path}/{self.name}").version()
                == self._own_version
            ):
                self._root.remove(self.name)
            elif self._root.has(self.name):
                self._root.rename(
                    self.name, pending_dir.replace(_PENDING, SUPERSEDED, 1)
                )
            self._root.rename(pending_dir, self.name)
            self._root.spark.catalog.refreshByPath(self.path)

    def claim(self) -> None:
        """Record that this instance wrote the current version."""
        self._own_version = self.version()

    def _pending(self) -> str | None:
        candidate_paths = (
            f"{_PENDING}/{token}/{self.name}" for token in self._root.names(_PENDING)
        )
        return next(filter(self._root.has, candidate_paths), None)


def replace_tables_atomically(
    root: Folder, snapshots: Mapping[FileTable, DataFrame]
) -> list[DataFrame]:
    """Atomically replace multiple tables under `root` and return their stored rows.

    Unlike Spark's overwrite mode, the old data stays readable until all new data is staged. A single rename commits it.
    """
    token = uuid.uuid4().hex
    staging_dir = f"{_DRAFTS}/{token}"
    pending_dir = f"{_PENDING}/{token}"
    write_tasks = [
        partial(table.save, df, f"{root.path}/{staging_dir}/{table.name}")
        for table, df in snapshots.items()
    ]
    run_concurrently(root.spark, write_tasks)
    for table in snapshots:
        table.settle()
    root.rename(staging_dir, pending_dir)
    for table in snapshots:
        table.settle()
        table.claim()
    root.remove(pending_dir)
    return [table.read() for table in snapshots]


@dataclass(frozen=True)
class Connector:
    """A Spark data source and its options, such as a MongoDB collection or an Elasticsearch index."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)


class ConnectorTable:
    """An input or serving table in an external system.

    Upserts use append mode, so the options must specify the key (`es.mapping.id`, `idFieldList`). The external system
    does not track batch labels or compare row versions, so job state must be stored in files.
    """

    def __init__(self, spark: SparkSession, layout: Layout, connector: Connector):
        if layout.newest:
            raise ValueError(
                f"Table {layout.name} compares versions of its rows and must stay in files"
            )
        self.spark = spark
        self.layout = layout
        self._connector = connector
        self._version = uuid.uuid4().hex

    def exists(self) -> bool:
        """Return whether the table exists and is non-empty."""
        try:
            return not self.read().isEmpty()
        except AnalysisException as error:
            if error.getCondition() not in (
                "PATH_NOT_FOUND",
                "TABLE_OR_VIEW_NOT_FOUND",
            ):
                raise
            return False

    def version(self) -> str:
        """Return a version string that differs on every run, since external changes cannot be detected."""
        return self._version

    def read(self, missing_ok: bool = False) -> DataFrame:
        """Return the current rows. Behavior for a missing table depends on the connector."""
        reader = self.spark.read.options(**self._connector.options)
        return reader.load(format=self._connector.format, schema=self.layout.schema)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the stored rows."""
        self._save(rows, "overwrite")
        return self.read()

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Upsert `rows` (one per key). The write is idempotent."""
        self._save(rows, "append")

    append = upsert

    def _save(self, rows: DataFrame, mode: str) -> None:
        writer = conform_to_layout(rows, self.layout).write
        writer.options(**self._connector.options).save(
            format=self._connector.format, mode=mode
        )


def conform_to_layout(rows: DataFrame, layout: Layout) -> DataFrame:
    """Select the layout's columns in schema order and cast them to their declared types."""
    fields = StructType.fromDDL(layout.schema)
    return rows.selectExpr(
        *(
            f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        )
    )
