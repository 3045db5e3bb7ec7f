"""A store is a directory of named tables. One job's output store can be the next job's input."""

from collections.abc import Callable, Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from reelrank.layouts import TABLE_SUBSTITUTES, Layout
from reelrank.session import new_temp_path
from reelrank.sources.folders import Folder
from reelrank.sources.state import StateTable
from reelrank.sources.tables import (
    Connector,
    ConnectorTable,
    FileTable,
    conform_to_layout,
    replace_tables_atomically,
)

Table = FileTable | StateTable | ConnectorTable

_STEPS_DIR = "_steps"


class Store:
    """A collection of tables stored at `<root>/<name>.<format>`.

    Args:
        connectors: Maps table names to connectors for external systems.
        substitutes: Maps table names to fresher tables to read instead, e.g. {"ratings": "current_ratings"}.
            See `layouts.TABLE_SUBSTITUTES` for the supported pairs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike,
        file_format: str = "parquet",
        connectors: Mapping[str, Connector] | None = None,
        substitutes: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.file_format = file_format
        self._connectors = connectors or {}
        self._stand_ins = dict(substitutes or {})
        self._folder = Folder(spark, self.root)
        self._tables: dict[Layout, Table] = {}
        for name, substitute in self._stand_ins.items():
            if (name, substitute) not in TABLE_SUBSTITUTES:
                raise ValueError(
                    f"{substitute} cannot stand in for {name}; the choices are {list(TABLE_SUBSTITUTES)}"
                )

    def reading(self, **substitutes: str) -> "Store":
        """Return a copy of this store with additional table `substitutes`."""
        return Store(
            self.spark,
            self.root,
            self.file_format,
            self._connectors,
            self._stand_ins | substitutes,
        )

    def table(self, layout: Layout) -> Table:
        """Return the table for `layout`, even if it has not been written yet."""
        if layout not in self._tables:
            self._tables[layout] = self._open(layout)
        return self._tables[layout]

    def source(self, layout: Layout) -> Table:
        """Return the table that `read` uses for `layout`, after resolving substitutes."""
        return self.table(
            TABLE_SUBSTITUTES.get(
                (layout.name, self._stand_ins.get(layout.name)), layout
            )
        )

    def read(self, layout: Layout, view_name: str | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally registering it as a temp view."""
        source = self.source(layout)
        df = (
            source.read()
            if source.layout == layout
            else conform_to_layout(source.read(), layout)
        )
        if view_name:
            df.createOrReplaceTempView(view_name)
        return df

    def version(self, *layouts: Layout) -> str:
        """Return a version string that changes whenever `read` would return different rows for any of `layouts`."""
        return " ".join(self.source(layout).version() for layout in layouts)

    def publish(self, layout: Layout, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored rows."""
        return self.publish_all({layout: df})[0]

    def publish_all(self, snapshots: Mapping[Layout, DataFrame]) -> list[DataFrame]:
        """Publish multiple tables. The operation is atomic if they are all file tables."""
        tables = {self.table(layout): df for layout, df in snapshots.items()}
        if all(isinstance(table, FileTable) for table in tables):
            published = replace_tables_atomically(self._folder, tables)
        else:
            published = [table.replace(df) for table, df in tables.items()]
        for layout in snapshots:
            self._forget(layout.name)
        return published

    def derived(
        self, layout: Layout, input_version: str, build: Callable[[], DataFrame]
    ) -> Table:
        """Return a table initialized from `build()`, rebuilding it whenever `input_version` changes.

        Upserted and appended rows are preserved until the next rebuild.
        """
        table = self.table(layout)
        if not table.exists():
            self._forget(layout.name)
        self.once(layout.name, input_version, lambda: table.replace(build()))
        return table

    def copy_of(self, source_store: "Store", layout: Layout) -> Table:
        """Return a `derived` copy of a table in `source_store`, or the table itself if both stores resolve to it."""
        source_version = source_store.version(layout)
        if self.table(layout).version() == source_version:
            return self.table(layout)
        return self.derived(layout, source_version, lambda: source_store.read(layout))

    def once(self, step: str, input_version: str, run: Callable[[], object]) -> None:
        """Run a step unless its latest run completed with the same `input_version`."""
        if not self.has_run(step, input_version):
            self._forget(step)
            run()
            self._folder.write(f"{_STEPS_DIR}/{step}", input_version)

    def has_run(self, step: str, input_version: str) -> bool:
        """Return whether the step's latest run completed with `input_version`, in which case `once` skips it."""
        return self._folder.read(f"{_STEPS_DIR}/{step}") == input_version

    def maintain(self) -> None:
        """Compact and vacuum the state tables written by a stream. Called after a micro-batch."""
        for table in self._tables.values():
            if isinstance(table, StateTable):
                table.maintain()

    def _forget(self, step: str) -> None:
        if self._folder.has(f"{_STEPS_DIR}/{step}"):
            self._folder.write(f"{_STEPS_DIR}/{step}")

    def _open(self, layout: Layout) -> Table:
        if layout.name in self._connectors:
            return ConnectorTable(self.spark, layout, self._connectors[layout.name])
        if layout.state:
            return StateTable(
                Folder(self.spark, f"{self.root}/{layout.name}.state"), layout
            )
        return FileTable(self._folder, layout, layout.format or self.file_format)


Location = Store | str | PathLike


def open_store(
    spark: SparkSession, location: Location | None, file_format: str = "parquet"
) -> Store:
    """Open the store at `location`, or a new one in the cluster's shared directory if no location is given."""
    if isinstance(location, Store):
        return location
    return Store(spark, location or new_temp_path(spark), file_format)


def open_stores(
    spark: SparkSession, data_dir: Location, out_dir: Location | None
) -> tuple[Store, Store]:
    """Open a job's input and output stores."""
    return open_store(spark, data_dir), open_store(spark, out_dir)
