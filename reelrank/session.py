"""Spark session setup, the shared scratch directory, and helpers for materializing data and scheduling work."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.sources.folders import Folder

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs milliseconds per expression, in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches reuse more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each stream gets its own class loader, and executors make remote lookups for unknown classes.
    "spark.sql.artifact.isolation.enabled": "false",
}
# Without this, a completed action's shuffle files remain until its plan is garbage-collected.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_spool_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    name: str = "reelrank",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Jobs give the same results in any session, regardless of time zone or ANSI mode."""
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-"))
    return spark.sparkContext.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/reelrank-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` and truncate the lineage with a reliable checkpoint that survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count, observed during materialization."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, count("*").alias("n")))
    return materialized_df, observation.get.get("n", 0)


def spooled(rows: DataFrame, *more: DataFrame) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table, so joins get accurate size statistics and scans can prune it.

    The table is deleted when the application exits, so use this in batch jobs only. DataFrames in `more` are
    appended sequentially, one action each.
    """
    folder = Folder(rows.sparkSession, new_temp_path(rows.sparkSession))
    rows.write.parquet(folder.path, compression="zstd")
    folder.remove_at_exit()
    for extra_df in more:
        extra_df.write.parquet(folder.path, mode="append", compression="zstd")
    spooled_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _spool_paths[spooled_df] = folder.path
    return spooled_df


def delete_spooled_tables(*tables: DataFrame) -> None:
    """Immediately delete tables created by `spooled`, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _spool_paths.pop(table, None):
            parent, _, name = path.rpartition("/")
            Folder(table.sparkSession, parent).remove(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply config defaults for the duration of a `with` block, skipping keys already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows. The optimizer knows its size, and scanning it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent actions concurrently, so that straggler tasks in one do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
