"""Skew-aware joins for data in which one user or movie accounts for a large share of the rows."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from reelrank.session import materialize

MIN_ROWS_PER_SHARD = 500
MAX_PUSHED_IDS = 1000
# An IN list is pushed down to Parquet as a chain of comparisons, and a long chain causes a stack overflow.
IDS_PER_LIST = 64
_BITMAP_WORDS = 1 << 18

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, "HotKeys"]] = WeakKeyDictionary()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large when the size is unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative where broadcasts are switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the session's broadcast threshold."""
    return estimated_bytes(rows) <= broadcast_limit(rows.sparkSession)


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a key column, which have too many rows for one task.

    Attributes:
        shards: (key, _shards): the number of shards for each hot key, or None if there are no hot keys.
        n_rows, n_keys: The total row count and distinct key count, including keys that are not hot.
    """

    key: str
    shards: DataFrame | None = None
    n_rows: int = 0
    n_keys: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        n_partitions: int | None = None,
        min_rows: int | None = None,
    ) -> "HotKeys":
        """Eagerly detect hot keys: those with more rows than one of `n_partitions` evenly sized partitions.

        `n_partitions` defaults to the shuffle partition count. There are fewer hot keys than partitions, so their
        table can be broadcast.
        """
        n_partitions = n_partitions or int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        min_count = min_rows or MIN_ROWS_PER_SHARD
        observation = Observation()
        metrics = (
            F.sum("count").alias("n_rows"),
            count("*").alias("n_keys"),
            F.max("count").alias("most"),
        )
        candidates = materialize(
            rows.groupBy(key)
            .count()
            .observe(observation, *metrics)
            .where(f"count > {min_count}")
        )
        n_rows, n_keys, max_count = (
            observation.get.get(name) or 0 for name in ("n_rows", "n_keys", "most")
        )
        limit = max(min_count, n_rows // n_partitions)
        if max_count <= limit:
            return cls(key, None, n_rows, n_keys)
        shards = candidates.where(f"count > {limit}").selectExpr(
            key, f"int(ceil(count / {limit})) AS _shards"
        )
        return cls(key, broadcast(shards), n_rows, n_keys)

    def mark(self, rows: DataFrame, output_col: str = "_shards") -> DataFrame:
        """Add the shard count of each row's key as `output_col`. Keys that are not hot get 1."""
        if self.shards is None:
            return rows.withColumn(output_col, lit(1))
        return rows.join(
            self.shards.toDF(self.key, output_col), self.key, "left"
        ).fillna(1, output_col)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    counted: DataFrame | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Join possibly skewed `rows` to a `lookup` table that has few rows per value of the numeric join `key`.

    A lookup table that is known to be small is broadcast. Otherwise hot keys are detected and salted across
    several tasks, and only their lookup rows are replicated. The salt comes from the input partition ID,
    which also spreads exact duplicates and is stable across task retries.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
        counted: A DataFrame with the same hot keys that is cheaper to scan than `rows`. Hot keys are cached
            per DataFrame and key, and reused across joins.
        also: Additional equi-join columns.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), [key, *also], how)
    rows, lookup, salt_cols = _salt_join_inputs(
        rows, lookup, get_hot_keys(rows if counted is None else counted, key)
    )
    return rows.join(lookup, [key, *also, *salt_cols], how).drop(*salt_cols)


def shuffled_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join like `lookup_join`, but force a sort-merge join so that neither side is broadcast.

    Spark estimates table size from compressed file sizes and ignores the rows added by `explode`. Building a
    broadcast of a seemingly small table can therefore take a hundred times the estimated memory.
    """
    rows, lookup, salt_cols = _salt_join_inputs(
        rows, lookup, get_hot_keys(rows if counted is None else counted, key)
    )
    return rows.join(lookup.hint("merge"), [key, *salt_cols], how).drop(*salt_cols)


def _salt_join_inputs(
    rows: DataFrame, lookup: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs, salted if there are hot keys, and any salt column to add to the join keys."""
    if hot_keys.shards is None:
        return rows, lookup, []
    salted = hot_keys.mark(rows).selectExpr(
        *rows.columns, "spark_partition_id() % _shards AS _salt"
    )
    replicated = hot_keys.mark(lookup).selectExpr(
        *lookup.columns, "explode(sequence(0, _shards - 1)) AS _salt"
    )
    return salted, replicated, ["_salt"]


def get_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Return the hot keys of a column, cached for the lifetime of the DataFrame."""
    cache = _hot_key_cache.setdefault(rows, {})
    if key not in cache:
        cache[key] = HotKeys.of(rows, key)
    return cache[key]


def bucket_id(key: Column | str, n_buckets: int) -> Column:
    """Return the zero-based hash bucket of a key in a stored table."""
    return pmod(xxhash64(key), lit(n_buckets))


class KeyFilter:
    """Filters any table to the `key` values found in a DataFrame, such as the users of a micro-batch.

    A small key set is pushed down as a predicate, letting the scan skip most of a table that is sorted by the key.
    A larger one is hashed into a fixed-size bitmap, which drops most non-matching rows before the exact join's shuffle.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self._wanted = rows.select(key).dropna().distinct()
        key_hashes = self._wanted.select(key, xxhash64(key)).take(MAX_PUSHED_IDS + 1)
        self._hashes = dict(key_hashes) if len(key_hashes) <= MAX_PUSHED_IDS else None

    def __call__(self, table: DataFrame) -> DataFrame:
        if self._hashes is not None:
            return self.roughly(table)
        if not fits_broadcast(self._wanted):
            table = self.roughly(table)
        return lookup_join(table, self._wanted, self.key, "left_semi").select(
            table.columns
        )

    def roughly(self, table: DataFrame) -> DataFrame:
        """Prefilter the table without shuffling it. The result has all matching rows and may have false positives."""
        if self._hashes is not None:
            return table.where(_is_in(self.key, self._hashes))
        word_index, bit_mask = self._place_in_sieve()
        is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
        return table.join(broadcast(self._sieve), is_set, "left_semi")

    @cached_property
    def _sieve(self) -> DataFrame:
        word_index, bit_mask = self._place_in_sieve()
        return materialize(
            self._wanted.groupBy(word_index.alias("_word")).agg(
                bit_or(bit_mask).alias("_bits")
            )
        )

    def _place_in_sieve(self) -> tuple[Column, Column]:
        hashed = f"xxhash64(try_cast({self.key} AS {self._wanted.dtypes[0][1]}))"
        return expr(f"pmod(shiftright({hashed}, 6), {_BITMAP_WORDS})"), expr(
            f"shiftleft(1L, int({hashed} & 63))"
        )

    def in_buckets(self, column: str, n_buckets: int) -> Column:
        """Return a predicate on a `bucket_id` column that selects the buckets that may contain the keys."""
        if self._hashes is None:
            bucket_ids = self._wanted.select(bucket_id(self.key, n_buckets)).distinct()
            return _is_in(column, [bucket for [bucket] in bucket_ids.collect()])
        return _is_in(
            column, {key_hash % n_buckets for key_hash in self._hashes.values()}
        )


def _is_in(column: str, values: Collection) -> Column:
    values = sorted(values)
    if len(values) > IDS_PER_LIST:
        return _is_in(column, values[: len(values) // 2]) | _is_in(
            column, values[len(values) // 2 :]
        )
    if values and isinstance(values[0], int):
        # Parsing one SQL expression is much faster than passing each literal to the JVM separately.
        return expr(f"{column} IN ({', '.join(f'{value}L' for value in values)})")
    return col(column).isin(values)
