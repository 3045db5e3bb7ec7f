"""Per-group and global ranking that avoids sending a large group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from reelrank.session import materialize, create_literal_table

SortOrder = Sequence[Column | str]

_ROW_BITS = 33  # `monotonically_increasing_id` stores the partition ID above this many row number bits.
_RUN_LENGTH = 32


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark limits each group to `n` rows in every map task, so a skewed group is small by the time it is shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {n:d}")


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def top_movies_per_group(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the top `n` movies of each group by `r` descending, breaking ties by `mid`."""
    return top_per_group(df, keys, [desc("r"), "mid"], n)


def collect_ranked(
    ranked: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str] = ("mid", "r"),
    array_col: str = "recs",
) -> DataFrame:
    """Collect a top-n result into one row per group, with its `fields` as an array of structs ordered by `rank`."""
    entries = f"collect_list(struct(rank, struct({', '.join(fields)}) AS entry))"
    return ranked.groupBy(*keys).agg(
        expr(f"sort_array({entries}).entry AS {array_col}")
    )


def explode_ranked(
    df: DataFrame, keys: Sequence[str], array_col: str = "recs"
) -> DataFrame:
    """Return one row per array entry with the keys, `rank` and the entry's fields. Inverse of `collect_ranked`."""
    entries = df.selectExpr(*keys, f"posexplode({array_col}) AS (position, entry)")
    return entries.selectExpr(*keys, "position + 1 AS rank", "entry.*")


def add_global_position(df: DataFrame, order: SortOrder) -> tuple[DataFrame, int]:
    """Add each row's zero-based `position` in a total `order` of the whole table. Also return the row count.

    The table is sorted in parallel, and each partition is offset by the row count of the preceding partitions.
    """
    indexed = materialize(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_part", shiftright("_id", _ROW_BITS))
    sizes = sorted(indexed.groupBy("_part").count().collect())
    starts = list(accumulate((size for _, size in sizes), initial=0))
    offsets = [
        (partition, start - (partition << _ROW_BITS))
        for (partition, _), start in zip(sizes, starts)
    ]
    offsets_df = broadcast(
        create_literal_table(df.sparkSession, offsets, "_part bigint, _shift bigint")
    )
    numbered = indexed.join(offsets_df, "_part").selectExpr(
        *df.columns, "_id + _shift AS position"
    )
    return numbered, starts[-1]


def running_top_n(df: DataFrame, key: str, order: SortOrder, n: int) -> DataFrame:
    """Add `top`: the `n` largest elements of the `items` arrays in a key's rows, up to and including the current row.

    A window partitioned by the key would send a hot key to one task. This uses a hierarchical prefix scan instead:
    rows are split into short runs whose aggregates are scanned recursively, so no window spans more than one run.
    The output keeps the `position` column from `add_global_position`.
    """

    def top_n_sql(array_sql: str) -> str:
        return f"slice(sort_array({array_sql}, false), 1, {n:d})"

    def exclusive_scan(level: DataFrame, length: int) -> DataFrame:
        level = level.withColumn("_run", expr(f"position div {_RUN_LENGTH}"))
        window = f"PARTITION BY {key}, _run ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        local_scan = level.withColumn(
            "_earlier", expr(top_n_sql(f"flatten(collect_list(items) OVER ({window}))"))
        )
        if length <= _RUN_LENGTH:
            return local_scan
        runs = level.groupBy(key, "_run").agg(
            expr(top_n_sql("flatten(collect_list(items))")).alias("items")
        )
        run_prefixes = exclusive_scan(
            runs.withColumnRenamed("_run", "position"), -(-length // _RUN_LENGTH)
        )
        run_prefixes = run_prefixes.selectExpr(
            key, "position AS _run", "_earlier AS _carried"
        )
        joined = local_scan.join(run_prefixes, [key, "_run"])
        return joined.withColumn(
            "_earlier", expr(top_n_sql("concat(_carried, _earlier)"))
        )

    scanned = exclusive_scan(*add_global_position(df, [key, *order]))
    return scanned.selectExpr(
        *df.columns, "position", f"{top_n_sql('concat(_earlier, items)')} AS top"
    )
