"""Tests for joins and rankings on skewed keys."""

import random

import pytest
from pyspark.sql.functions import desc

from reelrank.operators import joins
from reelrank.operators.joins import KeyFilter, lookup_join
from reelrank.operators.ranking import (
    collect_ranked,
    add_global_position,
    running_top_n,
    top_per_group,
    explode_ranked,
)
from tests.support import get_physical_plan, rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: two thirds of rows are duplicates with key 0, and a tenth have unmatched key 99."""
    return spark.range(0, 3000, numPartitions=12).selectExpr(
        "if(id % 3 > 0, 0, if(id % 10 < 3, 99, id % 97)) AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(100).selectExpr("id div 2 AS key", "id AS detail")


def test_broadcasts_lookup_only_when_known_to_be_small(spark, facts, lookup):
    large_lookup = spark.range(10**10).toDF("key")
    skewed_facts = spark.range(3 * joins.MIN_ROWS_PER_SHARD).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    broadcast_plan = get_physical_plan(lookup_join(skewed_facts, lookup, "key"))
    assert "Inner, BuildRight" in broadcast_plan and "_salt" not in broadcast_plan
    assert "Inner, BuildRight" not in get_physical_plan(
        lookup_join(facts, large_lookup, "key")
    )
    salted_plan = get_physical_plan(lookup_join(skewed_facts, large_lookup, "key"))
    assert "Inner, BuildRight" not in salted_plan and "_salt" in salted_plan


def test_small_key_filter_is_pushed_down_to_scan(spark, tmp_path):
    spark.range(50).write.parquet(str(tmp_path / "ids"))
    df = spark.read.parquet(str(tmp_path / "ids"))
    filtered_df = KeyFilter(
        spark.createDataFrame([*[(3,)] * 2000, (7,), (-(2**63),)], "id long"), "id"
    )(df)
    assert "PushedFilters: [In(id" in get_physical_plan(filtered_df) and rows(
        filtered_df
    ) == [(3,), (7,)]
    assert KeyFilter(spark.range(0), "id")(df).isEmpty()


def test_top_per_group_limits_before_shuffle_and_round_trips_through_arrays(spark):
    scored_df = spark.range(100).selectExpr(
        "id % 2 AS uid", "id AS mid", "double(id div 10) AS r"
    )
    top_df = top_per_group(scored_df, ["uid"], [desc("r"), "mid"], 2)
    assert "WindowGroupLimit" in get_physical_plan(top_df).split("Exchange")[1]
    assert rows(explode_ranked(collect_ranked(top_df, ["uid"]), ["uid"])) == [
        (0, 1, 90, 9),
        (0, 2, 92, 9),
        (1, 1, 91, 9),
        (1, 2, 93, 9),
    ]


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df, count = add_global_position(session.range(500), [desc("id")])
    assert count == 500 and rows(numbered_df) == [
        (key, 499 - key) for key in range(500)
    ]


def test_running_top_n_matches_sequential_scan_per_key(spark):
    rng = random.Random(4)
    input_rows = [
        (
            rng.choice([0, 0, 0, 1, seq]),
            seq,
            rng.choices(range(seq + 500), k=rng.randrange(3)),
        )
        for seq in range(2500)
    ]
    top_by_key, expected = {}, []
    for key, seq, items in input_rows:
        top_by_key[key] = sorted(top_by_key.get(key, []) + items, reverse=True)[:4]
        expected.append((seq, top_by_key[key]))
    df = spark.createDataFrame(input_rows, "key long, at long, items array<int>")
    assert rows(running_top_n(df, "key", ["at"], 4).select("at", "top")) == expected
