"""Tests for failure handling, restarts, counters and topics in streaming jobs. Malformed records are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from reelrank.functions.text import RATING_MARKER
from reelrank.layouts import APP_LOG, STREAM_SCHEMA, state
from reelrank.session import create_literal_table
from reelrank.sources.log_files import LogFiles
from reelrank.sources.store import Store
from reelrank.sources.topics import FolderTopic, KafkaTopic
from reelrank.streaming import (
    logs,
    statistics,
)
from reelrank.streaming.runner import StreamJob, StreamSettings, read_counters
from tests.support import START, START_SECONDS, records, rows, write_tables


def publish(spark, topic_path: Path, new_records: list[tuple]) -> None:
    create_literal_table(spark, new_records, STREAM_SCHEMA).coalesce(1).write.parquet(
        str(topic_path), mode="append"
    )


def read_counter_totals(spark, output_dir: Path, job) -> dict[str, int]:
    return dict(
        rows(
            read_counters(Store(spark, output_dir), job.__name__)
            .groupBy("counter")
            .sum("n")
        )
    )


def test_log_filter_resumes_from_checkpoint_and_feeds_downstream_job(spark, tmp_path):
    marker = RATING_MARKER
    log_records = records(
        f"a {marker} 1|2|4|5 ", f"b {marker}", None, f"{marker}junk", f"{marker}1|2|4|5"
    )
    settings = StreamSettings(topics={"app_log": FolderTopic(str(tmp_path / "log"))})
    for batch in (log_records[:2], log_records[2:]):
        publish(spark, tmp_path / "log", batch)
        forwarded_df = logs.log_filter_stream(
            spark, tmp_path, tmp_path / "out", stream=settings
        )
    assert rows(forwarded_df) == [
        (0, "1", "1|2|4|5"),
        (3, "junk", "junk"),
        (4, "1", "1|2|4|5"),
    ]
    assert read_counter_totals(spark, tmp_path / "out", logs.log_filter_stream) == {
        "forwarded": 3,
        "empty": 1,
    }

    settings = StreamSettings(
        topics={"rating_feed": FolderTopic(f"{tmp_path}/out/forwarded_ratings.parquet")}
    )
    events_df = logs.parse_rating_events(
        spark, tmp_path, tmp_path / "out", stream=settings
    )
    assert rows(events_df) == [(0, 1, 2, 4.0, 5), (4, 1, 2, 4.0, 5)]
    assert read_counter_totals(spark, tmp_path / "out", logs.parse_rating_events) == {
        "events": 2,
        "malformed": 1,
    }


def test_batches_from_new_checkpoint_are_not_treated_as_duplicates(spark, tmp_path):
    data_dir = write_tables(tmp_path, app_log=records("a"))
    store = Store(spark, tmp_path / "out")
    copy_layout = state("copy", STREAM_SCHEMA)
    for name in ("first", "second"):
        job = StreamJob(name, spark, data_dir, store, StreamSettings(replay_batches=1))
        job.for_each_batch(job.records(APP_LOG), store.table(copy_layout).append)
    assert store.read(copy_layout).count() == 2
    assert read_counters(store, "never_run").isEmpty()


def test_job_with_trigger_interval_reads_rotated_logs_until_stopped(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    settings = StreamSettings(
        topics={"app_log": LogFiles(str(tmp_path / "logs"))},
        interval="200 milliseconds",
    )
    target = FolderTopic(str(tmp_path / "ratings"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            logs.log_filter_stream,
            spark,
            tmp_path,
            tmp_path / "out",
            target=target,
            stream=settings,
        )
        while not (len(spark.streams.active) == 2 or future.done()):
            time.sleep(0.05)
        queries = spark.streams.active
        try:
            for uid in (1, 2):
                (tmp_path / "current.log").write_text(
                    f"INFO started\nINFO {RATING_MARKER}{uid}|2|4|5\n"
                )
                (tmp_path / "current.log").rename(tmp_path / "logs" / f"{uid}.log")
                for query in queries * 2:
                    query.processAllAvailable()
        finally:
            queries[0].stop()
    assert future.result().where("counter = 'forwarded'").count() == 2
    forwarded_rows = rows(spark.read.parquet(target.path))
    assert [value for _, _, value, _ in forwarded_rows] == ["1|2|4|5", "2|2|4|5"]
    assert abs(
        forwarded_rows[0][1].replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=5)


def test_converts_kafka_messages_to_records_with_unique_sequence_numbers(spark):
    sent_at = START.replace(microsecond=123456, tzinfo=UTC)
    messages_df = spark.createDataFrame(
        [(b"caf\xc3\xa9", 0, 5, sent_at), (None, 1, 5, sent_at), (b"x", 0, 6, sent_at)],
        "value binary, partition int, offset long, timestamp timestamp",
    )
    records_df = KafkaTopic.to_records(messages_df)
    assert records_df.dtypes == create_literal_table(spark, [], STREAM_SCHEMA).dtypes
    expected = [(sent_at.replace(tzinfo=None), text) for text in ("café", None, "x")]
    assert [record[1:] for record in rows(records_df)] == expected


def test_ingest_timestamp_is_set_per_batch_and_unchanged_on_rerun(spark, tmp_path):
    data_dir = write_tables(tmp_path, app_log=records("a", None, "a", "b", "c", "d"))

    def run_job() -> list[tuple]:
        result_df = logs.stamp_ingest_time(spark, data_dir, tmp_path / "out")
        return rows(result_df.selectExpr("seq", "value", "double(ingest_ts)"))

    before = time.time()
    ingested_rows = run_job()
    after = time.time()
    timestamps = [timestamp for *_, timestamp in ingested_rows]
    assert [value for _, value, _ in ingested_rows] == ["a", None, "a", "b", "c", "d"]
    assert [before, *timestamps, after] == sorted([before, *timestamps, after]) and len(
        set(timestamps)
    ) == 3
    assert run_job() == ingested_rows


def test_trending_includes_boundary_events_and_reports_late_and_early_events(
    spark, tmp_path
):
    offsets = {1: 300, 2: 301, 3: 0, 4: 0, 5: -86400, 6: -86401}
    feed = records(
        *(f"1|{mid}|4|{START_SECONDS + offset}" for mid, offset in offsets.items()),
        "junk",
        seconds_apart=0,
    )
    job = statistics.stream_trending_movies
    data_dir = write_tables(tmp_path, rating_feed=feed)
    trending_df = job(
        spark, data_dir, tmp_path / "out", stream=StreamSettings(replay_batches=4)
    )
    assert rows(trending_df.groupBy("mid").count()) == [(1, 4), (3, 4), (4, 4), (5, 4)]
    assert read_counter_totals(spark, tmp_path / "out", job) == {
        "events": 6,
        "malformed": 1,
        "too_late": 1,
        "too_early": 1,
    }


def test_forwarding_audit_reconciles_streams_regardless_of_arrival_order(
    spark, tmp_path
):
    def to_timestamp(seconds: float) -> datetime:
        return START + timedelta(seconds=seconds)

    settings = StreamSettings(
        topics={
            name: FolderTopic(str(tmp_path / name))
            for name in ("app_log", "rating_feed")
        }
    )
    publish(spark, tmp_path / "app_log", [(1, to_timestamp(0), f"{RATING_MARKER}a")])
    publish(spark, tmp_path / "rating_feed", [(8, to_timestamp(5000.0019), "b")])
    assert rows(
        logs.stream_forwarding_audit(spark, tmp_path, tmp_path / "out", stream=settings)
    ) == [(1, None, None)]
    publish(
        spark,
        tmp_path / "app_log",
        [
            (2, to_timestamp(5000), f"{RATING_MARKER}b"),
            (3, to_timestamp(5001), f"{RATING_MARKER}b"),
        ],
    )
    publish(spark, tmp_path / "rating_feed", [(7, to_timestamp(600), "a")])
    audit_df = logs.stream_forwarding_audit(
        spark, tmp_path, tmp_path / "out", stream=settings
    )
    assert rows(audit_df) == [(1, 7, 600_000), (2, 8, 1), (3, None, None)]
