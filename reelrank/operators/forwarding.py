"""Reconciliation of logged payloads with the records forwarded to the rating stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def match_first_forwarded(
    logged: DataFrame, forwarded: DataFrame, max_lag: int
) -> DataFrame:
    """Return (seq, feed_seq, lag_ms), matching logged records to the first equal payload forwarded within `max_lag`.

    Both inputs have columns (seq, at, value, is_new); `at` and `max_lag` are in microseconds. A row is returned only
    if the logged record or its match is new. This is an as-of join on each payload's distinct timestamps, so a
    payload repeated on both sides causes no join explosion and is partitioned across tasks by time bucket.
    """
    time_bucket = f"floor(at / {max_lag + 1:d})"
    logged_keys = (
        logged.select("value", "at")
        .distinct()
        .selectExpr("*", "NULL AS copy", f"{time_bucket} AS slot")
    )
    candidates = forwarded.groupBy("value", "at").agg(
        expr("struct(at, min(seq) AS seq, min_by(is_new, seq) AS is_new)")
    )
    timeline = logged_keys.union(
        candidates.selectExpr("*", f"explode(array({time_bucket}, {time_bucket} - 1))")
    )
    window_spec = "PARTITION BY value, slot ORDER BY at DESC, copy IS NULL ROWS UNBOUNDED PRECEDING"
    matches = timeline.selectExpr("*", f"min(copy) OVER ({window_spec}) AS next").where(
        f"copy IS NULL AND next.at - at <= {max_lag:d}"
    )
    reconciled = logged.join(matches, ["value", "at"], "left").where(
        "is_new OR next.is_new"
    )
    return reconciled.selectExpr(
        "seq", "next.seq AS feed_seq", "(next.at - at) div 1000 AS lag_ms"
    )
