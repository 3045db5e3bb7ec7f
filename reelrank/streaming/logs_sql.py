"""DuckDB batch queries that reproduce the final output of the streaming log jobs."""

from reelrank.plans.common_sql import ARRIVAL_SECONDS, EVENTS, PARSED_PAYLOADS, PAYLOADS

FORWARDED_PAYLOADS = f"SELECT seq, split_part(value, '|', 1) AS msg_key, value FROM {PAYLOADS} WHERE value != ''"

TYPED_EVENTS = f"SELECT seq, uid, mid, score, ts FROM {EVENTS}"

HOURLY_HEALTH = f"""
SELECT {ARRIVAL_SECONDS} // 3600 * 3600 AS hour_start, count(*) AS n_lines, count(value) AS n_marked,
    count(*) FILTER (value = '') AS n_empty, count(reason) FILTER (value != '') AS n_malformed,
    count(*) FILTER (reason IS NULL) AS n_events, count(*) FILTER (reason IS NULL AND ts < {ARRIVAL_SECONDS} - 3600) AS n_late
FROM {PARSED_PAYLOADS} GROUP BY 1
"""

FIRST_FORWARDS = f"""
SELECT sent.seq, feed.seq AS feed_seq, (epoch_us(feed.arrived_at) - epoch_us(sent.arrived_at)) // 1000 AS lag_ms
FROM {PAYLOADS} sent LEFT JOIN rating_feed feed
    ON feed.value = sent.value AND feed.arrived_at BETWEEN sent.arrived_at AND sent.arrived_at + INTERVAL 600 SECOND
WHERE sent.value != ''
QUALIFY row_number() OVER (PARTITION BY sent.seq ORDER BY feed.arrived_at, feed.seq) = 1
"""
