"""The final state of the streaming rating tables, as batch queries in DuckDB SQL."""

from reelrank.plans.common_sql import CACHE_ENTRIES, EVENTS, rank
from reelrank.plans.scoring_sql import STORED_HISTORY

CURRENT_RATINGS = f"""
SELECT uid, mid, score, ts, seq FROM (FROM {STORED_HISTORY} UNION ALL BY NAME FROM {EVENTS})
QUALIFY row_number() OVER (PARTITION BY uid, mid ORDER BY ts DESC, seq DESC, score DESC) = 1
"""

RECENT_LISTS = f"""
SELECT list_key, {rank("list_key", "seq DESC, place")}, mid, score
FROM (FROM {CACHE_ENTRIES} UNION ALL BY NAME SELECT 'uid:' || uid AS list_key, seq, mid, score FROM {EVENTS})
QUALIFY rank <= 20
"""
