"""DuckDB SQL that computes the final tables of `streams` from the full input."""

from tickline.queries.failures_sql import FAILURE_COUNTS
from tickline.queries.shared_sql import (
    DATE_EVENTS_DEDUPLICATED,
    ENRICHED,
    FEED_EVENTS,
    FEED_LABELS,
    RANKED_FEED,
    packed_sql,
)

LANDED_MESSAGES = """
SELECT DISTINCT event_id, id, line, station, tick, arrival_tick,
       CASE WHEN id IS NULL THEN 'no_id' WHEN line IS NULL OR station IS NULL THEN 'no_station'
            WHEN tick IS NULL THEN 'no_tick' ELSE 'accepted' END AS status
FROM event_log
"""

ENRICHED_DEDUPLICATED_EVENTS = f"""
WITH {DATE_EVENTS_DEDUPLICATED}, {ENRICHED}
SELECT id, line, station, tick, rank, dt_min, hour, dow, shift, is_jump FROM enriched
"""

LIVE_PRODUCT_KEYS = f"""
WITH {RANKED_FEED}
SELECT id, min(line) AS line_key, min(station) AS station_first, max(station) AS station_last, count(*) AS n_events,
       max(tick) AS last_tick, arg_max(token, rank) AS last_token
FROM ranked GROUP BY id
"""

LIVE_SEQUENCES = f"WITH {RANKED_FEED}, {packed_sql(64)} SELECT * FROM packed"

STALLED_PRODUCTS = f"""
WITH {RANKED_FEED}, {FEED_LABELS}
SELECT id, line, station, tick AS last_tick, ((SELECT max(tick) FROM feed) - tick) * 6::DOUBLE AS silent_min
FROM ranked LEFT JOIN verdicts USING (id) WHERE response IS NULL
QUALIFY rank = max(rank) OVER (PARTITION BY id) AND silent_min > 1440
"""

SHIFT_LOAD = f"""
WITH {FEED_EVENTS}
SELECT line, station, 60 + 80 * floor((tick - 60) / 80)::BIGINT AS shift_start,
       CASE (shift_start % 240 + 240) % 240 WHEN 60 THEN 'early' WHEN 140 THEN 'late' ELSE 'night' END AS shift,
       count(*) AS n_events, count(DISTINCT id) AS products
FROM feed GROUP BY line, station, shift_start
"""

STATION_YIELD = f"""
WITH {FEED_EVENTS}, {FEED_LABELS}
SELECT line, station, {FAILURE_COUNTS}
FROM (SELECT DISTINCT id, line, station FROM feed) LEFT JOIN verdicts USING (id) GROUP BY line, station
"""
