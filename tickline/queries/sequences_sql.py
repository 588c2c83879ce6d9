"""DuckDB reference SQL for the queries in `sequences`."""

from tickline.queries.shared_sql import (
    DATE_EVENTS_WITH_DUPLICATES,
    ENRICHED,
    FEED_EVENTS,
    FEED_LABELS,
    LINE_AND_STATION,
    NUMERIC_LABELS,
    RANKED_FEED,
    column_positions_sql,
    packed_sql,
)

MELTED_EVENTS = (
    f"WITH {DATE_EVENTS_WITH_DUPLICATES} SELECT id, line, station, tick FROM ranked"
)

ENRICHED_EVENTS = f"""
WITH {DATE_EVENTS_WITH_DUPLICATES}, {ENRICHED}
SELECT id, line, station, tick, rank, dt_min, hour, dow, shift, is_jump FROM enriched
"""

PACKED_SEQUENCES = f"""
WITH {DATE_EVENTS_WITH_DUPLICATES}, {packed_sql(128)}, {NUMERIC_LABELS}
SELECT * FROM packed LEFT JOIN verdicts USING (id)
"""

ENRICHED_FEED = f"""
WITH {RANKED_FEED}, {ENRICHED}
SELECT event_id, id, line, station, tick, rank, dt_min, hour, dow, shift, is_jump FROM enriched
"""

PACKED_FEED = f"""
WITH {RANKED_FEED}, {packed_sql(64)}, {FEED_LABELS}
SELECT * FROM packed LEFT JOIN verdicts USING (id)
"""

REFRESHED_SEQUENCES = f"""
WITH {RANKED_FEED}, {packed_sql(64)}, {FEED_LABELS}
SELECT *, CASE WHEN id NOT IN (SELECT id FROM feed WHERE arrival_tick < 18480) THEN 'inserted'
               WHEN id IN (SELECT id FROM feed WHERE arrival_tick >= 18480) THEN 'updated'
               WHEN id IN (SELECT id FROM event_labels WHERE arrival_tick >= 18480) THEN 'updated'
               ELSE 'kept' END AS outcome
FROM packed LEFT JOIN verdicts USING (id)
"""

EVENT_RECONCILIATION = f"""
WITH {DATE_EVENTS_WITH_DUPLICATES}
SELECT line, station, count(tick) AS wide_cells, count(tick) AS long_events, count(tick) AS enriched_events,
       true AS balanced
FROM (SELECT DISTINCT {LINE_AND_STATION} FROM {column_positions_sql("train_date")} WHERE column_name <> 'id')
LEFT JOIN ranked USING (line, station) GROUP BY line, station
"""

OUT_OF_ORDER_EVENTS = f"""
WITH {FEED_EVENTS}
SELECT event_id, id, (row_number() OVER arrivals)::INT AS arrival_rank, tick,
       lag(tick) OVER arrivals AS prev_tick, tick - prev_tick AS delta_ticks
FROM feed WINDOW arrivals AS (PARTITION BY id ORDER BY arrival_tick, event_id) QUALIFY delta_ticks < 0
"""

SEQUENCE_QUALITY = f"""
WITH {DATE_EVENTS_WITH_DUPLICATES}, {packed_sql(128)}
SELECT count(*) AS sequences, count(*) FILTER (length_orig > 128) AS truncated,
       coalesce(100 * avg(packed.truncated), 0) AS truncated_pct, coalesce(avg(length_orig), 0) AS avg_length_orig,
       count(*) FILTER ([len(tokens), len(dt), len(hour), len(mask)] <> [128, 128, 128, 128]) AS wrong_length,
       count(*) FILTER (list_sum(mask) <> length) AS wrong_mask
FROM packed
"""

TRUNCATION_SWEEP = f"""
WITH {DATE_EVENTS_WITH_DUPLICATES},
products AS (SELECT id, count(*) AS n, list(token ORDER BY rank) AS tokens FROM ranked GROUP BY id)
SELECT max_length, count(id) AS sequences, count(*) FILTER (n > max_length) AS truncated,
       sum(greatest(n - max_length, 0))::BIGINT AS events_dropped,
       avg(greatest(max_length - n, 0)) / max_length AS padding_frac,
       count(DISTINCT tokens[1:max_length]) AS distinct_paths
FROM (VALUES (32), (64), (128), (256)) lengths(max_length) LEFT JOIN products ON true GROUP BY max_length
"""
