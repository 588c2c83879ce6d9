"""DuckDB reference SQL for the `failures` queries."""

from tickline.queries.shared_sql import (
    DATE_EVENTS_DEDUPLICATED,
    DATE_EVENTS_WITH_DUPLICATES,
    NUMERIC_LABELS,
    PASSES,
    SHIFT_OF_TICK,
    packed_sql,
)

FAILURE_COUNTS = """
    count(id) AS products, count(response) AS labelled, count(*) FILTER (response = 1) AS failed,
    avg((response = 1)::INT) AS failure_rate"""

RATES_BY_PATH = f"""
WITH {DATE_EVENTS_WITH_DUPLICATES}, {packed_sql(128)}, {NUMERIC_LABELS}
SELECT path_id, length, {FAILURE_COUNTS}, count(*) / (SELECT count(*) FROM packed) AS product_share
FROM packed LEFT JOIN verdicts USING (id) GROUP BY path_id, length
"""

RATES_BY_STATION = f"""
WITH {PASSES}, {NUMERIC_LABELS}
SELECT line, station, {FAILURE_COUNTS},
       failure_rate / (SELECT nullif(avg((response = 1)::INT), 0) FROM verdicts SEMI JOIN passes USING (id)) AS lift
FROM passes LEFT JOIN verdicts USING (id) GROUP BY line, station
"""

RATES_BY_SHIFT = f"""
WITH {PASSES}, {NUMERIC_LABELS}
SELECT line, (tick // 240 % 7)::INT AS dow, {SHIFT_OF_TICK} AS shift, {FAILURE_COUNTS}
FROM (SELECT id, line, min(tick) AS tick FROM passes GROUP BY ALL) LEFT JOIN verdicts USING (id)
GROUP BY line, dow, shift
"""

RATES_BY_CATEGORY = f"""
WITH {NUMERIC_LABELS},
cells AS (
    SELECT * FROM (SELECT DISTINCT * FROM train_categorical)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id)))
)
SELECT column_name, coalesce(cell, 'UNK') AS code, {FAILURE_COUNTS}
FROM cells LEFT JOIN verdicts USING (id) GROUP BY column_name, code
"""

DAILY_TREND = f"""
WITH {DATE_EVENTS_DEDUPLICATED}, {NUMERIC_LABELS},
finished AS (SELECT id, floor(max(tick) / 240)::BIGINT AS day_index FROM ranked GROUP BY id),
days AS (
    SELECT day_index, {FAILURE_COUNTS}
    FROM (SELECT unnest(generate_series(min(day_index), max(day_index))) AS day_index FROM finished)
    LEFT JOIN finished USING (day_index) LEFT JOIN verdicts USING (id) GROUP BY day_index
)
SELECT *, sum(failed) OVER week / nullif(sum(labelled) OVER week, 0) AS failure_rate_7d
FROM days WINDOW week AS (ORDER BY day_index ROWS 6 PRECEDING)
"""

PREVIOUS_FAILURES = f"""
WITH {PASSES}, {NUMERIC_LABELS},
failed AS (SELECT * FROM passes JOIN verdicts USING (id) WHERE response = 1)
SELECT p.id, p.line, p.station, p.tick, first(f.id ORDER BY f.tick DESC, f.id) AS prev_failed_id,
       (p.tick - max(f.tick)) * 6::DOUBLE AS gap_min, count(*) FILTER (p.tick - f.tick <= 240) AS failures_24h
FROM passes p LEFT JOIN failed f ON f.line = p.line AND f.station = p.station AND f.tick < p.tick
GROUP BY p.id, p.line, p.station, p.tick
"""

SUSPECT_PRODUCTS = f"""
WITH {PASSES}, {NUMERIC_LABELS},
judged AS (
    SELECT *, 60 + 80 * floor((tick - 60) / 80)::BIGINT AS shift_start FROM passes LEFT JOIN verdicts USING (id)
),
stations AS (SELECT line, station, avg((response = 1)::INT) AS usual FROM judged GROUP BY line, station),
shifts AS (SELECT line, station, shift_start, {FAILURE_COUNTS} FROM judged GROUP BY line, station, shift_start)
SELECT id, response, line, station, shift_start, labelled, failed,
       (failure_rate - usual) / nullif(sqrt(usual * (1 - usual) / labelled), 0) AS excess
FROM judged JOIN stations USING (line, station) JOIN shifts USING (line, station, shift_start)
WHERE response IS DISTINCT FROM 1 AND failed >= 3 AND excess > 4
"""

STATION_SETS = f"""
WITH RECURSIVE {PASSES}, {NUMERIC_LABELS},
considered AS (SELECT * FROM verdicts SEMI JOIN passes USING (id) WHERE response IS NOT NULL),
covers AS (
    SELECT id, response, []::INT[] AS tokens FROM considered
    UNION ALL
    SELECT id, response, list_append(tokens, token) FROM covers JOIN (SELECT DISTINCT id, token FROM passes) USING (id)
    WHERE len(tokens) = 0 OR token > tokens[-1]
    QUALIFY 4 * count(*) FILTER (response = 1) OVER (PARTITION BY tokens, token)
        >= (SELECT greatest(20, count(*)) FROM considered WHERE response = 1)
)
SELECT array_to_string(tokens, '-') AS stations, len(tokens)::INT AS n_stations,
       count(*) FILTER (response = 1) AS failed, count(*) AS labelled, failed / labelled AS failure_rate
FROM covers WHERE len(tokens) > 0 GROUP BY tokens
"""

OUTBREAKS = f"""
WITH RECURSIVE {DATE_EVENTS_DEDUPLICATED}, {NUMERIC_LABELS},
failed AS (SELECT DISTINCT id, line, station, tick FROM ranked JOIN verdicts USING (id) WHERE response = 1),
links AS (SELECT DISTINCT a.id AS one, b.id AS other FROM failed a JOIN failed b USING (line, station, tick)),
reached AS (SELECT * FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other),
members AS (SELECT one AS id, min(other) AS outbreak_id FROM reached GROUP BY one)
SELECT * FROM members JOIN (
    SELECT outbreak_id, count(DISTINCT id) AS outbreak_size, min(tick) AS first_tick, max(tick) AS last_tick
    FROM members JOIN failed USING (id) GROUP BY outbreak_id
) USING (outbreak_id)
"""
