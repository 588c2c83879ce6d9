"""DuckDB reference SQL for the queries in `lake`."""

from tickline.queries.shared_sql import (
    DATE_EVENTS_DEDUPLICATED,
    KEY_AGGREGATES,
    LINE_AND_STATION,
    PASSES,
    column_positions_sql,
)
from tickline.sources.tables import DATASETS

_KEYS = f"""{DATE_EVENTS_DEDUPLICATED},
product_keys AS (
    SELECT id, {KEY_AGGREGATES} FROM (SELECT DISTINCT id FROM train_date) LEFT JOIN ranked USING (id) GROUP BY id
)"""

_ALL_ROWS = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset, id FROM {dataset}" for dataset in DATASETS
)

PRODUCT_KEYS = f"WITH {_KEYS} SELECT * FROM product_keys"

MERGED_PRODUCT_KEYS = f"""
WITH {DATE_EVENTS_DEDUPLICATED}
SELECT id, {KEY_AGGREGATES}, bool_or(position <= 201) AS in_a, bool_or(position > 201) AS in_b
FROM ranked JOIN {column_positions_sql("train_date")} USING (column_name) GROUP BY id
"""

FILLED_CODES = """
SELECT id, [coalesce(cell, 'UNK') FOR cell IN cells] AS codes, (len(cells) - list_count(cells))::INT AS n_replaced
FROM (SELECT id, list_value(*COLUMNS(* EXCLUDE id)) AS cells FROM train_categorical)
"""

PRODUCT_LABELS = """
SELECT id, max(response) AS response, count(*) AS n_rows, count(DISTINCT response) > 1 AS conflicting
FROM event_labels WHERE id IS NOT NULL GROUP BY id
"""

_KEYED_CELLS = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {dataset} LEFT JOIN product_keys USING (id))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"""
    for dataset in DATASETS
)

NULL_MAP = f"""
WITH {_KEYS},
counts AS (
    SELECT dataset, column_name, count(*) AS row_count,
           count(*) FILTER (cell IS NULL OR (dataset = 'train_numeric' AND cell LIKE '%nan')) AS raw_null_count
    FROM ({_KEYED_CELLS}) GROUP BY ALL
)
SELECT dataset, column_name,
       if(dataset = 'train_categorical' AND regexp_matches(column_name, '^l[0-9]'), 0, raw_null_count) AS null_count,
       null_count / row_count AS null_frac, row_count, raw_null_count
FROM counts
"""

PARTITION_SUMMARY = f"""
WITH {_KEYS}
SELECT dataset, line_key, station_last, count(*) AS n_rows, count(DISTINCT id) AS products,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS row_share
FROM ({_ALL_ROWS}) LEFT JOIN product_keys USING (id) GROUP BY dataset, line_key, station_last
"""

RUN_METRICS = f"""
WITH {_KEYS}
SELECT * FROM (VALUES
    ('rows_numeric', (SELECT count(*) FROM train_numeric)),
    ('rows_categorical', (SELECT count(*) FROM train_categorical)),
    ('rows_date', (SELECT count(*) FROM train_date)),
    ('columns_numeric', (SELECT count(*) FROM {column_positions_sql("train_numeric")})),
    ('columns_categorical', (SELECT count(*) FROM {column_positions_sql("train_categorical")})),
    ('columns_date', (SELECT count(*) FROM {column_positions_sql("train_date")})),
    ('ids_total', (SELECT count(*) FROM product_keys)),
    ('ids_with_events', (SELECT count(*) FROM product_keys WHERE n_events > 0))
) metrics(metric, metric_value)
"""

INCONSISTENT_IDS = f"""
WITH {PASSES},
undated AS (
    SELECT id, count(*) AS stations FROM (
        SELECT id, {LINE_AND_STATION}
        FROM train_numeric UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (id, response))))
        EXCEPT SELECT id, line, station FROM passes
    ) GROUP BY id
)
SELECT id, count(*) FILTER (dataset = 'train_numeric') AS rows_numeric,
       count(*) FILTER (dataset = 'train_categorical') AS rows_categorical,
       count(*) FILTER (dataset = 'train_date') AS rows_date,
       coalesce(max(stations), 0)::INT AS undated_stations
FROM ({_ALL_ROWS}) LEFT JOIN undated USING (id) GROUP BY id
HAVING rows_numeric <> 1 OR rows_categorical <> 1 OR rows_date <> 1 OR undated_stations > 0
"""

DUPLICATE_COLUMNS = " UNION ALL ".join(f"""
SELECT '{dataset}' AS dataset, column_name, arg_min(column_name, position) OVER (PARTITION BY cells) AS representative,
       (count(*) OVER (PARTITION BY cells))::INT AS group_size
FROM (
    SELECT column_name, list(cell ORDER BY id) AS cells
    FROM (SELECT COLUMNS('^(id|l[0-9].*)$') FROM {dataset})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE id))) GROUP BY column_name
) JOIN {column_positions_sql(dataset)} USING (column_name)""" for dataset in DATASETS)

CORRECTED_DATES = f"""
WITH {DATE_EVENTS_DEDUPLICATED},
winners AS (
    SELECT id, column_name, tick FROM date_corrections SEMI JOIN {column_positions_sql("train_date")} USING (column_name)
    WHERE id IS NOT NULL AND column_name <> 'id'
    QUALIFY row_number() OVER (PARTITION BY id, column_name ORDER BY issued_tick DESC, correction_id DESC) = 1
),
cells AS (
    SELECT id, line, station, tick FROM ranked ANTI JOIN winners USING (id, column_name)
    UNION ALL SELECT id, {LINE_AND_STATION}, tick FROM winners WHERE tick IS NOT NULL
)
SELECT id, {KEY_AGGREGATES}, sum(tick)::BIGINT AS tick_sum, id IN (SELECT id FROM winners) AS corrected
FROM (SELECT id FROM train_date UNION SELECT id FROM winners) LEFT JOIN cells USING (id) GROUP BY id
"""

COMPACTED_DAYS = """
SELECT CAST(floor(tick / 240) AS BIGINT) AS day_index, count(DISTINCT floor(arrival_tick / 240)) AS loads,
       CAST(ceil(count(*) / 1000000) AS BIGINT) AS n_files, count(*) AS n_events, count(DISTINCT id) AS products,
       CAST(sum(tick) AS BIGINT) AS tick_sum
FROM (SELECT DISTINCT * FROM event_log WHERE COLUMNS(['id', 'line', 'station', 'tick']) IS NOT NULL)
GROUP BY day_index
"""
