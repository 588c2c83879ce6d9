"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The reference queries favor readability over scalability: they use windows over all rows of a key and all-pairs
joins, which makes them an independent check of the Spark plans.
"""

FEED_EVENTS = """
feed AS (
    SELECT DISTINCT *, line * 1000 + station AS token FROM event_log
    WHERE id IS NOT NULL AND line IS NOT NULL AND station IS NOT NULL AND tick IS NOT NULL
)"""

RANKED_FEED = f"""{FEED_EVENTS},
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY id ORDER BY tick, line, station, event_id))::INT AS rank FROM feed
)"""

MOVES = f"""{RANKED_FEED},
moves AS (
    SELECT b.id, b.rank, b.tick, a.token AS from_token, b.token AS to_token, (b.tick - a.tick) * 6::DOUBLE AS minutes
    FROM ranked a JOIN ranked b ON b.id = a.id AND b.rank = a.rank + 1
    WHERE a.token <> b.token
)"""

FEED_LABELS = (
    "verdicts AS (SELECT id, max(response) AS response FROM event_labels GROUP BY id)"
)
NUMERIC_LABELS = "verdicts AS (SELECT DISTINCT id, response FROM train_numeric)"

LINE_AND_STATION = """
    regexp_extract(column_name, '^.([0-9]+)_.([0-9]+)_', 1)::INT AS line,
    regexp_extract(column_name, '^.([0-9]+)_.([0-9]+)_', 2)::INT AS station"""


def _date_events_sql(source_sql: str) -> str:
    return f"""
ranked AS (
    SELECT *, line * 1000 + station AS token,
           (row_number() OVER (PARTITION BY id ORDER BY tick, line, station))::INT AS rank
    FROM (
        SELECT id, column_name, {LINE_AND_STATION}, tick
        FROM {source_sql} UNPIVOT (tick FOR column_name IN (COLUMNS(* EXCLUDE id)))
    )
)"""


DATE_EVENTS_WITH_DUPLICATES = _date_events_sql("train_date")
DATE_EVENTS_DEDUPLICATED = _date_events_sql("(SELECT DISTINCT * FROM train_date)")

PASSES = f"""{DATE_EVENTS_DEDUPLICATED},
passes AS (SELECT id, line, station, token, min(tick) AS tick FROM ranked GROUP BY ALL)"""

KEY_AGGREGATES = """
    min(line) AS line_key, min(station) AS station_first, max(station) AS station_last, count(tick)::INT AS n_events"""

SHIFT_OF_TICK = """
    CASE WHEN tick // 10 % 24 BETWEEN 6 AND 13 THEN 'early'
         WHEN tick // 10 % 24 BETWEEN 14 AND 21 THEN 'late' ELSE 'night' END"""

ENRICHED = f"""
enriched AS (
    SELECT *, coalesce(tick - lag(tick) OVER product, 0) * 6::DOUBLE AS dt_min,
           (tick // 10 % 24)::INT AS hour, (tick // 240 % 7)::INT AS dow, {SHIFT_OF_TICK} AS shift,
           (station <> lag(station) OVER product)::INT AS is_jump
    FROM ranked WINDOW product AS (PARTITION BY id ORDER BY rank)
)"""


def packed_sql(max_length: int) -> str:
    """Return the `enriched` and `packed` CTEs, which require a preceding `ranked` CTE."""
    order_and_filter = f"ORDER BY rank) FILTER (rank <= {max_length})"
    return f"""{ENRICHED},
packed AS (
    SELECT id, count(*) AS length_orig, least(count(*), {max_length})::INT AS length,
           (count(*) > {max_length})::INT AS truncated,
           list_resize(list(token {order_and_filter}, {max_length}, 0) AS tokens,
           list_resize(list(dt_min {order_and_filter}, {max_length}, 0) AS dt,
           list_resize(list(hour {order_and_filter}, {max_length}, 0) AS hour,
           list_resize(list(1 {order_and_filter}, {max_length}, 0) AS mask,
           sha256(string_agg(token::VARCHAR, '-' {order_and_filter}) AS path_id
    FROM enriched GROUP BY id
)"""


def column_positions_sql(table_name: str) -> str:
    """Return a subquery listing each `column_name` in a table and its 1-based `position`."""
    return f"(SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE {table_name}))"
