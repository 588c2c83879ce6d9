"""DuckDB reference SQL for the `exports` queries."""

from tickline.queries.shared_sql import LINE_AND_STATION


def _split_csv_sql(line_expr: str) -> str:
    cells_expr = (
        f"""regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    )
    return f"""[if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell) FOR cell IN {cells_expr}]"""


_HEADERS = f"headers AS (SELECT *, {_split_csv_sql('ltrim(header_text, chr(65279))')} AS names FROM export_files)"

_LINES = f"""{_HEADERS},
split_lines AS (
    SELECT *, {_split_csv_sql("line_text")} AS cells, cells[list_position(names, 'Id')] AS id_cell,
           if(regexp_full_match(id_cell, '[+-]?[0-9]+'), try_cast(id_cell AS BIGINT), NULL) AS id
    FROM export_lines JOIN headers USING (file_id)
)"""

TYPED_CELLS = rf"""{_LINES},
typed_cells AS (
    SELECT *,
        CASE WHEN dataset = 'train_numeric' AND column_name <> 'Response'
              AND regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf')
             THEN try_cast(cell AS DOUBLE) END AS double_value,
        CASE WHEN dataset = 'train_categorical' AND column_name <> 'Response' THEN cell END AS string_value,
        CASE WHEN NOT regexp_full_match(cell, '[+-]?\d+') THEN NULL
             WHEN column_name = 'Response' THEN try_cast(cell AS INT)
             WHEN dataset = 'train_date' THEN try_cast(cell AS BIGINT) END AS long_value
    FROM (SELECT dataset, line_id, id, unnest(names) AS column_name, unnest(cells) AS cell FROM split_lines)
    WHERE id IS NOT NULL AND cell <> '' AND column_name <> 'Id'
)"""

MATCHES_STRICT_RULE = "regexp_full_match(column_name, 'L[0-9]+_S[0-9]+_D[0-9]+')"
MATCHES_LAX_RULE = "regexp_matches(column_name, '^[^_][0-9]+_[^_][0-9]+_D')"

DELIVERY_STATUS = f"""
WITH {_HEADERS},
delivered AS (
    SELECT delivery, dataset, count(*) AS n_files, arg_min(names, file_id) AS names,
           sum((SELECT count(*) FROM export_lines l WHERE l.file_id = headers.file_id))::BIGINT AS n_lines
    FROM headers GROUP BY delivery, dataset
),
baselines AS (SELECT dataset, arg_min(names, delivery) AS baseline FROM delivered GROUP BY dataset),
compared AS (
    SELECT *, coalesce(list_sort(list_distinct([n FOR n IN names IF NOT list_contains(baseline, n)])), []) AS added,
           coalesce(list_sort(list_distinct([n FOR n IN baseline IF NOT list_contains(names, n)])), []) AS dropped
    FROM (
        SELECT DISTINCT delivery, unnest(['train_numeric', 'train_categorical', 'train_date']) AS dataset FROM headers
    ) LEFT JOIN delivered USING (delivery, dataset) LEFT JOIN baselines USING (dataset)
)
SELECT delivery, dataset, coalesce(n_files, 0) AS n_files, coalesce(n_lines, 0) AS n_lines,
       CASE WHEN names IS NULL THEN 'missing' WHEN names = baseline THEN 'ok'
            WHEN added = [] AND dropped = [] THEN 'reordered' ELSE 'changed' END AS status,
       added, dropped
FROM compared
"""

COLUMN_CATALOG = f"""
WITH {_HEADERS}
SELECT column_name, {MATCHES_STRICT_RULE} AS is_strict, {MATCHES_LAX_RULE} AS is_lax,
       if(is_lax, try_cast(split_part(column_name, '_', 1)[2:] AS INT), NULL) AS line,
       if(is_lax, try_cast(split_part(column_name, '_', 2)[2:] AS INT), NULL) AS station,
       count(DISTINCT file_id) AS n_files
FROM (SELECT file_id, unnest(names) AS column_name FROM headers WHERE dataset = 'train_date')
WHERE column_name <> 'Id' GROUP BY column_name
"""

BAD_LINES = f"""
WITH {_LINES}
SELECT line_id, file_id,
       CASE WHEN line_text = '' THEN 'empty' WHEN cells = names THEN 'header' WHEN len(cells) < len(names) THEN 'short'
            WHEN len(cells) > len(names) THEN 'long' WHEN id IS NULL THEN 'no_id' END AS reason,
       if(line_text = '', 0, len(cells))::INT AS n_cells, len(names)::INT AS expected_cells
FROM split_lines WHERE reason IS NOT NULL
"""

PARSE_FAILURES = rf"""
WITH {TYPED_CELLS}
SELECT dataset, column_name, count(cell) AS non_empty,
       count(cell) - count(double_value) - count(long_value) AS lost,
       count(*) FILTER (double_value IS NULL AND regexp_full_match(cell, '[+-]?\d+\.\d+')) AS lost_decimals,
       lost / greatest(non_empty, 1) AS lost_frac
FROM (SELECT DISTINCT dataset, unnest(names) AS column_name FROM headers)
LEFT JOIN typed_cells USING (dataset, column_name)
WHERE dataset IN ('train_numeric', 'train_date') AND column_name <> 'Id' GROUP BY dataset, column_name
"""

EVENTS_IN_HUNDREDTHS = rf"""
WITH {TYPED_CELLS}
SELECT *, (row_number() OVER (PARTITION BY id ORDER BY tick, line, station))::INT AS rank
FROM (
    SELECT id, {LINE_AND_STATION}, round(cell::DECIMAL(30, 12) * 100)::BIGINT AS tick
    FROM typed_cells WHERE dataset = 'train_date' AND {MATCHES_STRICT_RULE} AND regexp_full_match(cell, '[+-]?\d{{1,16}}(\.\d+)?')
)
"""
