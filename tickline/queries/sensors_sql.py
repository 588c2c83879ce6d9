"""DuckDB reference SQL for the exact (non-approximate) queries in `sensors`."""

from tickline.queries.shared_sql import LINE_AND_STATION, PASSES

_READINGS = f"""
cells AS (
    SELECT id, response, column_name, {LINE_AND_STATION}, reading FROM (SELECT DISTINCT ON (id) * FROM train_numeric)
    UNPIVOT INCLUDE NULLS (reading FOR column_name IN (COLUMNS(* EXCLUDE (id, response))))
),
readings AS (
    SELECT *, reading - median(reading) OVER (PARTITION BY column_name) AS centred FROM cells WHERE isfinite(reading)
)"""

_DATED = f"{PASSES}, {_READINGS}, dated AS (SELECT * FROM readings JOIN passes USING (id, line, station))"

_PAIRS = f"""{_READINGS},
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n_both,
           CASE WHEN min(a.reading) < max(a.reading) AND min(b.reading) < max(b.reading)
                THEN corr(a.centred, b.centred) END AS r
    FROM readings a JOIN readings b ON a.id = b.id AND a.column_name < b.column_name
    GROUP BY column_a, column_b HAVING n_both >= 30
)"""

MEASUREMENT_SERIES = f"""
WITH {PASSES}, {_READINGS}
SELECT id, column_name, line, station, tick, reading FROM readings LEFT JOIN passes USING (id, line, station)
"""

MEASUREMENT_PROFILE = f"""
WITH {_READINGS},
kinds AS (
    SELECT column_name, count(*) - count(reading) AS n_null, count(*) FILTER (isnan(reading)) AS n_nan,
           count(*) FILTER (isinf(reading)) AS n_infinite, count(*) FILTER (isfinite(reading)) AS n_finite
    FROM cells GROUP BY column_name
)
SELECT * FROM kinds LEFT JOIN (
    SELECT column_name, min(reading) AS min_value, max(reading) AS max_value, favg(reading) AS mean_value,
           stddev_samp(centred) AS std_value
    FROM readings GROUP BY column_name
) USING (column_name)
"""

FAILURE_SIGNAL = f"""
WITH {_READINGS},
areas AS (
    SELECT column_name, avg((sign(f.reading - p.reading) + 1) / 2) AS auc
    FROM (FROM readings WHERE response = 1) f JOIN (FROM readings WHERE response = 0) p USING (column_name) GROUP BY ALL
)
SELECT column_name, count(*) FILTER (response = 1) AS n_failed, count(*) FILTER (response = 0) AS n_passed,
       avg(reading) FILTER (response = 1) AS mean_failed, avg(reading) FILTER (response = 0) AS mean_passed, auc
FROM (SELECT DISTINCT column_name FROM cells) LEFT JOIN readings USING (column_name) LEFT JOIN areas USING (column_name)
GROUP BY column_name, auc
"""

DAILY_OUTAGES = f"""
WITH {PASSES}, {_READINGS}
SELECT column_name, floor(tick / 240)::BIGINT AS day_index, count(*) AS products,
       count(*) FILTER (reading IS NULL OR isnan(reading)) AS missing, missing / products AS missing_frac
FROM cells JOIN passes USING (id, line, station) GROUP BY column_name, day_index
"""

WEEKLY_DRIFT = f"""
WITH {_DATED},
weeks AS (
    SELECT column_name, floor(tick / 1680)::BIGINT AS week_index, count(*) AS n_values, favg(reading) AS mean_value,
           stddev_samp(centred) AS std_value, avg(centred) AS level
    FROM dated GROUP BY ALL
),
overall AS (
    SELECT column_name, avg(centred) AS overall_level, stddev_samp(centred) AS spread FROM dated GROUP BY column_name
    HAVING min(reading) < max(reading) AND count(DISTINCT floor(tick / 1680)) > 1
)
SELECT column_name, week_index, n_values, mean_value, std_value,
       if(abs((level - overall_level) / spread) < 1e-9, 0, (level - overall_level) / spread) AS drift
FROM weeks LEFT JOIN overall USING (column_name)
"""

LEVEL_SHIFTS = f"""
WITH {_DATED},
days AS (SELECT column_name, floor(tick / 240)::BIGINT AS day, centred FROM dated),
splits AS (
    SELECT column_name, day_index, count(*) FILTER (day < day_index) AS n_before,
           count(*) FILTER (day >= day_index) AS n_after,
           avg(centred) FILTER (day >= day_index) - avg(centred) FILTER (day < day_index) AS step,
           step / stddev_samp(centred) / sqrt(1 / n_before + 1 / n_after) AS z
    FROM (SELECT DISTINCT column_name, day AS day_index FROM days) JOIN days USING (column_name)
    GROUP BY column_name, day_index HAVING least(n_before, n_after) >= 30 AND min(centred) < max(centred)
)
SELECT * FROM splits QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY abs(z) DESC, day_index) = 1
"""

CONTROL_CHART_ALARMS = f"""
WITH {_DATED}
SELECT column_name, id, tick, reading, avg(reading) OVER history AS history_mean,
       stddev_samp(centred) OVER history AS history_std
FROM dated WINDOW history AS (PARTITION BY column_name ORDER BY tick, id ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history = 50 AND min(reading) OVER history < max(reading) OVER history
    AND abs(reading - history_mean) > 3 * history_std
"""

SENSOR_CORRELATIONS = f"""
WITH {_PAIRS}
SELECT column_a, column_b, n_both, if(abs(r) < 1e-9, 0, r) AS correlation FROM pairs
"""

SENSOR_GROUPS = f"""
WITH RECURSIVE {_PAIRS},
links AS (
    SELECT unnest([column_a, column_b]) AS one, unnest([column_b, column_a]) AS other FROM pairs WHERE abs(r) >= 0.9
),
reached AS (
    SELECT column_name AS one, column_name AS other FROM cells
    UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT one AS column_name, min(other) AS group_name, count(*)::INT AS group_size,
       (SELECT count(*) FROM links WHERE links.one = reached.one)::INT AS n_links
FROM reached GROUP BY one
"""
