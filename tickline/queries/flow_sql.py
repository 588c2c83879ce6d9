"""DuckDB reference SQL for the `flow` queries, computing exact results."""

from tickline.queries.shared_sql import (
    DATE_EVENTS_DEDUPLICATED,
    FEED_EVENTS,
    FEED_LABELS,
    MOVES,
    PASSES,
    RANKED_FEED,
)

_VISITS = f"""{RANKED_FEED},
visits AS (
    SELECT id, line, station, token, min(rank) AS first_rank, min(tick) AS first_tick, max(tick) AS last_tick,
           count(*) AS n_events
    FROM (SELECT *, rank - row_number() OVER (PARTITION BY id, line, station ORDER BY rank) AS island FROM ranked)
    GROUP BY id, line, station, token, island
)"""

STATION_VISITS = f"""
WITH {_VISITS}
SELECT id, (row_number() OVER product)::INT AS visit_no, line, station, first_tick, last_tick, n_events,
       (last_tick - first_tick) * 6::DOUBLE AS dwell_min,
       (first_tick - lag(last_tick) OVER product) * 6::DOUBLE AS wait_min
FROM visits WINDOW product AS (PARTITION BY id ORDER BY first_rank)
"""

STATION_TRANSITIONS = f"""
WITH {MOVES}
SELECT from_token, to_token, count(*) AS moves, count(DISTINCT id) AS products,
       count(*) / sum(count(*)) OVER (PARTITION BY from_token) AS move_share,
       avg(minutes) AS mean_min, median(minutes) AS median_min, max(minutes) AS max_min
FROM moves GROUP BY from_token, to_token
"""

REWORK_BY_STATION = f"""
WITH {_VISITS}, {FEED_LABELS}
SELECT line, station, count(*) AS products, count(*) FILTER (n > 1) AS reworked,
       (sum(n) - count(*))::BIGINT AS extra_visits, max(n) AS max_visits,
       count(*) FILTER (n > 1 AND response = 1) AS reworked_failed, avg((n = 1)::INT) AS first_pass_rate
FROM (SELECT id, line, station, count(*) AS n FROM visits GROUP BY ALL) LEFT JOIN verdicts USING (id)
GROUP BY line, station
"""

WEEKLY_BOTTLENECKS = f"""
WITH {MOVES}
SELECT week_index, (row_number() OVER (PARTITION BY week_index ORDER BY wait_min DESC, token))::INT AS place,
       token, moves, wait_min, wait_min / nullif(sum(wait_min) OVER (PARTITION BY week_index), 0) AS wait_share
FROM (
    SELECT floor(tick / 1680)::BIGINT AS week_index, to_token AS token, count(*) AS moves, sum(minutes) AS wait_min
    FROM moves GROUP BY ALL
) QUALIFY place <= 3
"""

WAIT_QUANTILES = f"""
WITH {MOVES}
SELECT token, week_index, len(waits) AS moves, waits[(50 * len(waits) + 99) // 100] AS p50_min,
       waits[(90 * len(waits) + 99) // 100] AS p90_min, waits[(99 * len(waits) + 99) // 100] AS p99_min
FROM (
    SELECT to_token AS token, floor(tick / 1680)::BIGINT AS week_index, list(minutes ORDER BY minutes) AS waits
    FROM moves GROUP BY ALL
)
"""

LOSSES_BY_STATION = f"""
WITH {RANKED_FEED}, {FEED_LABELS},
vanished AS (
    SELECT id, arg_max(line, rank) AS line, arg_max(station, rank) AS station, (max(tick) - min(tick)) * 6 AS minutes
    FROM ranked LEFT JOIN verdicts USING (id) WHERE response IS NULL
    GROUP BY id HAVING (SELECT max(arrival_tick) FROM event_log) - max(tick) > 720
)
SELECT line, station, count(*) AS products, count(minutes) AS lost, lost / products AS loss_rate,
       coalesce(sum(minutes), 0)::DOUBLE AS lost_min
FROM (SELECT DISTINCT id, line, station FROM feed) LEFT JOIN vanished USING (id, line, station)
GROUP BY line, station
"""

TIME_TO_VERDICT = f"""
WITH {RANKED_FEED},
watched AS (
    SELECT line, (SELECT min(arrival_tick) FROM event_labels WHERE id = ranked.id AND response IS NOT NULL) AS verdict,
           (SELECT max(arrival_tick) FROM (FROM event_log UNION ALL BY NAME FROM event_labels)) AS last_arrival, tick
    FROM ranked WHERE rank = 1
),
spans AS (SELECT line, verdict, greatest(coalesce(verdict, last_arrival) - tick, 0) // 10 AS hours FROM watched),
counts AS (
    SELECT line, hours, count(verdict) AS judged, count(*) - count(verdict) AS still_open,
           (SELECT count(*) FROM spans later WHERE later.line = spans.line AND later.hours >= spans.hours) AS waiting
    FROM spans GROUP BY line, hours
)
SELECT *, product(1 - judged / waiting) OVER (PARTITION BY line ORDER BY hours) AS share_waiting FROM counts
"""

CYCLE_TIMES = f"""
WITH {DATE_EVENTS_DEDUPLICATED}
SELECT id, min(tick) AS first_tick, max(tick) AS last_tick,
       arg_min(token, rank) AS entry_token, arg_max(token, rank) AS exit_token,
       (max(tick) - min(tick)) * 6::DOUBLE AS cycle_min, coalesce(max(gap), 0) * 6::DOUBLE AS longest_gap_min,
       count(DISTINCT (line, station))::INT AS n_stations, list(line ORDER BY rank) FILTER (new_line) AS line_route
FROM (
    SELECT *, tick - lag(tick) OVER product AS gap, line IS DISTINCT FROM lag(line) OVER product AS new_line
    FROM ranked WINDOW product AS (PARTITION BY id ORDER BY rank)
) GROUP BY id
"""

ROUTE_DEVIATION = f"""
WITH {PASSES},
stops AS (SELECT id, token, min(line) AS line, min(tick) AS tick FROM passes GROUP BY id, token),
routes AS (SELECT id, min(line) AS line_key, list(token ORDER BY tick, token) AS route FROM stops GROUP BY id),
usual_routes AS (
    SELECT line_key, route AS usual FROM routes GROUP BY line_key, route
    QUALIFY row_number() OVER (PARTITION BY line_key ORDER BY count(*) DESC, route) = 1
),
alphabet AS (SELECT list(DISTINCT token) AS tokens FROM passes)
SELECT id, line_key, route,
       levenshtein(array_to_string([chr(list_position(tokens, t)) FOR t IN route], ''),
                   array_to_string([chr(list_position(tokens, t)) FOR t IN usual], ''))::INT AS edits,
       list_sort([t FOR t IN usual IF NOT list_contains(route, t)]) AS skipped,
       list_sort([t FOR t IN route IF NOT list_contains(usual, t)]) AS extra
FROM routes JOIN usual_routes USING (line_key), alphabet
"""

ROUTE_PATTERNS = f"""
WITH RECURSIVE {MOVES},
visits AS (SELECT id, token, rank AS first_rank FROM ranked WHERE rank = 1 UNION SELECT id, to_token, rank FROM moves),
matches AS (
    SELECT DISTINCT id, []::INT[] AS tokens, 0 AS ends_at FROM visits
    UNION ALL
    SELECT id, tokens, ends_at FROM (
        SELECT id, list_append(tokens, token) AS tokens, min(first_rank) AS ends_at
        FROM matches JOIN visits USING (id) WHERE first_rank > ends_at GROUP BY ALL
    ) QUALIFY 10 * count(*) OVER (PARTITION BY tokens) >= 3 * (SELECT count(DISTINCT id) FROM visits)
)
SELECT array_to_string(tokens, '-') AS pattern, len(tokens)::INT AS n_tokens, count(*) AS products,
       count(*) / (SELECT count(DISTINCT id) FROM visits) AS support
FROM matches WHERE len(tokens) > 0 GROUP BY tokens
"""

HOURLY_LOAD = f"""
WITH {FEED_EVENTS},
timed AS (SELECT *, floor(tick / 10)::BIGINT AS hour_index FROM feed),
hours AS (
    SELECT line, station, unnest(generate_series(min(hour_index), max(hour_index))) AS hour_index
    FROM timed GROUP BY line, station
)
SELECT line, station, hour_index, count(id) AS n_events, count(DISTINCT id) AS products,
       (sum(count(id)) OVER (PARTITION BY line, station ORDER BY hour_index ROWS 23 PRECEDING))::BIGINT AS events_24h
FROM hours LEFT JOIN timed USING (line, station, hour_index) GROUP BY line, station, hour_index
"""

WORK_IN_PROGRESS = f"""
WITH {FEED_EVENTS},
stays AS (
    SELECT line, id, floor(min(tick) / 10)::BIGINT AS first_hour, floor(max(tick) / 10)::BIGINT AS last_hour
    FROM feed GROUP BY ALL
),
hours AS (SELECT line, unnest(generate_series(min(first_hour), max(last_hour))) AS hour_index FROM stays GROUP BY line)
SELECT hours.line, hour_index, count(*) FILTER (hour_index = first_hour) AS entered,
       count(*) FILTER (hour_index = last_hour) AS finished, count(id) AS in_progress
FROM hours LEFT JOIN stays ON stays.line = hours.line AND hour_index BETWEEN first_hour AND last_hour
GROUP BY hours.line, hour_index
"""

IDLE_GAPS = f"""
WITH {FEED_EVENTS},
ticks AS (SELECT line, station, tick, count(*) AS n FROM feed GROUP BY ALL),
gaps AS (
    SELECT line, station, lag(tick) OVER (PARTITION BY line, station ORDER BY tick) AS from_tick, tick AS to_tick
    FROM ticks QUALIFY to_tick - from_tick > 20
)
SELECT gaps.*, (to_tick - from_tick) * 6::DOUBLE AS idle_min, coalesce(sum(n), 0)::BIGINT AS line_events
FROM gaps LEFT JOIN ticks
  ON ticks.line = gaps.line AND ticks.station <> gaps.station AND tick > from_tick AND tick < to_tick
GROUP BY ALL
"""

LOAD_AUTOCORRELATION = f"""
WITH {FEED_EVENTS},
timed AS (SELECT id, line, floor(tick / 10)::BIGINT AS hour FROM feed),
deviations AS (
    SELECT line, hour, count(id) - avg(count(id)) OVER (PARTITION BY line) AS deviation
    FROM (SELECT line, unnest(generate_series(min(hour), max(hour))) AS hour FROM timed GROUP BY line)
    LEFT JOIN timed USING (line, hour) GROUP BY line, hour
)
SELECT a.line, (b.hour - a.hour)::INT AS lag_hours, count(*) AS pairs,
       sum(a.deviation * b.deviation)
           / (SELECT nullif(sum(deviation * deviation), 0) FROM deviations WHERE line = a.line) AS autocorrelation
FROM deviations a JOIN deviations b ON b.line = a.line AND b.hour BETWEEN a.hour + 1 AND a.hour + 336
GROUP BY a.line, lag_hours
"""

ARRIVAL_LATENESS = f"""
WITH {FEED_EVENTS},
delays AS (SELECT line, floor(tick / 240)::BIGINT AS day_index, arrival_tick - tick AS delay FROM feed)
SELECT line, day_index, count(*) AS n_events, count(*) FILTER (delay > 10) AS late,
       count(*) FILTER (delay < 0) AS ahead, avg(delay) AS mean_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM delays GROUP BY line, day_index
"""
