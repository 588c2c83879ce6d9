"""Compaction of the small files created by daily loads and late-arriving events in a day-partitioned event table."""

import hashlib
import math
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.clock import PLANT_CLOCK, Clock
from tickline.functions.expressions import constant_array, div
from tickline.operators.feed import deduplicate_feed_events
from tickline.operators.timeline import Timeline
from tickline.sources.files import Files, join
from tickline.sources.lake import PARQUET
from tickline.sources.reports import Metrics

DAY = "day_index"

_SORT_COLUMNS = ("id", "tick", "event_id")
_ROWS_PER_LOAD_TASK = 5_000_000


class DailyEventTable:
    """A Parquet event table partitioned by day. Supports only one writer at a time.

    Compaction stages sorted partitions in a journal directory and validates their row counts before overwriting
    the originals. If the overwrite is interrupted, the next compaction replays it from the journal. No data may be
    loaded in between.
    """

    def __init__(
        self, spark: SparkSession, path: str, clock: Clock = PLANT_CLOCK
    ) -> None:
        self.spark = spark
        self.path = join(path)
        self.clock = clock
        self._sorted, self._state = (
            join(f"{self.path}_journal", name) for name in ("rows", "state.json")
        )

    def read(self) -> DataFrame:
        return PARQUET.read(self.spark, self.path)

    def overwrite_by_load(self, feed: DataFrame) -> None:
        """Overwrite the table from a feed, simulating daily loads: each arrival day is written to separate files."""
        events = deduplicate_feed_events(
            feed, "id", "line", "station", "tick", "arrival_tick"
        )
        load_day = self.clock.day_index(F.col("arrival_tick"))
        load_sizes = dict(feed.groupBy(load_day).count().collect())
        tasks_per_load = math.ceil(
            max(load_sizes.values(), default=1) / _ROWS_PER_LOAD_TASK
        )
        base_partition = (
            F.array_position(constant_array(sorted(load_sizes), "bigint"), load_day) - 1
        ) * tasks_per_load
        partition_id = (
            base_partition + F.pmod(F.hash("event_id"), F.lit(tasks_per_load))
        ).cast("int")
        partitioned = events.repartitionById(
            len(load_sizes) * tasks_per_load or 1, partition_id
        )
        Files(self.spark).write_json(self._state, None)
        PARQUET.write(
            partitioned.withColumn(DAY, self.clock.day_index(F.col("tick"))),
            self.path,
            [DAY],
            rebalance=False,
        )

    def compact(self, rows_per_file: int = 1_000_000) -> Metrics:
        """Compact each day partition into the fewest files of at most `rows_per_file` rows.

        Rows are sorted by id, tick and event id within and across files. Partitions that are already compact are
        left unchanged and aren't scanned again until their files change.
        """
        if rows_per_file < 1:
            raise ValueError("A file must hold at least one row")
        files_before = sum(map(len, self._files_by_day().values()))
        state = Files(self.spark).read_json(self._state) or {
            "pending": [],
            "compact": [],
        }
        self._replace_pending(state)
        candidate_days = [
            day
            for day, digest in self._digests(rows_per_file).items()
            if digest not in state["compact"]
        ]
        state |= {"pending": [], "rows_per_file": rows_per_file}
        if candidate_days:
            Files(self.spark).write_json(self._state, state)
            state["pending"] = self._sort_into_journal(candidate_days, rows_per_file)
            Files(self.spark).write_json(self._state, state)
            self._replace_pending(state)
        Files(self.spark).write_json(
            self._state,
            {"pending": [], "compact": [*self._digests(rows_per_file).values()]},
        )
        files_after = sum(map(len, self._files_by_day().values()))
        return {
            "files_before": files_before,
            "files_after": files_after,
            "days_rewritten": len(state["pending"]),
        }

    def summary(self) -> DataFrame:
        """Return `day_index, loads, n_files, n_events, products, tick_sum`; `loads` counts distinct arrival days."""
        return (
            self.read()
            .groupBy(DAY)
            .agg(
                F.size(F.collect_set(self.clock.day_index(F.col("arrival_tick"))))
                .cast("long")
                .alias("loads"),
                F.count_if(F.col("_metadata.row_index") == 0).alias("n_files"),
                F.count("*").alias("n_events"),
                F.count_distinct("id").alias("products"),
                F.sum("tick").alias("tick_sum"),
            )
        )

    def _sort_into_journal(self, days: list[int], rows_per_file: int) -> list[int]:
        """Stage a sorted copy of `days` in the journal, validate row counts and return the days needing compaction."""
        df = (
            self.read()
            .filter(F.col(DAY).isin(days))
            .select("*", "_metadata.file_name", "_metadata.row_index")
        )
        ranked = PARQUET.write(
            Timeline.fit(df, DAY, _SORT_COLUMNS).with_total(df, "rank"), self._sorted
        )
        rank_offset = F.col("rank") - F.col("row_index")
        count_expr = F.count("*")
        is_valid_file = (F.min(rank_offset) == F.max(rank_offset)) & (
            count_expr <= rows_per_file
        )
        file_stats = ranked.groupBy(DAY, "file_name").agg(
            count_expr.alias("n"), is_valid_file.alias("in_order")
        )
        is_compact = F.bool_and("in_order") & (
            count_expr == F.ceil(F.sum("n") / rows_per_file)
        )
        day_stats = file_stats.groupBy(DAY).agg(F.sum("n"), is_compact).collect()
        if {day: count for day, count, _ in day_stats} != dict(
            df.groupBy(DAY).count().collect()
        ):
            raise RuntimeError(
                f"The sorted copy of {self.path} has other row counts; nothing was replaced"
            )
        return [day for day, _, compact in day_stats if not compact]

    def _replace_pending(self, state: dict) -> None:
        if state["pending"]:
            max_rows = state["rows_per_file"]
            df = PARQUET.read(self.spark, self._sorted).filter(
                F.col(DAY).isin(state["pending"])
            )
            compacted = df.repartition(
                DAY, div(F.col("rank") - 1, max_rows)
            ).sortWithinPartitions(DAY, *_SORT_COLUMNS)
            storage = PARQUET.with_rows_per_file(max_rows)
            storage.replace_partitions(
                compacted.select(self.read().columns), self.path, [DAY], rebalance=False
            )

    def _files_by_day(self) -> dict[int, list[str]]:
        files = defaultdict(list)
        for path in sorted(self.read().inputFiles()):
            day, name = re.search(rf"{DAY}=(-?\d+)/([^/]+)$", path).groups()
            files[int(day)].append(name)
        return files

    def _digests(self, rows_per_file: int) -> dict[int, str]:
        day_files = self._files_by_day().items()
        return {
            day: hashlib.sha256(repr((day, names, rows_per_file)).encode()).hexdigest()
            for day, names in day_files
        }
