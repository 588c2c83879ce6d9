"""Crash-safe, idempotent upserts into a partitioned, file-based table."""

import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators.joins import build_range_filter, join_aggregate
from tickline.sources.files import Files, join, escape_glob_paths
from tickline.sources.lake import PARQUET, Storage, write_schema

# Large updates broadcast up to this many integer keys (tens of megabytes) to avoid shuffling the existing rows.
MAX_BROADCAST_KEYS = 2_000_000


class KeyedTable:
    """A copy-on-write table that replaces rows by key, rewriting only the files that contain an updated key.

    Files are sorted by key, so lookups can skip most of them using file statistics. An update writes its replacement
    files once, to a journal directory next to the table, and commits by recording which file each will replace.
    After the commit, `read` loads any files not yet moved from the journal, and after a crash the next writer
    finishes the moves. An update that fails before committing has no effect. Data files are never deleted; a file
    that loses all its rows stays empty until it is reused. Each update has an increasing version, such as a
    streaming batch ID, and is skipped if the table has already reached that version.

    Keys must not be null, the first key and the partition columns must be integers, and only one writer may run at a
    time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        storage: Storage = PARQUET,
        rows_per_file: int = 250_000,
    ) -> None:
        if storage.format == "delta":
            raise ValueError(
                "Upserts need a format of plain files, such as parquet or orc"
            )
        self.spark = spark
        self.path = join(path)
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.storage = storage.with_rows_per_file(rows_per_file)
        self._files = Files(spark)
        self._journal = f"{self.path}_journal"
        self._staging = join(self._journal, "files")

    @property
    def version(self) -> int | None:
        """The latest committed version, or None until the initial write completes."""
        state = self._state()
        return state and state["version"]

    @property
    def exists(self) -> bool:
        return self.version is not None

    @property
    def notes(self) -> dict:
        """Metadata stored with the latest commit, such as a source offset."""
        return (self._state() or {}).get("notes") or {}

    def read(self) -> DataFrame:
        state = self._state()
        if state is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        table_df = self.storage.read(self.spark, self.path, state["schema"])
        if not (moves := self._open_moves(state)):
            return table_df
        staged_df = self._read_files(self._staging, moves, table_df)
        return table_df.filter(~self._file().isin(list(moves.values()))).unionByName(
            staged_df
        )

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, which may contain duplicates.

        At most the key columns are read from files with no match.
        """
        keys = keys.select(self.key).distinct()
        table_df = self.read()
        if not self._state()["moves"]:
            table_df = self._read_files(
                self.path, self._files_holding(keys, table_df), table_df
            )
        return join_aggregate(table_df, keys, self.key, "semi")

    def forget(self) -> None:
        """Clear the commit state so that the next write reinitializes the table."""
        self._save_state(None)

    def overwrite(
        self,
        df: DataFrame,
        version: int = 0,
        notes: dict | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the table. Rebalancing is unnecessary if `df` is already evenly partitioned by key."""
        self.forget()
        self._write(self._balanced(df) if rebalance else df, self.path)
        self._save_state(
            {
                "version": version,
                "schema": df.schema.toDDL(),
                "notes": notes,
                "moves": {},
                "empty": [],
            }
        )

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        remove: DataFrame | None = None,
        notes: dict | None = None,
    ) -> None:
        """Insert `df`, replacing all existing rows with matching keys. Also delete existing rows with a key in `remove`."""
        keys = df.select(self.key)
        self.update(
            keys if remove is None else keys.union(remove.select(self.key)),
            lambda _: df,
            version,
            notes,
        )

    def update(
        self,
        keys: DataFrame,
        update_fn: Callable[[DataFrame | None], DataFrame],
        version: int | None = None,
        notes: dict | None = None,
    ) -> None:
        """Replace the rows matching `keys` with the result of `update_fn`.

        `update_fn` receives the matching rows, or None if the table does not exist yet. The rows it returns must have
        keys in `keys`, but may belong to other partitions and add columns. `version` defaults to the next version.
        """
        self.complete()
        state = self._state()
        if state is None:
            self.overwrite(update_fn(None), version or 0, notes)
        elif version is None or version > state["version"]:
            keys = keys.select(self.key).distinct()
            table_df = self.read()
            touched_files = self._files_holding(keys, table_df)
            existing_df = self._read_files(self.path, touched_files, table_df)
            updated_df = update_fn(join_aggregate(existing_df, keys, self.key, "semi"))
            merged_df = self._merged(existing_df, keys, updated_df, len(touched_files))
            moves, empty_files = self._stage(merged_df, touched_files, state["empty"])
            state |= {
                "schema": merged_df.schema.toDDL(),
                "notes": notes,
                "moves": moves,
                "empty": empty_files,
            }
            self._save_state(
                state
                | {"version": state["version"] + 1 if version is None else version}
            )
            self.complete()

    def complete(self) -> None:
        """Move any pending files from the journal into the table. Only the writer may call this."""
        state = self._state()
        if state and state["moves"]:
            for staged_file, target_file in self._open_moves(state).items():
                self._files.replace(
                    join(self._staging, staged_file), join(self.path, target_file)
                )
            write_schema(self.spark, self.path, state["schema"])
            self._save_state(state | {"moves": {}})

    def _merged(
        self,
        existing_df: DataFrame,
        keys: DataFrame,
        updated_df: DataFrame,
        num_files: int,
    ) -> DataFrame:
        """Union the existing rows not matching `keys` with the updated rows, and distribute them for writing.

        Rebalancing prevents small updates and partitions from producing many small files. When many files of an
        unpartitioned table are read, the scan already combines them, so unchanged rows are written by the task that
        reads them.
        """
        unchanged_df = join_aggregate(existing_df, keys, self.key, "anti")
        if self.partition_by or num_files <= self.spark.sparkContext.defaultParallelism:
            return self._balanced(
                unchanged_df.unionByName(updated_df, allowMissingColumns=True)
            )
        if len(self.key) == 1 and keys.count() <= MAX_BROADCAST_KEYS:
            unchanged_df = existing_df.join(F.broadcast(keys), self.key, "anti")
        return unchanged_df.unionByName(
            updated_df.hint("rebalance", *self.key), allowMissingColumns=True
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_by)

    def _stage(
        self, df: DataFrame, touched_files: list[str], empty_files: list[str]
    ) -> tuple[dict[str, str], list[str]]:
        """Stage `df` in the journal. Return the staged-to-target file mapping and the files that will be left empty."""
        reusable_files = defaultdict(list)
        for name in (*empty_files, *touched_files):
            reusable_files[posixpath.dirname(name)].append(name)
        moves = {}
        for path in sorted(self._write(df, self._staging).inputFiles()):
            name = "/".join(path.split("/")[-1 - len(self.partition_by) :])
            moves[name] = (reusable_files[posixpath.dirname(name)] or [name]).pop()
        if files_to_truncate := sorted(set(touched_files) - set(moves.values())):
            empty_df = self.storage.write(
                df.drop(*self.partition_by).limit(0), join(self._journal, "no_rows")
            )
            empty_file_path = join(
                self._journal, "no_rows", posixpath.basename(empty_df.inputFiles()[0])
            )
            for name in files_to_truncate:
                self._files.copy(empty_file_path, join(self._staging, name))
                moves[name] = name
        return moves, [name for names in reusable_files.values() for name in names]

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        sorted_df = df.sortWithinPartitions(*self.partition_by, *self.key)
        return self.storage.write(sorted_df, path, self.partition_by, rebalance=False)

    def _files_holding(self, keys: DataFrame, table_df: DataFrame) -> list[str]:
        candidates_df = table_df.filter(build_range_filter(keys, self.key[0])).select(
            *self.key, self._file().alias("_file")
        )
        matched_df = join_aggregate(candidates_df.distinct(), keys, self.key, "semi")
        return sorted(
            name for (name,) in matched_df.select("_file").distinct().collect()
        )

    def _read_files(
        self, base_path: str, names: Iterable[str], template_df: DataFrame
    ) -> DataFrame:
        reader = self.spark.read.format(self.storage.format).option(
            "basePath", base_path
        )
        return reader.load(
            escape_glob_paths(join(base_path, name) for name in names),
            schema=template_df.schema,
        )

    def _file(self) -> Column:
        """Return each row's file path, relative to the table directory."""
        return F.substring_index(
            "_metadata.file_path", "/", -1 - len(self.partition_by)
        )

    def _open_moves(self, state: dict) -> dict[str, str]:
        return {
            src: dst
            for src, dst in state["moves"].items()
            if self._files.exists(join(self._staging, src))
        }

    def _state(self) -> dict | None:
        return self._files.read_json(join(self._journal, "state.json"))

    def _save_state(self, state: dict | None) -> None:
        self._files.write_json(join(self._journal, "state.json"), state)
