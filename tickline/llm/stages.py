"""A resumable pipeline of corpus processing stages.

Each stage attempt writes to its own directory, which is recorded in a completion marker on success. The marker also
records lineage: the input files for the first stage, and the upstream output directory for the others. Rerunning a
stage therefore invalidates all downstream stages. Outputs are never overwritten or deleted.
"""

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.sources.files import Files, join
from tickline.sources.tables import load, create_small_dataframe

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_FUNNEL_SCHEMA = (
    "stage string, rows_in long, rows_out long, seconds double, path string"
)


@dataclass(frozen=True)
class StagePipeline:
    """A sequence of named stages checkpointed to `out_dir`, which supports only one writer at a time.

    Each stage takes the session, the previous stage's DataFrame, and the directory of input tables.
    """

    spark: SparkSession
    stages: Sequence[tuple[str, Stage]]
    out_dir: str

    def __post_init__(self) -> None:
        if len(dict(self.stages)) < len(self.stages):
            raise ValueError("Stages need different names")

    def run(
        self,
        data_dir: str,
        side_tables: Sequence[str] = (),
        redo_from: str | None = None,
    ) -> DataFrame:
        """Run the stages on `documents`, skipping those that are up to date, and return the final output.

        Changing the files of `documents`, or of the `side_tables` that stages read, triggers a full rerun. Changes to a
        stage's code or parameters are not detected: pass that stage's name as `redo_from`.
        """
        if redo_from is not None and redo_from not in dict(self.stages):
            raise ValueError(f"There is no stage named {redo_from}")
        df = load(self.spark, data_dir, "documents")
        input_version = self._digest(
            [
                join(data_dir, f"{table}.parquet")
                for table in ("documents", *side_tables)
            ]
        )
        for name, stage in self.stages:
            marker = Files(self.spark).read_json(self._marker_path(name))
            if not marker or marker["made_from"] != input_version or name == redo_from:
                marker = self._attempt(name, stage, df, data_dir) | {
                    "made_from": input_version
                }
                Files(self.spark).write_json(self._marker_path(name), marker)
            log.info(
                "%s: %d rows in, %d out", name, marker["rows_in"], marker["rows_out"]
            )
            df = self._read(marker["folder"])
            input_version = marker["folder"]
        return df

    def funnel(self) -> DataFrame:
        """Return `stage, rows_in, rows_out, seconds, path` for each stage the latest run completed or reused."""
        completed, previous_folder = [], None
        for name, _ in self.stages:
            marker = Files(self.spark).read_json(self._marker_path(name))
            if not marker or previous_folder not in (None, marker["made_from"]):
                break
            previous_folder = marker["folder"]
            metrics = (marker[metric] for metric in ("rows_in", "rows_out", "seconds"))
            completed.append((name, *metrics, join(self.out_dir, previous_folder)))
        return create_small_dataframe(self.spark, completed, _FUNNEL_SCHEMA)

    def _attempt(self, name: str, stage: Stage, df: DataFrame, data_dir: str) -> dict:
        folder = f"{name}-{uuid.uuid4().hex}"
        start_time = time.monotonic()
        stage(self.spark, df, data_dir).write.parquet(
            join(self.out_dir, folder), compression="zstd"
        )
        seconds = round(time.monotonic() - start_time, 1)
        return {
            "folder": folder,
            "rows_in": df.count(),
            "rows_out": self._read(folder).count(),
            "seconds": seconds,
        }

    def _digest(self, table_paths: list[str]) -> str:
        """Return a digest of every file's path, size and modification time, without opening any files."""
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(table_paths)
        )
        num_files, metadata_hash = listing.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{num_files} files, hash {metadata_hash}"

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.parquet(join(self.out_dir, folder))

    def _marker_path(self, name: str) -> str:
        return join(self.out_dir, "_stages", f"{name}.json")
