"""Working directories on shared storage, so that data survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickline.parallel import run_concurrently
from tickline.sources.files import Files, join


def get_shared_root(spark: SparkSession) -> str:
    """The library's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickline-"))
        root = sc.getCheckpointDir()
    return join(root, "tickline")


def resolve_output_dir(
    spark: SparkSession, out_dir: str | None, dir_prefix: str
) -> str:
    """Return `out_dir` if given, otherwise a unique path on shared storage that outlives the application."""
    return (
        str(out_dir)
        if out_dir
        else join(get_shared_root(spark), f"{dir_prefix}-{uuid.uuid4().hex}")
    )


class IterativeMaterializer:
    """Materialize each iteration of a loop, deleting the previous result once the new one is written."""

    def __init__(self) -> None:
        self._free: Callable[[], object] = lambda: None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        path, cleanup = Files(spark).new_scratch_folder(get_shared_root(spark))
        rows.write.parquet(path, mode="append", compression="zstd")
        self.free()
        self._free = cleanup
        return spark.read.schema(rows.schema).parquet(path)

    def free(self) -> None:
        self._free()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to temporary Parquet files, kept until the application exits, and read them back.

    This truncates lineage in loops and avoids expensive recomputation downstream. Unlike a
    checkpoint, the copy is columnar, has a known size and can be counted from its footers.
    """
    return IterativeMaterializer().store(rows)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
