"""Utilities for small metadata files on any file system accessible to the Spark session."""

import json
import re
import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Append path components to a directory or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so Spark treats the paths literally."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]


class Files:
    """Access markers and reports through the Hadoop FileSystem API, for local, `hdfs://` or `s3a://` paths alike."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, as it appears in file listings."""
        return self._locate(path)[1].toString()

    def glob(self, pattern: str) -> list[str]:
        fs, hadoop_path = self._locate(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]

    def read_json(self, path: str) -> Any:
        """Read a value written by `write_json`, or return None if the file does not exist."""
        if self.exists(path):
            return json.loads(self._text(path))
        # A crash during a non-atomic rename can leave only the fully written temp file.
        try:
            return (
                json.loads(self._text(_get_temp_path(path)))
                if self.exists(_get_temp_path(path))
                else None
            )
        except json.JSONDecodeError:
            return None

    def write_json(self, path: str, value: Any) -> None:
        """Write a value as JSON atomically, so readers never see partial content."""
        if not self.exists(path) and self.read_json(path) is not None:
            self._publish_draft(path)
        fs, temp_path = self._locate(_get_temp_path(path))
        stream = fs.create(temp_path)
        try:
            stream.write(json.dumps(value).encode() + b"\n")
        finally:
            stream.close()
        self._publish_draft(path)

    def new_scratch_folder(self, parent: str) -> tuple[str, Callable[[], object]]:
        """Create a unique directory that is deleted on exit. Return its path and a callback to delete it earlier."""
        path = join(parent, f"scratch-{uuid.uuid4().hex}")
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path, lambda: fs.delete(hadoop_path, True)

    def copy(self, source: str, target: str) -> None:
        (fs, src_path), (_, dst_path) = self._locate(source), self._locate(target)
        self._hadoop.fs.FileUtil.copy(
            fs, src_path, fs, dst_path, False, True, self._conf
        )

    def replace(self, source: str, target: str) -> None:
        """Atomically replace the target with the source. Safe to retry while the source exists."""
        (fs, src_path), (_, dst_path) = self._locate(source), self._locate(target)
        if (
            self._conf.get(f"fs.AbstractFileSystem.{dst_path.toUri().getScheme()}.impl")
            is None
        ):
            # Some object store connectors don't support rename with overwrite, but their uploads are atomic.
            self.copy(source, target)
            return
        rename_enum = self._hadoop.fs.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        fs.mkdirs(dst_path.getParent())
        self._hadoop.fs.FileContext.getFileContext(dst_path.toUri(), self._conf).rename(
            src_path, dst_path, options
        )

    def _publish_draft(self, path: str) -> None:
        self.replace(_get_temp_path(path), path)

    def _text(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        return fs, fs.makeQualified(hadoop_path)


def _get_temp_path(path: str) -> str:
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}.{name}.draft"
