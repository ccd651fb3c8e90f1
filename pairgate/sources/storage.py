"""Checkpoint directory helpers and file operations that Spark has no DataFrame API for.

Paths are resolved through the Hadoop FileSystem API, so any storage the cluster can access works.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

# Temporary directories written inside the innermost ``short_lived`` block.
_TEMP_PATHS: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="pairgate-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (temp_paths := _TEMP_PATHS.get()) is not None:
        temp_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which is smaller than a checkpoint and allows column pruning."""
    path = resolve_output_folder(df.sparkSession, None, "table")
    if (temp_paths := _TEMP_PATHS.get()) is not None:
        temp_paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete everything that ``materialize`` or ``stored`` wrote inside the block.

    Yields a variant of ``stored`` for results that must outlive the block.
    """
    outer_context = copy_context()
    token = _TEMP_PATHS.set(temp_paths := [])
    try:
        yield lambda df: outer_context.run(stored, df)
    finally:
        _TEMP_PATHS.reset(token)
        for path in temp_paths:
            FileStore(spark, path).remove(path)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` without running a job. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRDD"
            and (path := leaf.rdd().getCheckpointFile()).isDefined()
        ):
            total_bytes += FileStore(df.sparkSession, path.get()).size(path.get())
        else:
            total_bytes += int(str(leaf.stats().sizeInBytes()))
    return total_bytes


def resolve_output_folder(spark: SparkSession, folder: str | None, prefix: str) -> str:
    """Return ``folder`` if provided, otherwise a unique path under the checkpoint root."""
    return folder or child_path(
        get_checkpoint_root(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def child_path(folder: str, *names: str) -> str:
    """Join ``names`` to ``folder``, escaped to prevent path traversal and paths Spark ignores."""
    escaped = (
        re.sub(r"^[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe="="))
        for name in names
    )
    return "/".join([folder.rstrip("/"), *escaped])


class FileStore:
    """A wrapper around the Hadoop file system that contains ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._store.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the entry names in ``folder``, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._store.listStatus(self._path(folder))
        ]

    def size(self, path: str) -> int:
        return self._store.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._store.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        self._store.delete(self._path(path), True)

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        stream = self._store.create(self._path(temp_path))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        stream = self._store.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
