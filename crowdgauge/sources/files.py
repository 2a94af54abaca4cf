"""Directory listings and scratch space on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.errors import SettingsError


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.isFile(hadoop_path)


def first_file(spark: SparkSession, folder: str) -> str | None:
    """Return the first file name listed in `folder` (stable across calls), or None if no files."""
    fs, hadoop_path = _open(spark, folder)
    listing = fs.listFiles(hadoop_path, False) if fs.exists(hadoop_path) else None
    return listing.next().getPath().getName() if listing and listing.hasNext() else None


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _open(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crowdgauge-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


class ScratchDir:
    """A temporary directory, unique to this run, under the shared directory.

    As a context manager, it holds every table that `materialize` writes inside the block and
    deletes them on exit, even if the block raises.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = f"{shared_folder(spark)}/crowdgauge-{uuid.uuid4().hex}"
        self._outer = _ACTIVE_SCRATCH_DIR.get()

    def __enter__(self) -> ScratchDir:
        _ACTIVE_SCRATCH_DIR.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _ACTIVE_SCRATCH_DIR.set(self._outer)
        self.discard()

    @property
    def path(self) -> str:
        return self._path

    def hand_out(self, frame: DataFrame) -> DataFrame:
        """Materialize `frame` outside this directory so it stays readable after the block exits."""
        return _write_to_scratch(frame, self._outer)

    def discard(self) -> None:
        """Delete the directory and its contents."""
        fs, hadoop_path = _open(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def discard_at_exit(self) -> ScratchDir:
        """Create the directory and register it for deletion when the application exits."""
        fs, hadoop_path = _open(self._spark, self._path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return self


_ACTIVE_SCRATCH_DIR: ContextVar[ScratchDir | None] = ContextVar(
    "open_scratch", default=None
)


def _write_to_scratch(frame: DataFrame, scratch_dir: ScratchDir | None) -> DataFrame:
    scratch_dir = scratch_dir or ScratchDir(frame.sparkSession).discard_at_exit()
    path = f"{scratch_dir.path}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to the shared directory and read it back, so it survives executor loss.

    Unlike a checkpoint, a Parquet table gives the planner accurate size statistics and supports
    column pruning. It is deleted when the enclosing `ScratchDir` block exits, or at application
    exit if there is no such block.
    """
    return _write_to_scratch(frame, _ACTIVE_SCRATCH_DIR.get())
