"""Directory utilities and atomic writes for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from carbon_strata.session import new_scratch_path

_VERSION_NAME = re.compile(r"\d{12}\.(full|merged|delta)")
SUPERSEDED_DIR = "_superseded"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Raises if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory under the shared directory and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    registry = CreatedPathRegistry(spark)
    make_folder(spark, path)
    registry.paths.add(path)
    try:
        yield path
    finally:
        registry.remove(path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not exist, creating any missing parents."""
    fs, source_path = _locate(spark, path)
    target_path = _locate(spark, target)[1]
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {path} to {target}")


def archive_and_replace(
    spark: SparkSession, folder: str, names: Iterable[str], staging: str, archive: str
) -> None:
    """Move entries of ``folder`` to a new ``archive``, replacing each with its match in ``staging``, if any."""
    fs = _locate(spark, folder)[0]
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    staged_names = set(list_entry_names(spark, staging))
    make_folder(spark, archive)

    def move_entry(name: str, source: str, target: str) -> None:
        if not fs.rename(path_cls(f"{source}/{name}"), path_cls(f"{target}/{name}")):
            raise OSError(f"could not move {name} from {source} to {target}")

    for name in names:
        move_entry(name, folder, archive)
        if name in staged_names:
            move_entry(name, staging, folder)


class CreatedPathRegistry:
    """Tracks the paths created by this run. The library never deletes any other path."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.paths: set[str] = set()

    def remove(self, path: str) -> None:
        """Recursively delete a registered path. Raises ``KeyError`` if it is not in ``paths``."""
        self.paths.remove(path)
        fs, hadoop_path = _locate(self._spark, path)
        fs.delete(hadoop_path, True)


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if there is no such directory."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


class OutputFolder:
    """An output directory that external tools can read directly. Each write replaces the previous output.

    The library identifies its own files by name prefix and leaves all others untouched. Files from
    previous runs are not deleted but archived under ``_superseded``, which readers skip.
    """

    _PREFIX = "strata-"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.pattern = f"{self.path}/{self._PREFIX}part-*"
        self._own = CreatedPathRegistry(spark)

    def names(self) -> list[str]:
        """Return the names of the current output files."""
        return [
            name
            for name in list_entry_names(self.spark, self.path)
            if name.startswith(f"{self._PREFIX}part-")
        ]

    def replace(self, write: Callable[[str], None]) -> None:
        """Call ``write`` with a staging path and publish its files. If ``write`` fails, the old output is preserved."""
        attempt_id = uuid.uuid4().hex
        staging = f"{self.path}/_staging-{attempt_id}"
        write(staging)
        self._own.paths.add(staging)
        for name in self.names():
            if f"{self.path}/{name}" in self._own.paths:
                self._own.remove(f"{self.path}/{name}")
            else:
                move(
                    self.spark,
                    f"{self.path}/{name}",
                    f"{self.path}/{SUPERSEDED_DIR}/{attempt_id}/{name}",
                )
        for name in list_entry_names(self.spark, staging):
            if name.startswith("part-"):
                move(
                    self.spark, f"{staging}/{name}", f"{self.path}/{self._PREFIX}{name}"
                )
                self._own.paths.add(f"{self.path}/{self._PREFIX}{name}")
        self._own.remove(staging)


class VersionedFolder:
    """A directory that commits each Spark write as a numbered subdirectory, visible only once complete.

    A ``full`` version replaces all earlier versions, a ``delta`` appends to them, and a ``merged`` version
    replaces the preceding deltas. A failed job therefore leaves the previous data readable, and replacing
    output never deletes other writers' files. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._own = CreatedPathRegistry(spark)

    def current_paths(self) -> list[str]:
        """Return the paths in the current snapshot: the latest full version and the active versions after it."""
        return [f"{self.path}/{name}" for name in self._current_names()]

    def next_version(self) -> int:
        """Return the version number for the next write."""
        names = self._current_names()
        return int(names[-1].partition(".")[0]) + 1 if names else 0

    def add(self, write: Callable[[str], None], version: int | None = None) -> None:
        """Call ``write`` with a staging path and commit its output as a delta. Idempotent for a given ``version``."""
        self._publish(
            write, f"{self.next_version() if version is None else version:012d}.delta"
        )

    def replace(self, write: Callable[[str], None], keep_base: bool = False) -> str:
        """Call ``write`` with a staging path, commit its output as the new snapshot, and return the version path.

        With ``keep_base``, only versions after the latest full version are replaced. The previous
        snapshot is retained for in-flight readers; older versions written by this instance are
        deleted to limit storage growth in long-running jobs.
        """
        stale_paths = self._own.paths - set(self.current_paths())
        path = self._publish(
            write, f"{self.next_version():012d}.{'merged' if keep_base else 'full'}"
        )
        for stale_path in stale_paths:
            self._own.remove(stale_path)
        return path

    def _current_names(self) -> list[str]:
        current = []
        for name in filter(
            _VERSION_NAME.fullmatch, list_entry_names(self.spark, self.path)
        ):
            if not name.endswith(".delta"):
                current = [
                    base
                    for base in current[:1]
                    if base.endswith(".full") and name.endswith(".merged")
                ]
            current.append(name)
        return current

    def _publish(self, write: Callable[[str], None], name: str) -> str:
        staging = f"{self.path}/_staging-{uuid.uuid4().hex}"
        target = f"{self.path}/{name}"
        write(staging)
        if exists(self.spark, target):
            self._own.paths.add(staging)
            self._own.remove(staging)
        else:
            move(self.spark, staging, target)
            self._own.paths.add(target)
        return target
