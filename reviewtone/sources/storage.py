"""Storage for temporary tables and published job outputs.

Outputs are never overwritten. Each run writes a new numbered release and commits it by creating
one empty marker file, which is atomic on every file system and object store::

    <folder>/000002-5f1c0a9e/<table>/part-*.parquet
    <folder>/_published/000002/5f1c0a9e

Readers only see releases with a commit marker, so a failed run leaves the previous release current
and a rerun replaces all of a job's tables atomically. A folder supports one writer at a time.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reviewtone.concurrency import map_concurrently

_MARKER_DIR = "_published"
_FINGERPRINT_FILE = "basis.json"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all cluster nodes, as set by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewtone-"))
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if set, otherwise a unique path for this run in the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{shared_folder(spark)}/reviewtone/{job_name}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    folder = job_folder(spark, None, "scratch")
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a temporary table in the shared folder and read it back.

    This truncates the lineage, so losing an executor causes a re-read instead of a recomputation.
    """
    return _write_table(rows, f"{scratch_folder(rows.sparkSession)}/rows", partition_by)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage like :func:`materialize`, but preserve the existing partitions.

    Use this for data that is always scanned in full, such as the training set of an iterative fit.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def pinned(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a partitioned DataFrame to executor disks so that a loop shuffles it only once.

    Spark keeps partitioning metadata for a materialized cache, but not for a checkpoint or a
    temporary table. ``rows`` should come from stored tables, which lost partitions are rebuilt from.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class Release:
    """One version of a job's output: a folder of Parquet tables and small JSON documents."""

    spark: SparkSession
    path: str
    number: int

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` to ``table`` and return the stored table."""
        return _write_table(rows, f"{self.path}/{table}", partition_by)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return them keyed by name."""
        stored = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, stored))

    def read(self, table: str) -> DataFrame:
        """Read one of the release's tables."""
        return self.spark.read.parquet(f"{self.path}/{table}")

    def part(self, name: str) -> "Release":
        """Return a nested release in a subfolder, which is published together with its parent."""
        return Release(self.spark, f"{self.path}/{name}", self.number)

    def has(self, name: str) -> bool:
        """Return whether the release contains a table or document with this name."""
        return exists(self.spark, f"{self.path}/{name}")

    def size(self, table: str) -> int:
        """Return the storage size of a table in bytes."""
        fs, path = _get_fs_and_path(self.spark, f"{self.path}/{table}")
        return fs.getContentSummary(path).getLength()

    def write_json(self, name: str, document: dict) -> None:
        """Write settings or other metadata as a small JSON file alongside the tables."""
        fs, path = _get_fs_and_path(self.spark, f"{self.path}/{name}")
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        """Read a document written by :meth:`write_json`."""
        fs, path = _get_fs_and_path(self.spark, f"{self.path}/{name}")
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


def find_release(spark: SparkSession, folder: str, number: int) -> Release | None:
    """Return the release with this number, or ``None`` if it has not been published."""
    fs, marker_dir = _get_fs_and_path(spark, f"{folder}/{_MARKER_DIR}/{number:06d}")
    if not (fs.exists(marker_dir) and (markers := fs.listStatus(marker_dir))):
        return None
    return Release(
        spark, f"{folder}/{number:06d}-{markers[0].getPath().getName()}", number
    )


def list_releases(spark: SparkSession, folder: str) -> list[Release]:
    """List the published releases in ``folder``, oldest first."""
    return list(
        takewhile(bool, (find_release(spark, folder, number) for number in count()))
    )


def latest_release(spark: SparkSession, folder: str) -> Release | None:
    """Return the latest release, or ``None`` if nothing has been published yet.

    Release numbers are contiguous, so exponential search stays cheap even for long-running streams.
    """
    latest, stride = find_release(spark, folder, 0), 1
    while latest and stride:
        candidate = find_release(spark, folder, latest.number + stride)
        latest, stride = (candidate, 2 * stride) if candidate else (latest, stride // 2)
    return latest


def current_release(spark: SparkSession, folder: str) -> Release:
    """Return the latest release, or raise ``FileNotFoundError`` if there is none."""
    release = latest_release(spark, folder)
    if release is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return release


def find_matching_release(
    spark: SparkSession, folder: str, basis: str | None
) -> Release | None:
    """Return the latest release if its fingerprint matches ``basis``, otherwise ``None``.

    This distinguishes a restart, which can reuse completed work, from a run on different input.
    """
    release = latest_release(spark, folder)
    is_reusable = (
        release
        and release.has(_FINGERPRINT_FILE)
        and release.read_json(_FINGERPRINT_FILE) == {"digest": basis}
    )
    return release if is_reusable else None


@contextmanager
def publish(
    spark: SparkSession,
    folder: str,
    number: int | None = None,
    basis: str | None = None,
) -> Iterator[Release]:
    """Open the next release in ``folder`` and commit it only if the block exits without error.

    ``basis`` is a fingerprint of the input and settings, used by :func:`find_matching_release`.
    """
    if number is None:
        previous = latest_release(spark, folder)
        number = previous.number + 1 if previous else 0
    attempt_id = uuid.uuid4().hex[:8]
    release = Release(spark, f"{folder}/{number:06d}-{attempt_id}", number)
    yield release
    if basis:
        release.write_json(_FINGERPRINT_FILE, {"digest": basis})
    fs, marker = _get_fs_and_path(
        spark, f"{folder}/{_MARKER_DIR}/{number:06d}/{attempt_id}"
    )
    fs.create(marker, False).close()


class ProgressLog:
    """Publishes the completed steps of an iterative job so that a new application can resume it.

    Only the latest step is needed for recovery, so each step deletes the previous step's folder,
    provided that this instance created it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._made_last: Release | None = None

    def last(self) -> Release | None:
        """Return the last completed step, if any. Steps are numbered from 0."""
        return latest_release(self._spark, self._folder)

    @contextmanager
    def step(self) -> Iterator[Release]:
        """Open the next step and commit it if the block exits without error."""
        with publish(self._spark, self._folder) as release:
            yield release
        if self._made_last:
            fs, path = _get_fs_and_path(self._spark, self._made_last.path)
            fs.delete(path, True)
        self._made_last = release


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, as required by a catalog."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def collect_escaped_paths(files_df: DataFrame) -> list[str]:
    """Collect the distinct ``path`` values of a file listing, with glob characters escaped.

    Spark treats a name like ``part[1].csv`` as a glob pattern. Without escaping, a reader opens
    ``part1.csv`` instead, and a stream lists that file twice.
    """
    paths = set(files_df.select("path").toArrow()["path"].to_pylist())
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in sorted(paths)]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``, on any storage Spark supports."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def _write_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return a location's Hadoop ``FileSystem`` and ``Path``, for any storage Spark supports."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
