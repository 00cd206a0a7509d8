"""A log-structured table with atomic incremental commits and low write amplification."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewtone.sources.storage import Release, find_release, latest_release, publish

_COMPACTION_THRESHOLD = 2


@dataclass(frozen=True)
class SegmentedTable:
    """A table stored as Parquet directories (*segments*); the latest release lists the active ones.

    Passing ``merge``, a function that combines rows with the same key, makes it a merge-on-read
    table: each commit writes only its own rows, and reads merge them across segments.

    A segment is compacted with all newer ones only when their total size reaches twice its own.
    A small commit therefore does not rewrite a large table, and both the number of active
    segments and the number of rewrites per row are roughly logarithmic in the table size.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df

    def segments(self) -> dict[str, int]:
        """Return the size in bytes of each active segment, keyed by relative path, oldest first."""
        release = latest_release(self.spark, self.folder)
        return release.read_json("segments.json") if release else {}

    def read(self, segments: list[str] | None = None) -> DataFrame:
        """Read the table as of the latest commit, or only the given segments."""
        names = self.segments() if segments is None else segments
        paths = [f"{self.folder}/{name}" for name in names]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return self.merge(df) if len(paths) > 1 else df

    def has_step(self, commit_id: int) -> bool:
        """Return whether the given commit has completed."""
        return find_release(self.spark, self.folder, commit_id) is not None

    def since(self, offset: int) -> tuple[DataFrame, int]:
        """Return the rows added after the first ``offset`` commits, and the total commit count."""
        new_segments = []
        while release := find_release(
            self.spark, self.folder, offset + len(new_segments)
        ):
            new_segments += self._entry(release, "rows")
        return self.read(new_segments), offset + len(new_segments)

    def notes(self) -> dict | None:
        """Return the metadata stored with the latest commit, if any."""
        release = latest_release(self.spark, self.folder)
        return (
            release.read_json("notes.json")
            if release and release.has("notes.json")
            else None
        )

    def add(
        self,
        df: DataFrame,
        commit_id: int | None = None,
        merged: bool = False,
        notes: dict | None = None,
    ) -> DataFrame:
        """Publish ``df`` as the next commit, or as ``commit_id``, and return the stored rows.

        Set ``merged`` if the rows are already merged, to write them without a shuffle. ``notes``
        is metadata committed atomically with the rows.
        """
        segments = self.segments()
        with publish(self.spark, self.folder, commit_id) as release:
            stored_df = release.write("rows", df if merged else self.merge(df))
            segments |= self._entry(release, "rows")
            if to_compact := select_segments_to_compact(segments):
                release.write("combined", self.read(to_compact))
                retained_segments = {
                    name: size
                    for name, size in segments.items()
                    if name not in to_compact
                }
                segments = retained_segments | self._entry(release, "combined")
            release.write_json("segments.json", segments)
            if notes:
                release.write_json("notes.json", notes)
        return stored_df

    def _entry(self, release: Release, table_name: str) -> dict[str, int]:
        return {
            f"{release.path}/{table_name}".removeprefix(
                f"{self.folder}/"
            ): release.size(table_name)
        }


def select_segments_to_compact(segments: dict[str, int]) -> list[str]:
    """Return the oldest segment eligible for compaction and all newer ones, or an empty list.

    A segment is eligible when the newer ones total at least ``_COMPACTION_THRESHOLD`` times its
    size.
    """
    names = list(segments)
    sizes = list(segments.values())
    for i, size in enumerate(sizes[:-1]):
        if sum(sizes[i + 1 :]) >= _COMPACTION_THRESHOLD * size:
            return names[i:]
    return []
