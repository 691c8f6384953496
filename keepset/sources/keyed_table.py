"""Idempotent upserts into plain Parquet directories."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from keepset.functions.text import quoted
from keepset.sources.folders import exists, get_folder_size, list_subfolders

# Maximum number of directories that a reader has to merge.
_MAX_LIVE_FOLDERS = 8


class _VersionRange(NamedTuple):
    """The inclusive range of versions stored in one directory."""

    first: int
    last: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base directory plus deltas.

    Each upsert has an increasing version and its own directory, which makes it atomic for readers
    and idempotent. An upsert periodically compacts recent directories into its own. A large
    directory is rewritten only once the later ones together reach its size. Cleanup of superseded
    directories is left to the storage retention policy.

    Keys must be non-null. By default, the latest row for each key is kept. Pass ``merge`` to
    aggregate to one row per key instead; it must be commutative and associative.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] | None = None

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows``, which must be unique by key, unless the version is already committed."""
        ranges_to_compact = self._worth_folding(self._live_spans())
        if ranges_to_compact:
            # Sort by key so readers filtering on recent hours or days can skip older data.
            rows = self._combine([*map(self._read_span, ranges_to_compact), rows])
            rows = rows.sortWithinPartitions(*self.keys)
        self._write(
            rows,
            _VersionRange(
                ranges_to_compact[0].first if ranges_to_compact else version, version
            ),
        )

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows``, unless the version is already committed."""
        self._write(rows, _VersionRange(0, version))

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the latest snapshot, or the last one before a version. Return None if absent."""
        live_ranges = self._live_spans(before)
        return (
            self._combine(
                [self._read_span(version_range) for version_range in live_ranges]
            )
            if live_ranges
            else None
        )

    def read_unmerged(
        self, since: int = 0, before: int | None = None
    ) -> DataFrame | None:
        """Union the directories that hold versions in the given range, without deduplicating keys.

        This lets a caller that needs only a few keys filter before merging.
        """
        dfs = [
            self._read_span(version_range)
            for version_range in self._live_spans(before)
            if version_range.last >= since
        ]
        return reduce(DataFrame.unionByName, dfs) if dfs else None

    def latest_version(self) -> int:
        """Return the highest committed version, or -1 if there is none."""
        return max(
            (version_range.last for version_range in self._live_spans()), default=-1
        )

    def _combine(self, version_dfs: Sequence[DataFrame]) -> DataFrame:
        """Merge the base with later deltas. Rows with unchanged keys bypass the aggregation."""
        base_df, *delta_dfs = version_dfs
        if not delta_dfs:
            return base_df
        changes_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("_order", lit(i)) for i, df in enumerate(delta_dfs, 1)),
        )
        keys = list(self.keys)
        if self.merge:
            affected_df = base_df.join(changes_df, keys, "left_semi")
            merged_df = self.merge(affected_df.unionByName(changes_df.drop("_order")))
        else:
            latest_row = max_by(struct(*map(quoted, base_df.columns)), "_order")
            merged_df = (
                changes_df.groupBy(*keys)
                .agg(latest_row.alias("_newest"))
                .select("_newest.*")
            )
        return base_df.join(changes_df, keys, "left_anti").unionByName(merged_df)

    def _worth_folding(self, live_ranges: list[_VersionRange]) -> list[_VersionRange]:
        if len(live_ranges) < _MAX_LIVE_FOLDERS:
            return []
        sizes = [
            get_folder_size(self.spark, self._folder(version_range))
            for version_range in live_ranges
        ]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return live_ranges[next(compactable_indices, -1) :]

    def _live_spans(self, before: int | None = None) -> list[_VersionRange]:
        """Return the live version ranges, oldest first.

        Scans a single directory listing newest first, so superseded directories are never opened.
        """
        all_ranges = (
            _VersionRange(*map(int, name.split("-")))
            for name in list_subfolders(self.spark, self.path)
        )
        live_ranges = []
        for version_range in sorted(all_ranges, key=lambda r: r.last, reverse=True):
            is_visible = before is None or version_range.last < before
            if is_visible and exists(
                self.spark, f"{self._folder(version_range)}/_SUCCESS"
            ):
                live_ranges.insert(0, version_range)
                before = version_range.first
        return live_ranges

    def _folder(self, version_range: _VersionRange) -> str:
        return f"{self.path}/{version_range.first:09d}-{version_range.last:09d}"

    def _read_span(self, version_range: _VersionRange) -> DataFrame:
        return self.spark.read.parquet(self._folder(version_range))

    def _write(self, rows: DataFrame, version_range: _VersionRange) -> None:
        if version_range.last > self.latest_version():
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(self._folder(version_range), mode="overwrite")
