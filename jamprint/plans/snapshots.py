"""Single entry point for reading raw directories. Snapshot files are identified by content."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jamprint.frames import exprs, union_by_name
from jamprint.operators import documents
from jamprint.operators.joins import lookup_join
from jamprint.operators.readings import FILE_TIME_COLUMNS, with_file_time
from jamprint.sources.listing import read_documents
from jamprint.sources.raw import RawLayout, stream_documents
from jamprint.sources.workspace import materialize

PIECE_CHARS = 8 * 2**20


@dataclass(frozen=True)
class SnapshotFiles:
    """Reader for the files in ``listing`` under ``root``, which may include non-snapshot files.

    If ``any_order`` is set, the five columns are matched by name; otherwise they must be in order.
    """

    root: str
    listing: DataFrame
    any_order: bool = True

    @classmethod
    def of_feeds(cls, spark: SparkSession, raw: RawLayout) -> "SnapshotFiles":
        """Create a reader for all files in every feed's snapshot directory tree."""
        return cls(raw.base, raw.list_snapshots(spark))

    def lines(self) -> DataFrame:
        """Return the snapshot records as strings, with ``file_path`` and ``arrived_at``."""
        return self.timed_lines().drop(*FILE_TIME_COLUMNS)

    def timed_lines(self) -> DataFrame:
        """Return :meth:`lines` with the filename timestamp and capture time, parsed once per file.

        Files are read once and no records are shuffled. Files too large to load whole are instead
        read twice, in chunks, so that an error near the end still rejects the entire file.
        """
        is_large = f"size_bytes > {PIECE_CHARS}"
        files_df = self.listing
        large_files_df = self.listing.filter(is_large)
        if not large_files_df.isEmpty():
            files_df = lookup_join(
                files_df, self._refusals(large_files_df), ["file_path"], "left_anti"
            )
        return _load_with_file_time(
            read_documents(files_df, self.root, PIECE_CHARS), self.any_order
        ).rows

    def without_rows(self, loaded_paths_df: DataFrame) -> DataFrame:
        """Return the listed files missing from ``loaded_paths_df``, each with a ``reason``.

        ``reason`` is null for header-only snapshots. Only the unloaded files are read again.
        """
        unloaded_df = materialize(
            self.listing.join(loaded_paths_df, "file_path", "left_anti")
        )
        return unloaded_df.join(self._refusals(unloaded_df), "file_path", "left").drop(
            "location"
        )

    def _refusals(self, files_df: DataFrame) -> DataFrame:
        contents_df = read_documents(files_df, self.root, PIECE_CHARS)
        rejected_df = documents.load_snapshots(contents_df, self.any_order).refused
        return rejected_df.groupBy("file_path").agg(*exprs("min(reason) AS reason"))


def stream_snapshots(spark: SparkSession, raw: RawLayout) -> documents.LoadResult:
    """Read incoming files from all feeds as two streams: snapshot records and rejected files."""
    feed_dirs = raw.snapshot_folders(spark).items()
    incoming_df = union_by_name(
        stream_documents(spark, path, feed) for feed, path in feed_dirs
    )
    return _load_with_file_time(incoming_df, any_order=True)


def _load_with_file_time(
    contents_df: DataFrame, any_order: bool
) -> documents.LoadResult:
    timestamped_df = with_file_time(contents_df)
    keep_cols = (*documents.FILE_COLUMNS, *FILE_TIME_COLUMNS)
    return documents.load_snapshots(
        timestamped_df, any_order, share_large=False, keep=keep_cols
    )
