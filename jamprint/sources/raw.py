"""Directory layout and readers for the feeds' raw snapshot and catalog files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jamprint.errors import StorageError
from jamprint.functions import clock, text
from jamprint.schema import MAX_CSV_FIELDS
from jamprint.sources import files
from jamprint.sources.listing import list_files

# Feed CSV dialect: quotes are escaped by doubling, fields may span lines, whitespace is trimmed.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": True,
    "maxColumns": MAX_CSV_FIELDS,
}

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


@dataclass(frozen=True)
class RawLayout:
    """Raw file layout: ``<base>/<feed>/<snapshots>/**`` and ``<base>/<feed>/<catalog>``.

    Attributes:
        base: Root folder with one subfolder per feed, usually one per year.
        feeds: Feeds to read, highest catalog priority first. Defaults to every subfolder of
            ``base`` that has snapshots, sorted by name.
        snapshots: Name of each feed's snapshot folder.
        catalog: Name of each feed's location catalog.
    """

    base: str
    feeds: tuple[str, ...] = ()
    snapshots: str = "snapshots"
    catalog: str = "locations.csv"

    def snapshot_folders(self, spark: SparkSession) -> dict[str, str]:
        """Return each feed's snapshot folder, keyed by feed name."""
        return {
            feed: f"{self.base}/{feed}/{self.snapshots}"
            for feed in self._feed_names(spark)
        }

    def catalog_files(self, spark: SparkSession) -> list[str]:
        """Return each feed's catalog path, in priority order."""
        return [
            f"{self.base}/{feed}/{self.catalog}" for feed in self._feed_names(spark)
        ]

    def list_snapshots(self, spark: SparkSession) -> DataFrame:
        """List all snapshot files, with ``file_path`` as ``<feed>/<path in snapshot folder>``."""
        return self._list(spark, self.snapshots)

    def list_catalogs(self, spark: SparkSession) -> DataFrame:
        """List all catalog files."""
        return self._list(spark, self.catalog)

    def _list(self, spark: SparkSession, subpath: str) -> DataFrame:
        feed_paths = {feed: f"{feed}/{subpath}" for feed in self._feed_names(spark)}
        return list_files(spark, self.base, feed_paths)

    def _feed_names(self, spark: SparkSession) -> list[str]:
        names = list(self.feeds) or [
            name
            for name in sorted(files.children(spark, self.base), key=str.lower)
            if files.exists(spark, f"{self.base}/{name}/{self.snapshots}")
        ]
        if not names:
            raise StorageError(
                f"no folder in {self.base} has a subfolder {self.snapshots}"
            )
        return names


def stream_documents(
    spark: SparkSession, folder: str, feed: str, max_files_per_trigger: int = 100_000
) -> DataFrame:
    """Stream the files in ``folder`` with their content as ``csv_text`` (null if invalid UTF-8).

    ``file_path`` is prefixed with the ``feed`` name. Spark's file source skips names that match
    :func:`jamprint.functions.paths.is_hidden`.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    with files.storage_errors(f"stream snapshots in {folder}"):
        df = reader.load(
            folder, recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_trigger
        )
    relative_path = f"substring(path, {len(files.qualify_path(spark, folder)) + 1})"
    return df.selectExpr(
        f"concat({text.literal(feed)}, {relative_path}) AS file_path",
        f"{clock.from_epoch_seconds('unix_seconds(modificationTime)')} AS arrived_at",
        "try_validate_utf8(string(content)) AS csv_text",
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a location catalog as string columns named after its CSV header."""
    with files.storage_errors(f"read catalogue {path}"):
        return spark.read.options(**CSV_DIALECT).csv(path)
