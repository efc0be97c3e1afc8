"""Access to a feed's source tables and the derived DataFrames shared across queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jamprint.ml.patterns import Patterns
from jamprint.operators import catalogs, profiles, readings
from jamprint.sources.layers import write_layer
from jamprint.sources.tables import read_table, stream_table
from jamprint.sources.workspace import new_scratch_path

# Years with a location catalogue; the earlier year's coordinates take precedence.
EARLIER_YEAR, LATER_YEAR = 2024, 2025


@dataclass(frozen=True)
class Feed:
    """A directory of feed tables. Derived DataFrames are lazy and optimised with each query."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.folder, name)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream."""
        return stream_table(self.spark, self.folder, name)

    def stateful_stream(
        self, name: str, state_partitions: int | None = None
    ) -> DataFrame:
        """Stream a table with ``state_partitions`` state store partitions (default: one per core).

        Spark takes this count from the session's shuffle partitions and never coalesces small ones,
        so the stream uses a separate session with all other settings copied over.
        """
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items() - session.conf.getAll.items():
            session.conf.set(key, value)
        num_partitions = state_partitions or self.spark.sparkContext.defaultParallelism
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return stream_table(session, self.folder, name)

    def lines(self) -> DataFrame:
        """Return the raw records from all snapshot files."""
        return self.table("snapshot_rows")

    def listing(self) -> DataFrame:
        """Return the file listing of the raw directories."""
        return self.table("snapshot_files")

    def catalogs(self) -> list[DataFrame]:
        """Return the yearly catalogues with their original column names, oldest first."""
        return [self.table(f"locations_{year}") for year in (EARLIER_YEAR, LATER_YEAR)]

    def locations(self) -> DataFrame:
        """Merge the catalogues into one coordinate pair per location."""
        return catalogs.merge_catalogs(self.catalogs())

    def dated_lines(self) -> DataFrame:
        """Return all records, with location id and capture time where available."""
        return readings.dated_lines(self.lines())

    def readings(self) -> DataFrame:
        """Return the records that have a location id, a capture time and a finite weight."""
        return readings.get_valid_readings(self.lines())

    def bronze(self) -> DataFrame:
        """Build the bronze layer rows."""
        return readings.build_bronze_rows(self.lines(), self.locations())

    def silver(self) -> DataFrame:
        """Build the silver layer rows."""
        return readings.build_silver_rows(self.bronze())

    def profiles(self) -> DataFrame:
        """Build the daily profiles without coordinates."""
        return profiles.build_profiles(self.dated_lines())

    def gold(self) -> DataFrame:
        """Build the gold layer rows: daily profiles with coordinates."""
        return profiles.with_coordinates(self.profiles(), self.locations())

    def patterns(self) -> Patterns:
        """Load the reference patterns, which are manually defined daily curves."""
        return Patterns.from_table(self.table("pattern_curves"))

    def clustered(self, with_coordinates: bool = True) -> DataFrame:
        """Assign each imputed profile to the cluster of its nearest reference pattern."""
        return self.patterns().cluster(
            self.gold() if with_coordinates else self.profiles()
        )

    def scratch(self, name: str) -> str:
        """Return a new scratch path for a table written by a query."""
        return new_scratch_path(self.spark, name)

    def store(self, df: DataFrame, name: str) -> str:
        """Write ``df`` to a new scratch path, partitioned by year if present; return the path."""
        path = self.scratch(name)
        write_layer(
            df, path, [column for column in df.columns if column == "year_partition"]
        )
        return path
