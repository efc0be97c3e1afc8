"""A versioned Parquet table with atomic appends, upserts and merges."""

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jamprint.errors import StorageError
from jamprint.frames import top_per_group
from jamprint.operators.joins import split_by_bloom_filter
from jamprint.sources import files
from jamprint.sources.layers import partition_folder, write_layer
from jamprint.sources.workspace import cached

# Compact this many of a partition's folders into one when each covers the same number of appends.
_COMPACTION_FACTOR = 4


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    next_batch: int = 0
    partition_by: Sequence[str] = ()
    schema: dict = field(default_factory=dict)
    versions: dict[str, list[str]] = field(default_factory=dict)
    appends: dict[str, int] = field(default_factory=dict)
    keys: Sequence[str] = ()


class VersionedTable:
    """A Parquet table with atomic commits.

    Spark cannot overwrite a Parquet folder that it is reading, and an interrupted overwrite loses
    rows. Each write therefore creates a new ``version=...`` folder and then publishes a small
    commit file listing the versions that make up each partition. Readers use the latest commit, so
    incomplete writes are never visible. Only one job may write to a table at a time.

    A write may include a ``batch`` ID, numbered consecutively from 0. The ID is committed with the
    rows, and replayed batches are ignored.

    Args:
        spark: Session used to read the table.
        path: Root folder of the table.
        partition_by: Integer date partition columns, such as year, month and day. A merge reads and
            rewrites only the affected partitions. May be omitted for read-only use.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)

    def commits(self) -> int:
        """How many changes have been committed; 0 for a table that does not exist yet."""

        def is_missing(commit_number: int) -> bool:
            return not files.exists(self.spark, self._commit_file(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        head = self._head()
        return self._read(head, head.versions)

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read only the table partitions that occur in ``rows``."""
        head = self._head()
        return self._read(
            head, {part: head.versions.get(part, []) for part in self._touched(rows)}
        )

    def append(
        self, rows: DataFrame, batch: int | None = None, keys: Sequence[str] = ()
    ) -> None:
        """Append ``rows``. With ``keys``, they supersede existing rows on a null-safe key match.

        Tiered compaction periodically merges a partition's newest folders into the one being
        written, so folder count and rewrites per row grow logarithmically with the append count.
        """
        head = self._head()
        if not self._is_due(head, batch):
            return
        head, retained, to_compact = replace(head, keys=keys), dict(head.versions), {}
        candidates = {
            partition
            for partition, count in head.appends.items()
            if _count_folders_to_compact(count + 1)
        }
        with cached(rows) if candidates and self.partition_by else nullcontext():
            for partition in candidates and candidates.intersection(
                self._touched(rows)
            ):
                versions, split_at = retained[partition], -_count_folders_to_compact(
                    head.appends[partition] + 1
                )
                retained[partition], to_compact[partition] = (
                    versions[:split_at],
                    versions[split_at:],
                )
            output_df = self._read(head, to_compact, rows) if to_compact else rows
            self._commit(head, self._gathered(output_df), batch, retained)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` by ``keys`` using merge-on-read instead of rewriting the table."""
        self.append(rows, keys=keys)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        batch: int | None = None,
    ) -> None:
        """Merge ``rows`` into the table.

        ``combine`` reduces its input to one row per key and preserves the columns. It is applied to
        the new rows, then to that result together with the existing rows that match on ``keys``, so
        it must be associative. It may also receive unmatched existing rows and must leave them
        unchanged. The rest of each affected partition is copied without a shuffle, regardless of
        batch size.
        """
        head = self._head()
        if not self._is_due(head, batch):
            return
        new_df = combine(rows)
        if not head.number:
            self._commit(head, self._gathered(new_df), batch, {})
            return
        with cached(new_df):
            candidate_df, unmatched_df = split_by_bloom_filter(
                self.read_partitions_of(new_df), new_df, keys
            )
            merged_df = self._gathered(
                combine(candidate_df.select(new_df.columns).union(new_df))
            )
            self._commit(
                head, merged_df.union(unmatched_df.select(new_df.columns)), batch, {}
            )

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders, which the table's owner can expire while no job is writing."""
        active_versions = self._head().versions
        return [
            f"{self.path}/{version}{partition}"
            for version in files.children(self.spark, self.path, "version=*")
            for partition in self._partitions_in(version)
            if version not in active_versions.get(partition, [])
        ]

    def _commit_file(self, commit_number: int) -> str:
        return f"{self.path}/_commits/{commit_number:012d}.json"

    def _head(self) -> _Commit:
        commit_number = self.commits()
        return _Commit(
            **(
                files.read_json(self.spark, self._commit_file(commit_number))
                if commit_number
                else {}
            )
        )

    def _is_due(self, head: _Commit, batch: int | None) -> bool:
        if head.number and tuple(head.partition_by) != self.partition_by:
            raise StorageError(f"{self.path} is partitioned by {head.partition_by}")
        if batch is not None and batch > head.next_batch:
            raise StorageError(
                f"{self.path} needs batch {head.next_batch} before batch {batch}"
            )
        return batch in (None, head.next_batch)

    def _read(
        self,
        head: _Commit,
        versions: Mapping[str, list[str]],
        new_df: DataFrame | None = None,
    ) -> DataFrame:
        if not head.number:
            raise StorageError(
                f"cannot read {self.path}: nothing has been committed to it"
            )
        schema = StructType.fromJson(head.schema).add("version", "string")
        folders = [
            f"{self.path}/{name}{part}"
            for part, names in versions.items()
            for name in names
        ]
        with files.storage_errors(f"read {self.path}"):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )
        if new_df is not None:
            df = df.unionByName(new_df, allowMissingColumns=True)
        if head.keys and (new_df is not None or len(folders) > len(versions)):
            df = top_per_group(df, head.keys, "version DESC NULLS FIRST", 1)
        return df.selectExpr(*schema.names[:-1])

    def _commit(
        self,
        head: _Commit,
        rows: DataFrame,
        batch: int | None,
        kept: Mapping[str, list[str]],
    ) -> None:
        """Commit ``rows`` as a new version; affected partitions retain only ``kept`` versions."""
        commit_number = head.number + 1
        version = f"version=v{commit_number:012d}-{uuid4().hex[:8]}"
        write_layer(rows, f"{self.path}/{version}", self.partition_by, mode="create")
        versions = dict(head.versions)
        appends = dict(head.appends)
        for partition in self._partitions_in(version):
            versions[partition] = [*kept.get(partition, []), version]
            appends[partition] = (
                appends.get(partition, 0) + 1 if partition in kept else 1
            )
        next_batch = head.next_batch if batch is None else batch + 1
        schema = rows.schema.jsonValue()
        commit = _Commit(
            commit_number,
            next_batch,
            self.partition_by,
            schema,
            versions,
            appends,
            head.keys,
        )
        files.publish_json(self.spark, self._commit_file(commit_number), asdict(commit))

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition columns to avoid writing a small file per task and partition."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def _touched(self, rows: DataFrame) -> list[str]:
        if not self.partition_by:
            return [""]
        return [
            "".join(f"/{partition_folder(*item)}" for item in row.asDict().items())
            for row in rows.select(*self.partition_by).distinct().collect()
        ]

    def _partitions_in(self, version: str) -> list[str]:
        partitions = [""]
        for column in self.partition_by:
            partitions = [
                f"{parent}/{name}"
                for parent in partitions
                for name in files.children(
                    self.spark, self.path, f"{version}{parent}/{column}=*"
                )
            ]
        return partitions


def _count_folders_to_compact(append_count: int) -> int:
    """Return how many existing folders to compact when a partition reaches ``append_count``."""
    return (
        0
        if append_count % _COMPACTION_FACTOR
        else _COMPACTION_FACTOR
        - 1
        + _count_folders_to_compact(append_count // _COMPACTION_FACTOR)
    )
