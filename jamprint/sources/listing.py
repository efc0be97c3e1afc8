"""Distributed listing and reading of directory trees into DataFrames.

Spark's file sources hold the whole listing on the driver, skip empty files and names that start
with ``_`` or ``.``, and decompress files based on their extension. This module instead lists and
reads files on the executors through Arrow's file systems, with no special handling of file names.
"""

import io
import math
from collections import deque
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from jamprint.errors import StorageError
from jamprint.frames import create_literal_df, repartition_for_compute, union_by_name
from jamprint.schema import DOCUMENT_SCHEMA, LISTING_SCHEMA
from jamprint.sources import files
from jamprint.sources.workspace import materialize

# Maximum subdirectories a task lists itself; the rest are redistributed in the next pass.
FOLDERS_PER_TASK = 64
ENTRIES_PER_BATCH = 10_000

_BYTES_PER_BATCH = 4 * 2**20
_BYTES_PER_TASK = 256 * 2**20
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 2**16
# A file up to this size is fetched with a single read.
_SMALL_FILE_BYTES = 2**16

_BLANK_CHARS = "\ufeff" + "".join(map(chr, range(33)))


def list_files(
    spark: SparkSession, root: str, subpaths: Mapping[str, str] | None = None
) -> DataFrame:
    """List all files under ``root`` as ``file_path``, ``size_bytes``, ``arrived_at``, ``location``.

    Both paths are relative to ``root``. To list only part of the tree, pass ``subpaths`` as a
    mapping of alias to subpath; each ``file_path`` then starts with the alias instead of the subpath.
    """
    subpaths = subpaths or {"": ""}
    for subpath in subpaths.values():
        if not files.exists(spark, f"{root}/{subpath}"):
            raise StorageError(f"cannot list {root}/{subpath}: it does not exist")
    uri = to_arrow_uri(spark, root)
    max_folders = FOLDERS_PER_TASK
    batch_size = ENTRIES_PER_BATCH

    def build_batch(
        prefix: str, location: str, entries: list[tuple[str, fs.FileInfo]]
    ) -> pa.RecordBatch:
        columns = {
            "file_path": [f"{prefix}/{child}".strip("/") for child, _ in entries],
            "size_bytes": pa.array([entry.size for _, entry in entries], pa.int64()),
            "arrived_at": pa.array(
                [entry.mtime for _, entry in entries], pa.timestamp("us")
            ),
            "location": [f"{location}/{child}".strip("/") for child, _ in entries],
            "is_folder": [entry.type == fs.FileType.Directory for _, entry in entries],
        }
        return pa.record_batch(columns)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        folder_budget = max_folders
        for batch in batches:
            pending = deque(zip(*batch.to_pydict().values()))
            while pending:
                prefix, location = pending.popleft()
                path_info = filesystem.get_file_info(f"{base_path}/{location}")
                if path_info.is_file:
                    yield build_batch(prefix, location, [("", path_info)])
                    continue
                entries = []
                for entry in filesystem.get_file_info(fs.FileSelector(path_info.path)):
                    if entry.type == fs.FileType.Directory and folder_budget:
                        folder_budget -= 1
                        pending.append(
                            [f"{path}/{entry.base_name}" for path in (prefix, location)]
                        )
                    else:
                        entries.append((entry.base_name, entry))
                for start in range(0, len(entries), batch_size):
                    yield build_batch(
                        prefix, location, entries[start : start + batch_size]
                    )

    listing_dfs = []
    schema = f"{LISTING_SCHEMA}, location STRING, is_folder BOOLEAN"
    folders_df = create_literal_df(
        spark, list(subpaths.items()), "file_path STRING, location STRING"
    )
    while True:
        entries_df = materialize(folders_df.mapInArrow(walk, schema))
        listing_dfs.append(entries_df.filter("NOT is_folder").drop("is_folder"))
        folders_df = entries_df.filter("is_folder").select("file_path", "location")
        if folders_df.isEmpty():
            return union_by_name(listing_dfs)
        folders_df = repartition_for_compute(folders_df, "location")


def fingerprint_listing(listing_df: DataFrame) -> str:
    """Return a fingerprint that changes when a listed file is added, removed, resized or rewritten."""
    checksum_expr = "sum(xxhash64(file_path, size_bytes, arrived_at)::DECIMAL(19))"
    return listing_df.selectExpr(f"concat_ws(' ', count(*), {checksum_expr})").first()[
        0
    ]


def read_documents(
    listing_df: DataFrame, root: str, chunk_chars: int = -1
) -> DataFrame:
    """Read the listed files into ``csv_text``, which is null for unreadable or invalid UTF-8 content.

    If ``chunk_chars`` is set, longer files are split into several rows, each with the header and
    about that many characters of records. At most the first 64 KB of an image or other binary
    file are read.
    """
    spark = listing_df.sparkSession
    uri = to_arrow_uri(spark, root)
    max_single_read_bytes = (
        _SMALL_FILE_BYTES if chunk_chars < 0 else min(chunk_chars, _SMALL_FILE_BYTES)
    )

    def read_records(reader: io.TextIOWrapper, min_chars: int) -> str:
        parts = [reader.read(min_chars) + reader.readline()]
        quote_count = parts[0].count('"')
        while quote_count % 2 and parts[-1]:
            parts.append(reader.readline())
            quote_count += parts[-1].count('"')
        return "".join(parts)

    def read_chunks(filesystem: fs.FileSystem, path: str) -> Iterator[str | None]:
        try:
            with filesystem.open_input_file(path) as stream:
                if (size := stream.size()) <= max_single_read_bytes:
                    yield stream.read(size).decode()
                    return
                reader, header = io.TextIOWrapper(stream, "utf-8", newline="\n"), ""
                while not header.strip(_BLANK_CHARS) and (
                    record := read_records(reader, 0)
                ):
                    header += record
                yield header + read_records(reader, chunk_chars)
                while chunk := read_records(reader, chunk_chars):
                    yield header + chunk
        except (OSError, UnicodeDecodeError):
            yield None

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            buffer, buffer_size = [], 0
            for row_index, location in enumerate(batch["location"].to_pylist()):
                for chunk in read_chunks(filesystem, f"{base_path}/{location}"):
                    if buffer_size > _BYTES_PER_BATCH:
                        yield with_csv_text(batch, buffer)
                        buffer, buffer_size = [], 0
                    buffer.append((row_index, chunk))
                    buffer_size += len(chunk or "")
            yield with_csv_text(batch, buffer)

    def with_csv_text(
        batch: pa.RecordBatch, buffer: list[tuple[int, str | None]]
    ) -> pa.RecordBatch:
        row_indices, chunks = map(list, zip(*buffer))
        return batch.take(row_indices).set_column(
            2, "csv_text", pa.array(chunks, pa.string())
        )

    repartitioned_dfs = list(_repartition_by_file_size(listing_df))
    if not repartitioned_dfs:
        return create_literal_df(spark, [], DOCUMENT_SCHEMA)
    return union_by_name(repartitioned_dfs).mapInArrow(read_files, DOCUMENT_SCHEMA)


def to_arrow_uri(spark: SparkSession, root: str) -> str:
    """Convert a Spark path to the equivalent Arrow file system URI."""
    scheme, _, rest = files.qualify_path(spark, root).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def _repartition_by_file_size(listing_df: DataFrame) -> Iterator[DataFrame]:
    """Yield the large and small files separately, each repartitioned by estimated read cost.

    Small files are range-partitioned by path, because adjacent files have similar rows that are
    cheaper to store together. Large files are hash-partitioned to avoid skew, because one
    directory may contain them all.
    """
    size_expr = "coalesce(size_bytes, 0)"
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    is_large = f"{size_expr} > {_SMALL_FILE_BYTES}"
    is_small = f"{size_expr} <= {_SMALL_FILE_BYTES}"
    cost_exprs = (
        f"sum({size_expr} + {_OPEN_COST_BYTES}) FILTER (WHERE {predicate})"
        for predicate in (is_large, is_small)
    )
    for predicate, cost in zip(
        (is_large, is_small), listing_df.selectExpr(*cost_exprs).first()
    ):
        if cost:
            files_df = listing_df.filter(predicate).select(
                "file_path", "arrived_at", "location"
            )
            repartition = (
                files_df.repartitionByRange
                if predicate == is_small
                else files_df.repartition
            )
            yield repartition(
                max(math.ceil(cost / _BYTES_PER_TASK), parallelism), "location"
            )
