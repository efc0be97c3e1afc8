"""Shared vector search utilities: input cleaning, bounded-size blocks and ranking.

A search partitions vectors into a bounded number of *cells* and splits each cell into as many
*blocks* as needed. A block is a single row that stores its vectors as arrays. Query blocks specify
the cells to probe, and a task processes only one query block and one data block at a time.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, explode, expr, xxhash64

from jamprint.frames import create_literal_df, top_per_group
from jamprint.llm.arrays import lengths_to_offsets
from jamprint.llm.staging import repartition_by_group, materialize

BLOCK_ROWS = 4096


class Vectors(NamedTuple):
    """A materialized ``table`` of ``id`` and ``vector``, its row ``count`` and max ``width``."""

    table: DataFrame
    count: int
    width: int

    def sample(self, max_rows: int) -> DataFrame:
        """Return a deterministic sample of up to ``max_rows`` rows, independent of partitioning."""
        return self.table.orderBy(xxhash64("id")).limit(max_rows)


class Blocks(NamedTuple):
    """A ``table`` of ``cell``, ``part`` and ``arrays``, with row and part counts per cell."""

    table: DataFrame
    sizes: dict[int, int]
    parts: dict[int, int]

    def with_parts(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add a ``parts`` column with the number of blocks in each row's ``cell``."""
        parts_df = create_literal_df(
            df.sparkSession, list(self.parts.items()), "cell INT, parts INT"
        )
        return df.join(broadcast(parts_df), "cell", how)

    def by_block(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by ``cell`` and ``part``."""
        return repartition_by_group(df, sum(self.parts.values()), "cell", "part")

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the block ``arrays`` on ``cell`` and ``part``. Each block is shuffled only once."""
        blocks_df = self.by_block(self.table).hint("merge")
        return self.by_block(df).join(blocks_df, ["cell", "part"], how)


class Matches(NamedTuple):
    """Scored (query, vector) pairs."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def best(self, k: int) -> "Matches":
        """Return each query's top ``k`` matches by descending score, then ascending ``vec_id``."""
        order = np.lexsort((self.vec_id, -self.score, self.query_id))
        top_k_idx = order[Matches(*(column[order] for column in self)).ranks() <= k]
        return Matches(*(column[top_k_idx] for column in self))

    def ranks(self) -> np.ndarray:
        """Return each match's 1-based rank within its query. Matches must already be sorted."""
        return (
            np.arange(len(self.query_id))
            - np.searchsorted(self.query_id, self.query_id)
            + 1
        )


def prepare_vectors(df: DataFrame) -> Vectors:
    """Materialize the rows that have a non-null ``vec_id`` and a finite ``embedding``.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    valid_df = (
        df.selectExpr(
            "bigint(vec_id) AS id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
        )
        .filter("id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    table = materialize(valid_df, "vectors")
    return Vectors(
        table, *table.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert ``vectors`` to a matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width))
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors)
    return matrix


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices.

    Uses a single matrix product, so small distances are only approximate.
    """
    return (
        np.add.outer((left**2).sum(axis=1), (right**2).sum(axis=1)) - 2 * left @ right.T
    )


def route_to_cells(assign_fn: Callable[[np.ndarray], np.ndarray], width: int) -> Column:
    """Return a column that explodes each ``vector`` into one row per assigned cell.

    ``assign_fn`` maps a matrix of vectors to a matrix of cell ids, with one row per vector.
    """

    @arrow_udf("array<int>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        cells = assign_fn(as_matrix(vectors, width)).astype(np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets([cells.shape[1]] * len(cells)), cells.ravel()
        )

    return explode(assign_cells("vector"))


def pack_blocks(
    vectors: Vectors,
    cell_col: Column,
    build_arrays: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    block_rows: int,
) -> Blocks:
    """Split each cell into blocks and store ``build_arrays(ids, matrix)`` for each block."""
    width = vectors.width
    assigned_df = vectors.table.withColumn("cell", cell_col)
    sizes = dict(assigned_df.groupBy("cell").count().collect())
    layout = Blocks(
        assigned_df,
        sizes,
        {cell: -(-size // block_rows) for cell, size in sizes.items()},
    )

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        arrays = build_arrays(rows["id"].to_numpy(), as_matrix(rows["vector"], width))
        return rows.select(["cell", "part"])[:1].append_column(
            "arrays", [[dump_arrays(arrays)]]
        )

    salted_df = layout.with_parts(assigned_df).withColumn(
        "part", expr("int(pmod(xxhash64(id), parts))")
    )
    groups = layout.by_block(salted_df).groupBy("cell", "part")
    packed_df = groups.applyInArrow(pack_block, "cell INT, part INT, arrays BINARY")
    return layout._replace(table=materialize(packed_df, "vector-blocks"))


def visit(
    blocks: Blocks,
    queries_df: DataFrame,
    search_fn: Callable[[list[np.ndarray], list[np.ndarray]], Matches],
) -> DataFrame:
    """Run ``search_fn`` on the ``arrays`` of each query block and every data block in its cell."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                matches = search_fn(*(load_arrays(side.as_py()) for side in pair))
                yield pa.record_batch(matches._asdict())

    part_expr = "explode(sequence(0, parts - 1)) AS part"
    probes_df = blocks.with_parts(queries_df).selectExpr(
        "int(cell)", part_expr, "arrays AS queries"
    )
    pairs_df = blocks.join(probes_df).select("queries", "arrays")
    return pairs_df.mapInArrow(
        search_batches, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )


def rank_matches(matches: DataFrame, k: int, direction: str) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` matches."""
    top_k_df = top_per_group(matches, ["query_id"], f"score {direction}, vec_id", k)
    return top_k_df.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def dump_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize arrays of any shape into a single binary value."""
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def load_arrays(serialized: bytes) -> list[np.ndarray]:
    """Deserialize the output of :func:`dump_arrays`."""
    return list(np.load(io.BytesIO(serialized)).values())
