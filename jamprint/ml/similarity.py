"""Nearest-neighbor search over location profiles without an all-pairs comparison.

The feature space is partitioned into boxes with roughly equal row counts, and Spark groups the
profiles by box. The first pass finds each profile's neighbors within its own box, and the farthest
one sets the search radius. The second pass probes only boxes within that radius, limited to a fixed
number of the nearest, so shuffle size grows linearly with the number of profiles.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from jamprint.frames import exprs, top_per_group
from jamprint.functions import numeric
from jamprint.ml.boxes import Boxes, find_nearest_neighbors, to_profile_matrix
from jamprint.operators.features import build_feature_vectors
from jamprint.operators.joins import lookup_join
from jamprint.settings import SEED
from jamprint.sources.workspace import materialize

PROFILES_PER_BLOCK = 1024
PROBES = 16

# Box boundaries are built from a sample, which these two constants cap at about a million profiles.
# IDs are 32-bit, so even at that cap a box holds at most about 2**16 profiles.
_SAMPLES_PER_BOX = 16
_MAX_BOXES = 2**16

# To limit skew, a box's queries are salted into groups of this many times the target box size.
_VISITORS_PER_HOST = 32

_MATCH_SCHEMA = "id INT, similar_ids ARRAY<INT>, distances ARRAY<DOUBLE>"


def similar_profiles(
    profiles: DataFrame,
    count: int = 5,
    profiles_per_block: int = PROFILES_PER_BLOCK,
    max_boxes: int = _MAX_BOXES,
    probes: int | None = PROBES,
) -> DataFrame:
    """Find each location's ``count`` nearest neighbors by Euclidean distance.

    Missing values are treated as 0. Each query searches at most ``probes`` boxes of
    ``profiles_per_block`` profiles. The defaults achieve over 90% recall; pass ``probes=None`` for
    an exact search.
    """
    points = materialize(build_feature_vectors(profiles).filter("id IS NOT NULL"))

    # Keep at most count + 1 copies of identical profiles, since no query can need more.
    candidates_df = materialize(top_per_group(points, ["curve"], "id", count + 1))
    num_candidates = candidates_df.count()
    block_size = max(profiles_per_block, math.ceil(num_candidates / max_boxes))
    pairs_df = _search(
        candidates_df.drop("rank_no"),
        count,
        block_size,
        probes and max(probes, count + 1),
    )
    if num_candidates < points.count():
        pairs_df = pairs_df.unionByName(
            _match_duplicate_profiles(points, candidates_df, count)
        )
    ranked_df = top_per_group(pairs_df, ["id"], "distance, similar_id", count)
    return ranked_df.select("id", "rank_no", "similar_id", "distance")


def _search(points: DataFrame, count: int, block: int, probes: int | None) -> DataFrame:
    sample_fraction = _SAMPLES_PER_BOX / block
    sample_df = points.filter(
        f"{numeric.uniform(SEED, 'id')} < {numeric.double_literal(sample_fraction)}"
    )
    boxes = Boxes.around(to_profile_matrix(sample_df.toArrow()), _SAMPLES_PER_BOX)

    def assign_boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "box", pa.array(boxes.locate(to_profile_matrix(batch)), pa.int32())
            )

    assigned_df = points.mapInArrow(
        assign_boxes, "id INT, curve ARRAY<DOUBLE>, box INT"
    )
    state_schema = "curve ARRAY<DOUBLE>, box INT, radius DOUBLE, visits ARRAY<INT>"
    search_local = _make_local_box_search(boxes, count, probes)
    local_df = materialize(
        assigned_df.groupBy("box").applyInArrow(
            search_local, f"{_MATCH_SCHEMA}, {state_schema}"
        )
    )

    probes_df = local_df.selectExpr(
        "id", "curve", "radius", "explode(array_remove(visits, box)) box"
    )
    salt_count_expr = f"ceil(count(*) / {_VISITORS_PER_HOST * block}) AS parts"
    salt_counts_df = materialize(probes_df.groupBy("box").agg(*exprs(salt_count_expr)))
    queries_df = lookup_join(probes_df, salt_counts_df, ["box"], "inner").selectExpr(
        "box AS to_box",
        "pmod(xxhash64(id), parts) AS to_part",
        "id AS visitor",
        "curve AS visitor_curve",
        "radius",
    )
    candidates_df = lookup_join(local_df, salt_counts_df, ["box"], "inner").selectExpr(
        "box", "explode(sequence(0, parts - 1)) AS part", "id", "curve"
    )
    cross_box_df = (
        queries_df.groupBy("to_box", "to_part")
        .cogroup(candidates_df.groupBy("box", "part"))
        .applyInArrow(_make_cross_box_search(count), _MATCH_SCHEMA)
    )
    matches_df = local_df.select(cross_box_df.columns).union(cross_box_df)
    pair_expr = "inline(arrays_zip(similar_ids, distances)) AS (similar_id, distance)"
    return matches_df.selectExpr("id", pair_expr)


def _make_local_box_search(
    boxes: Boxes, count: int, probes: int | None
) -> Callable[[pa.Table], pa.Table]:
    def search(block: pa.Table) -> pa.Table:
        curves = to_profile_matrix(block)
        neighbors = find_nearest_neighbors(
            curves, curves, block["id"].to_numpy(), count, skip_own=True
        )
        columns = {name: block[name] for name in block.column_names}
        boxes_to_probe = boxes.near(curves, neighbors.radius, probes)
        return pa.table({**columns, **neighbors._asdict(), "visits": boxes_to_probe})

    return search


def _make_cross_box_search(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        neighbors = find_nearest_neighbors(
            to_profile_matrix(queries, "visitor_curve"),
            to_profile_matrix(candidates),
            candidates["id"].to_numpy(),
            count,
            within=queries["radius"].to_numpy(),
        )
        columns = [queries["visitor"], neighbors.similar_ids, neighbors.distances]
        return pa.table(columns, names=["id", "similar_ids", "distances"])

    return search


def _match_duplicate_profiles(
    points: DataFrame, candidates_df: DataFrame, count: int
) -> DataFrame:
    """Match duplicates excluded from the search to their retained copies at distance 0."""
    groups_df = candidates_df.groupBy("curve").agg(*exprs("collect_list(id) AS copies"))
    duplicates_df = lookup_join(
        points, groups_df.filter(f"size(copies) > {count}"), ["curve"], "inner"
    )
    excluded_df = duplicates_df.filter("id > array_max(copies)")
    return excluded_df.selectExpr(
        "id", "explode(copies) AS similar_id", "0D AS distance"
    )
