"""Exact fixed-radius neighbour aggregation that avoids an all-pairs join in dense areas.

Points are indexed in a 3D grid of cubes, and each position is tested against the bounding boxes of
the cubes that its search radius overlaps. A cube entirely within the radius contributes its
precomputed aggregates as one row. A partially covered cube is scanned point by point if it holds
only a few positions, and is otherwise subdivided into smaller cubes that are tested in turn.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from jamprint.frames import exprs, repartition_for_compute, union_by_name, with_columns
from jamprint.functions import geo
from jamprint.functions.numeric import double_literal
from jamprint.operators.joins import lookup_join
from jamprint.schema import COORDINATES
from jamprint.sources.workspace import materialize

MAX_LEAF_POSITIONS = 128

_AXES = ("x", "y", "z")
_CUBE_COLUMNS = tuple(f"cube_{axis}" for axis in _AXES)
_SPLIT_BITS = 2

# Tolerance for rounding errors in bounding box tests. Cubes this small are never subdivided.
_MARGIN_M = 1e-6


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, in metres."""
    return 2 * geo.EARTH_RADIUS_M * math.sin(arc_m / (2 * geo.EARTH_RADIUS_M))


def aggregate_within_radius(
    points: DataFrame,
    radius_m: float,
    aggregations: Mapping[str, str],
    same: Sequence[str] = (),
    open_cube_positions: int = MAX_LEAF_POSITIONS,
) -> DataFrame:
    """Compute partial aggregates per position, covering each point within ``radius_m`` once.

    Args:
        points: Rows with ``Coordx`` and ``Coordy``.
        radius_m: Great-circle distance in metres. A point counts as its own neighbour.
        aggregations: Mapping of column name to ``sum``, ``min`` or ``max``.
        same: Columns that must match for two points to be neighbours.
        open_cube_positions: Maximum number of positions in a cube to compare individually.
            Affects performance only, not the result.

    Returns:
        One row per position and group of neighbours, with the ``same`` columns, the coordinates
        and the group's aggregates. Points in a group are also within ``radius_m`` of each other.
    """
    chord_m = arc_to_chord_m(radius_m)
    position_keys = [*same, *COORDINATES]
    cube_keys = [*same, *_CUBE_COLUMNS]
    agg_exprs = [
        f"{function}({name}) AS {name}" for name, function in aggregations.items()
    ]
    cartesian = dict(zip(_AXES, geo.cartesian_m(), strict=True))
    positions = materialize(
        with_columns(
            points.groupBy(*position_keys).agg(*exprs(*agg_exprs)), **cartesian
        )
    )
    within_radius = f"{_norm_expr('{0} - other_{0}')} <= {double_literal(chord_m)}"

    partials = []
    cube_size_m = 2 * chord_m
    indexed = _with_cube_index(positions, cube_size_m)
    probes = _explode_overlapping_cubes(
        positions.drop(*aggregations), chord_m, cube_size_m
    )
    candidates = lookup_join(
        probes,
        _compute_bounding_boxes(indexed, cube_keys, agg_exprs),
        cube_keys,
        "inner",
    )
    while True:
        may_split = (
            f"positions > {open_cube_positions}" if cube_size_m > _MARGIN_M else "false"
        )
        classified = with_columns(
            candidates, verdict=_box_action_expr(chord_m, may_split)
        ).filter("verdict IS NOT NULL")
        classified = materialize(
            classified.select(
                *position_keys, *_AXES, *_CUBE_COLUMNS, *aggregations, "verdict"
            )
        )
        probes = classified.drop(*aggregations)
        other_points = indexed.selectExpr(
            *cube_keys, *(f"{axis} AS other_{axis}" for axis in _AXES), *aggregations
        )
        pairs = lookup_join(
            probes.filter("verdict = 'open'"), other_points, cube_keys, "inner"
        )
        partials += [
            classified.filter("verdict = 'whole'"),
            pairs.filter(within_radius),
        ]
        to_split = probes.filter("verdict = 'split'")
        if to_split.isEmpty():
            return union_by_name(
                df.select(*position_keys, *aggregations) for df in partials
            )

        cube_size_m /= 2**_SPLIT_BITS
        indexed = lookup_join(
            indexed, to_split.select(*cube_keys).distinct(), cube_keys, "left_semi"
        )
        indexed = materialize(_with_cube_index(indexed, cube_size_m))
        candidates = _join_subcubes(
            repartition_for_compute(to_split, *position_keys),
            _compute_bounding_boxes(indexed, cube_keys, agg_exprs),
            cube_keys,
        )


def _with_cube_index(positions: DataFrame, cube_size_m: float) -> DataFrame:
    cube_columns = {
        f"cube_{axis}": f"floor({axis} / {double_literal(cube_size_m)})"
        for axis in _AXES
    }
    return with_columns(positions, **cube_columns)


def _compute_bounding_boxes(
    indexed: DataFrame, cube_keys: Sequence[str], agg_exprs: Sequence[str]
) -> DataFrame:
    bounds = (
        f"{bound}({axis}) AS {bound}_{axis}"
        for axis in _AXES
        for bound in ("min", "max")
    )
    return indexed.groupBy(*cube_keys).agg(
        *exprs("count(*) AS positions", *bounds, *agg_exprs)
    )


def _explode_overlapping_cubes(
    positions: DataFrame, chord_m: float, cube_size_m: float
) -> DataFrame:
    """Explode each position to one row per cube its search radius overlaps, two per axis."""
    for axis in _AXES:
        first, last = (
            f"floor(({axis} {sign} {double_literal(chord_m + _MARGIN_M)}) / {double_literal(cube_size_m)})"
            for sign in "-+"
        )
        positions = positions.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cube_{axis}"
        )
    return positions


def _join_subcubes(
    probes: DataFrame, subcubes: DataFrame, cube_keys: Sequence[str]
) -> DataFrame:
    """Join each probe of a subdivided cube to that cube's non-empty subcubes."""
    by_parent = with_columns(
        subcubes,
        **{f"part_{name}": name for name in _CUBE_COLUMNS},
        **{name: f"shiftright({name}, {_SPLIT_BITS})" for name in _CUBE_COLUMNS},
    )
    joined = lookup_join(probes, by_parent, cube_keys, "inner")
    return with_columns(joined, **{name: f"part_{name}" for name in _CUBE_COLUMNS})


def _norm_expr(component: str) -> str:
    """Return SQL for a Euclidean norm, given a ``component`` template with ``{0}`` as the axis."""
    return f"sqrt({' + '.join(f'pow({component.format(axis)}, 2)' for axis in _AXES)})"


def _box_action_expr(chord_m: float, may_split: str) -> str:
    """Return SQL that selects how to process a bounding box for a position.

    The result is ``whole`` (use its aggregates), ``open`` (scan its points), ``split`` (subdivide
    it) or null (prune it).
    """
    min_distance = _norm_expr("greatest(min_{0} - {0}, {0} - max_{0}, 0D)")
    max_distance = _norm_expr("greatest({0} - min_{0}, max_{0} - {0})")
    diagonal = _norm_expr("max_{0} - min_{0}")
    return f"""
        CASE WHEN {min_distance} > {double_literal(chord_m + _MARGIN_M)} THEN NULL
             WHEN greatest({max_distance}, {diagonal}) < {double_literal(chord_m - _MARGIN_M)} THEN 'whole'
             WHEN {may_split} THEN 'split'
             ELSE 'open' END"""
