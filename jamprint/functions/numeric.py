"""SQL expressions for percentages and row-wise arithmetic."""

import math
from collections.abc import Mapping, Sequence

MAX_UNIFORM = 1 - 2**-32


def double_literal(value: float) -> str:
    """Format a Python number as an exact SQL double literal."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def uniform(seed: int, *values: str) -> str:
    """Hash ``seed`` and ``values`` to a deterministic uniform value in [0, :data:`MAX_UNIFORM`]."""
    return f"(pmod(xxhash64({seed}, {', '.join(values)}), {2**32}) / {2**32})"


def percentage(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return f"try_divide(100D * ({part}), {total})"


def round_for_ranking(value: str) -> str:
    """Round to nine decimals so that floating-point summation order cannot break ties."""
    return f"round({value}, 9)"


def mean_of(values: Sequence[str]) -> str:
    """Return the arithmetic mean of ``values``."""
    return f"(({' + '.join(values)}) / {len(values)})"


def squared_distance(values: Sequence[str], point: Sequence[float]) -> str:
    """Return the squared Euclidean distance from ``values`` to a constant ``point``."""
    terms = (
        f"pow({value} - {double_literal(coord)}, 2)"
        for value, coord in zip(values, point, strict=True)
    )
    return f"({' + '.join(terms)})"


def nearest_point(
    values: Sequence[str],
    points: Mapping[int, Sequence[float]],
    near_ties: bool = False,
) -> str:
    """Return a struct with the ``label`` and ``squared`` distance of the point nearest ``values``.

    Ties go to the lowest label. With ``near_ties``, distances are rounded with
    :func:`round_for_ranking` before comparison.
    """
    candidates = []
    for label, point in points.items():
        squared_dist = squared_distance(values, point)
        if near_ties:
            fields = f"{round_for_ranking(squared_dist)} AS rank, {label}L AS label, {squared_dist} AS squared"
        else:
            fields = f"{squared_dist} AS squared, {label}L AS label"
        candidates.append(f"struct({fields})")
    return f"array_min(array({', '.join(candidates)}))"


def case_by_key(key: str, cases: Mapping[int, str], default: str = "NULL") -> str:
    """Build a CASE expression mapping an integer ``key`` through ``cases``, else ``default``."""
    branches = " ".join(
        f"WHEN {value} THEN {result}" for value, result in cases.items()
    )
    return f"CASE {key} {branches} ELSE {default} END" if cases else default
