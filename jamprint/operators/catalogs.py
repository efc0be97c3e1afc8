"""Normalize, merge and compare location catalogs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from jamprint.errors import SchemaError
from jamprint.frames import exprs, union_by_name, with_columns, with_columns_no_pushdown
from jamprint.functions import geo, text
from jamprint.operators.joins import lookup_join
from jamprint.operators.readings import dated_lines, parse_lines
from jamprint.schema import COORDINATES

# Accepted header names for longitude and latitude, in lower case.
COORDINATE_ALIASES = {
    "Coordx": ("coordx", "lon", "longitude", "longitud"),
    "Coordy": ("coordy", "lat", "latitude", "latitud"),
}


def resolve_columns(header: Sequence[str]) -> dict[str, str]:
    """Map ``id``, ``Coordx`` and ``Coordy`` to their source columns in a catalog header.

    The id column is the one named ``id``, or else the one whose name contains it. Coordinates
    are optional. A missing id or an ambiguous match raises a :class:`SchemaError`.
    """
    normalized_names = [(name, name.strip().lower()) for name in header]
    exact_matches = [name for name, key in normalized_names if key == "id"]
    candidates = {
        "id": exact_matches or [name for name, key in normalized_names if "id" in key]
    }
    for target, aliases in COORDINATE_ALIASES.items():
        candidates[target] = [name for name, key in normalized_names if key in aliases]
    if not candidates["id"]:
        raise SchemaError(f"no id column among {list(header)}")
    for target, names in candidates.items():
        if len(names) > 1:
            raise SchemaError(f"several {target} columns: {', '.join(names)}")
    return {target: names[0] for target, names in candidates.items() if names}


def known_columns(catalog: DataFrame) -> DataFrame:
    """Select only the id and coordinate columns, cast to strings under their standard names."""
    column_mapping = resolve_columns(catalog.columns)
    return catalog.selectExpr(
        *(
            f"CAST({text.identifier(name)} AS STRING) AS {target}"
            for target, name in column_mapping.items()
        )
    )


def union_catalogs(catalogs: Sequence[DataFrame]) -> DataFrame:
    """Union ``catalogs`` and cast their columns, adding each catalog's index as ``source``."""
    entries = union_by_name(
        (
            with_columns(known_columns(catalog), source=str(i))
            for i, catalog in enumerate(catalogs)
        ),
        pad_missing=True,
    )
    coordinates = {
        axis: text.finite_number(axis) if axis in entries.columns else "double(NULL)"
        for axis in COORDINATES
    }
    return with_columns_no_pushdown(entries, id=text.location_id("id"), **coordinates)


def merge_catalogs(catalogs: Sequence[DataFrame]) -> DataFrame:
    """Deduplicate by id, taking each coordinate's minimum from the first catalog that has it."""
    coordinates = (
        f"coalesce({', '.join(_min_coordinate_expr(axis, i) for i in range(len(catalogs)))}) AS {axis}"
        for axis in COORDINATES
    )
    return union_catalogs(catalogs).groupBy("id").agg(*exprs(*coordinates))


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two catalogs, returning each location's change status and distance moved."""
    points = _pivot_by_source(
        [old, new], "min(source) = 0 AS in_old", "max(source) = 1 AS in_new"
    )
    status_expr = """
        CASE WHEN NOT in_old THEN 'added'
             WHEN NOT in_new THEN 'removed'
             WHEN Coordx_0 + Coordy_0 + Coordx_1 + Coordy_1 IS NULL THEN 'incomplete'
             WHEN Coordx_0 = Coordx_1 AND Coordy_0 = Coordy_1 THEN 'same'
             ELSE 'moved' END"""
    distance_expr = geo.great_circle_m("Coordx_0", "Coordy_0", "Coordx_1", "Coordy_1")
    return with_columns(points, status=status_expr).selectExpr(
        "id", "status", f"if(status = 'moved', {distance_expr}, NULL) AS distance_m"
    )


def attach_coordinates_by_year(
    lines: DataFrame, catalogs: Mapping[int, DataFrame]
) -> DataFrame:
    """Join each line to its location's coordinates as of the capture year.

    Uses the latest catalog up to that year that has both coordinates, falling back to the oldest
    that has both. Lines without a capture time also use this fallback.
    """
    years = sorted(catalogs)
    points = _pivot_by_source([catalogs[year] for year in years])
    candidate_exprs = [
        f"if(Coordx_{i} + Coordy_{i} IS NULL, NULL, "
        f"struct(Coordx_{i} AS Coordx, Coordy_{i} AS Coordy, {year} AS catalog_year))"
        for i, year in enumerate(years)
    ]
    as_of_exprs = [
        f"if(year(datatime_ts) >= {year}, {candidate}, NULL)"
        for year, candidate in zip(years, candidate_exprs, strict=True)
    ]
    point_expr = f"coalesce({', '.join([*reversed(as_of_exprs), *candidate_exprs])})"
    joined_df = with_columns(
        lookup_join(parse_lines(lines), points, ["id"]), point=point_expr
    )
    return joined_df.selectExpr("id", "datatime_ts", "weight", "point.*")


def find_unmatched_locations(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Find locations that lack a catalog entry, readings or coordinates."""
    reading_stats = (
        dated_lines(lines)
        .groupBy("id")
        .agg(*exprs("count(*) AS readings", "max(datatime_ts) AS last_capture"))
    )
    catalog_entries = locations.selectExpr(
        "id", f"{geo.has_coordinates()} AS is_located"
    )
    problem_expr = """
        CASE WHEN is_located IS NULL THEN 'not_in_catalog'
             WHEN readings IS NULL THEN 'no_readings'
             WHEN NOT is_located THEN 'no_coordinates' END AS problem"""
    return (
        reading_stats.join(catalog_entries, "id", "full")
        .selectExpr(
            "id", problem_expr, "coalesce(readings, 0) AS readings", "last_capture"
        )
        .filter("id IS NOT NULL AND problem IS NOT NULL")
    )


def _min_coordinate_expr(axis: str, source: int) -> str:
    return f"min(if(source = {source}, {axis}, NULL))"


def _pivot_by_source(catalogs: Sequence[DataFrame], *aggregates: str) -> DataFrame:
    """Pivot to one row per id, with ``Coordx_N`` and ``Coordy_N`` from the N-th catalog."""
    coordinates = (
        f"{_min_coordinate_expr(axis, i)} AS {axis}_{i}"
        for i in range(len(catalogs))
        for axis in COORDINATES
    )
    entries = union_catalogs(catalogs).filter("id IS NOT NULL")
    return entries.groupBy("id").agg(*exprs(*coordinates, *aggregates))
