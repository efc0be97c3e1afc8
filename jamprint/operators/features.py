"""Select, impute and rank the hourly feature columns of profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from jamprint.errors import SchemaError
from jamprint.frames import as_double, exprs, top_per_group, with_columns
from jamprint.functions import numeric
from jamprint.schema import FEATURE_PREFIX, parse_column_hour


def get_feature_columns(profiles: DataFrame, prefix: str = FEATURE_PREFIX) -> list[str]:
    """Return the columns starting with ``prefix``, in order. Raise if there are none."""
    features = [name for name in profiles.columns if name.startswith(prefix)]
    if not features:
        raise SchemaError(
            f"no feature column starts with {prefix}; found {profiles.columns}"
        )
    return features


def fill_missing_values(
    profiles: DataFrame, value: float = 0.0, features: Sequence[str] = ()
) -> DataFrame:
    """Replace null and ``NaN`` with ``value`` in ``features`` (default: all feature columns)."""
    fill_exprs = {
        name: f"coalesce(nanvl({as_double(profiles, name)}, NULL), {numeric.double_literal(value)})"
        for name in features or get_feature_columns(profiles)
    }
    return with_columns(profiles, **fill_exprs)


def build_feature_vectors(profiles: DataFrame) -> DataFrame:
    """Return each profile's ``id`` and its zero-filled, unscaled features as a ``curve`` array."""
    vector_expr = f"array({', '.join(get_feature_columns(profiles))}) AS curve"
    return fill_missing_values(profiles).selectExpr("id", vector_expr)


def interpolate_gaps(profiles: DataFrame) -> DataFrame:
    """Return profiles in long format, with missing hours filled by linear interpolation.

    Gaps at either end of the day take the nearest observed value. A profile with no observed
    hours produces no rows.
    """
    features = get_feature_columns(profiles)
    hours = ", ".join(str(parse_column_hour(name)) for name in features)
    interpolation_prefix = (
        "below.mean + (above.mean - below.mean) * (hour_mx - below.hour)"
    )
    return (
        _with_valid_cells(profiles, features)
        .selectExpr("id", "cells", f"explode(array({hours})) AS hour_mx")
        .selectExpr(
            "id",
            "hour_mx",
            "array_max(filter(cells, cell -> cell.hour <= hour_mx)) AS below",
            "array_min(filter(cells, cell -> cell.hour >= hour_mx)) AS above",
        )
        .selectExpr(
            "id",
            "hour_mx",
            f"if(below.hour < above.hour, {interpolation_prefix} / (above.hour - below.hour), "
            "coalesce(below.mean, above.mean)) AS traffic_mean",
            "NOT below.hour <=> hour_mx AS is_filled",
        )
    )


def summarize_missing_hours(profiles: DataFrame) -> DataFrame:
    """Count the null and ``NaN`` values per hour that would be zero-filled for clustering."""
    hour_exprs = (
        f"struct({parse_column_hour(name)} AS hour_mx, count(*) AS profiles, "
        f"count_if({name} IS NULL) AS null_cells, count_if(isnan({name})) AS nan_cells)"
        for name in get_feature_columns(profiles)
    )
    missing_counts = profiles.agg(*exprs(f"array({', '.join(hour_exprs)}) AS hours"))
    pct_expr = numeric.percentage("null_cells + nan_cells", "profiles")
    return with_columns(missing_counts.selectExpr("inline(hours)"), filled_pct=pct_expr)


def find_peak_hours(profiles: DataFrame) -> DataFrame:
    """Find each location's most and least congested hour; ties go to the earlier hour."""

    def min_cell_expr(sort_key: str) -> str:
        sort_struct = f"struct({numeric.round_for_ranking(sort_key)}, cell.hour AS hour, cell.mean AS mean)"
        return f"array_min(transform(cells, cell -> {sort_struct}))"

    valid_profiles = _with_valid_cells(
        profiles.filter("id IS NOT NULL"), get_feature_columns(profiles)
    )
    return with_columns(
        valid_profiles,
        peak=min_cell_expr("-cell.mean"),
        calm=min_cell_expr("cell.mean"),
    ).selectExpr(
        "id",
        "size(cells) AS hours_present",
        "peak.hour AS peak_hour",
        "peak.mean AS peak_mean",
        "calm.hour AS calm_hour",
        "calm.mean AS calm_mean",
    )


def find_most_congested(profiles: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the ``top_n`` locations with the highest mean at each hour; ties go to the lower id."""
    valid_profiles = _with_valid_cells(
        profiles.filter("id IS NOT NULL"), get_feature_columns(profiles)
    )
    cells = valid_profiles.selectExpr("id", "inline(cells) AS (hour_mx, traffic_mean)")
    order_by = f"{numeric.round_for_ranking('traffic_mean')} DESC, id"
    ranked_df = top_per_group(cells, ["hour_mx"], order_by, top_n)
    return ranked_df.select("hour_mx", "rank_no", "id", "traffic_mean")


def _with_valid_cells(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add non-missing values as ``cells`` of ``hour`` and ``mean``; drop profiles with none."""
    cell_structs = ", ".join(
        f"struct({parse_column_hour(name)} AS hour, {name} AS mean)"
        for name in features
    )
    valid_cells_expr = (
        f"filter(array({cell_structs}), cell -> nanvl(cell.mean, NULL) IS NOT NULL)"
    )
    return with_columns(profiles, cells=valid_cells_expr).filter("size(cells) > 0")
