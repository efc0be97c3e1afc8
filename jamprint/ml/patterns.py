"""Scoring of profiles against predefined daily curves, with no training step."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from jamprint.frames import (
    exprs,
    require_columns,
    with_columns,
    with_columns_no_pushdown,
)
from jamprint.functions import numeric
from jamprint.operators.features import get_feature_columns, fill_missing_values

MAX_PATTERNS = 256


@dataclass(frozen=True)
class Patterns:
    """A small set of daily curves keyed by cluster ID, embedded in the query plan as literals."""

    features: list[str]
    curves: dict[int, list[float]]

    @classmethod
    def from_table(cls, config_df: DataFrame) -> "Patterns":
        """Load patterns from a configuration table with ``cluster_id`` and hour columns."""
        features = get_feature_columns(config_df)
        rows = config_df.take(MAX_PATTERNS + 1)
        if not 0 < len(rows) <= MAX_PATTERNS:
            raise ValueError(f"expected between 1 and {MAX_PATTERNS} pattern curves")
        curves = {row.cluster_id: [row[name] for name in features] for row in rows}
        return cls(features, dict(sorted(curves.items())))

    def label(self, profiles: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest curve and the ``distance`` to it.

        Missing values are scored as 0 but left unchanged. Ties go to the lowest cluster ID.
        """
        require_columns(profiles, self.features, "feature")
        filled_exprs = {
            f"_{name}": f"coalesce(nanvl({name}, NULL), 0D)" for name in self.features
        }
        nearest_expr = numeric.nearest_point(
            list(filled_exprs), self.curves, near_ties=True
        )
        scored_df = with_columns_no_pushdown(
            with_columns(profiles, **filled_exprs), _nearest=nearest_expr
        )
        return with_columns(
            scored_df, cluster_id="_nearest.label", distance="sqrt(_nearest.squared)"
        ).drop("_nearest", *filled_exprs)

    def cluster(self, profiles: DataFrame) -> DataFrame:
        """Fill missing values and add ``cluster_id`` to match the clustering output schema."""
        key_columns = [name for name in profiles.columns if name not in self.features]
        return self.label(fill_missing_values(profiles)).selectExpr(
            *key_columns, "cluster_id", *self.features
        )

    def daily_mix(self, daily_profiles: DataFrame) -> DataFrame:
        """Return the count and percentage of each location's complete days nearest to each curve."""
        labeled_df = self.label(daily_profiles.dropna(subset=self.features))
        day_counts_df = labeled_df.groupBy("id", "cluster_id").agg(
            *exprs("count(*) AS local_days")
        )
        share_expr = numeric.percentage(
            "local_days", "sum(local_days) OVER (PARTITION BY id)"
        )
        return with_columns(day_counts_df, share_pct=share_expr)
