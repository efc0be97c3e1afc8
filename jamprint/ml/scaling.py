"""Z-score standardization of hourly profile features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from jamprint.functions.numeric import double_literal
from jamprint.operators.features import get_feature_columns, fill_missing_values
from jamprint.sources.workspace import materialize

# Means of identical readings can differ by rounding error, so treat a deviation this small as zero.
FLAT_DEVIATION = 1e-12


@dataclass(frozen=True)
class Scaling:
    """Mean and sample standard deviation of each feature. Constant features scale to 0.

    ``profiles`` is the number of rows used to fit the scaling, or 0 if it was not fitted.
    """

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    profiles: int = 0

    @classmethod
    def fit(cls, filled_df: DataFrame, features: Sequence[str] = ()) -> "Scaling":
        """Fit the scaling to profiles with no missing values, using all hour columns by default."""
        features = features or get_feature_columns(filled_df)
        num_profiles, means, raw_stddevs = filled_df.selectExpr(
            "count(*)",
            *(
                f"array({', '.join(f'coalesce({stat}({name}), 0)' for name in features)})"
                for stat in ("avg", "stddev_samp")
            ),
        ).first()
        stddevs = [std if std > FLAT_DEVIATION else 0.0 for std in raw_stddevs]
        return cls(features, means, stddevs, num_profiles)

    @classmethod
    def identity(cls, features: Sequence[str]) -> "Scaling":
        """Return a scaling that leaves ``features`` unchanged."""
        return cls(features, [0.0] * len(features), [1.0] * len(features))

    def expressions(self) -> list[str]:
        """Return a SQL expression for the scaled value of each feature."""
        return [
            (
                f"(({name} - {double_literal(mean)}) / {double_literal(std)})"
                if std
                else "0D"
            )
            for name, mean, std in self._beside(self.features)
        ]

    def scale(self, point: Sequence[float]) -> list[float]:
        """Standardize a point given in original units."""
        return [
            (value - mean) / std if std else 0.0
            for value, mean, std in self._beside(point)
        ]

    def unscale(self, point: Sequence[float]) -> list[float]:
        """Convert a scaled point back to original units."""
        return [value * std + mean for value, mean, std in self._beside(point)]

    def _beside(self, values: Sequence) -> zip:
        return zip(values, self.means, self.deviations, strict=True)


def standardize(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and feature with its filled ``raw_value`` and ``scaled_value``."""
    filled_df = materialize(fill_missing_values(profiles))
    scaling = Scaling.fit(filled_df)
    struct_exprs = (
        f"struct('{name}' AS feature, {index} AS feature_index, "
        f"{name} AS raw_value, {scaled_expr} AS scaled_value)"
        for index, (name, scaled_expr) in enumerate(
            zip(scaling.features, scaling.expressions())
        )
    )
    return filled_df.selectExpr("id", f"inline(array({', '.join(struct_exprs)}))")
