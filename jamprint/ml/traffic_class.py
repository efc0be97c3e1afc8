"""Traffic class prediction from the feed's two weights, for imputing missing classes."""

import logging

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from jamprint.frames import exprs, with_columns, with_columns_no_pushdown
from jamprint.functions import text
from jamprint.schema import TRAFFIC_CLASSES
from jamprint.settings import SEED
from jamprint.sources.workspace import materialize

log = logging.getLogger(__name__)

_STEPS_PER_UNIT = 100
_STEP_COLUMNS = ["linear_step", "exponential_step"]
_CLASSES_EXPR = f"array({', '.join(map(text.literal, TRAFFIC_CLASSES))})"
_OUTPUT_COLUMNS = (
    "id",
    "datatime_ts",
    "linear_weight",
    "exponential_weight",
    "traffic_class",
)


def predict_classes(readings: DataFrame, first_test_year: int) -> DataFrame:
    """Predict the class of readings from ``first_test_year`` onward, training on earlier years.

    Both weights are discretized into bins of width 0.01. Readings are counted by bin pair and
    label, and a decision tree is trained with those counts as sample weights. Training therefore
    uses every labeled reading in a single scan. The test accuracy is logged. The result is empty
    if there are no training labels.
    """
    examples_df = _build_examples(readings, first_test_year)
    test_df = examples_df.filter("held_out")
    counts_df = materialize(
        examples_df.filter("traffic_class IS NOT NULL")
        .groupBy("held_out", *_STEP_COLUMNS, "label")
        .agg(*exprs("count(*) AS readings"))
    )
    training_df = counts_df.filter("NOT held_out")
    if training_df.isEmpty():
        return test_df.limit(0).selectExpr(
            *_OUTPUT_COLUMNS, "string(NULL) AS predicted_class"
        )

    assemble_features = VectorAssembler(
        inputCols=_STEP_COLUMNS, outputCol="features"
    ).transform
    estimator = DecisionTreeClassifier(
        weightCol="readings", maxDepth=7, maxBins=256, seed=SEED
    )
    model = estimator.fit(assemble_features(training_df))
    scored_df = model.transform(assemble_features(counts_df.filter("held_out")))
    correct_expr = "sum(if(prediction = label, readings, 0))"
    correct, total = scored_df.selectExpr(correct_expr, "sum(readings)").first()
    if total:
        log.info(
            "traffic class accuracy: %.4f on %d held-out readings",
            correct / total,
            total,
        )
    prediction_expr = f"{_CLASSES_EXPR}[int(prediction)] AS predicted_class"
    return model.transform(assemble_features(test_df)).selectExpr(
        *_OUTPUT_COLUMNS, prediction_expr
    )


def _build_examples(readings: DataFrame, first_test_year: int) -> DataFrame:
    parsed_df = with_columns_no_pushdown(
        readings,
        exponential_weight=text.finite_number("exponential_color_weighting"),
        traffic_class=text.parse_category("diffuse_logic_traffic", TRAFFIC_CLASSES),
    )
    return with_columns(
        parsed_df.filter("exponential_weight IS NOT NULL"),
        linear_weight="weight",
        linear_step=f"floor(weight * {_STEPS_PER_UNIT})",
        exponential_step=f"floor(exponential_weight * {_STEPS_PER_UNIT})",
        label=f"array_position({_CLASSES_EXPR}, traffic_class) - 1",
        held_out=f"year(datatime_ts) >= {first_test_year}",
    )
