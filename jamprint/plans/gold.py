"""Gold job: aggregate the silver layer into one daily profile per location."""

import logging

from pyspark.sql import Observation, SparkSession

from jamprint.frames import exprs
from jamprint.operators import profiles
from jamprint.operators.readings import is_in_hours
from jamprint.schema import SILVER_SCHEMA
from jamprint.settings import DEFAULT_PROFILE, ProfileSpec
from jamprint.sources.layers import StoredLayer, read_layer, write_layer

log = logging.getLogger(__name__)


def run_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    spec: ProfileSpec = DEFAULT_PROFILE,
) -> StoredLayer:
    """Build and write the profiles, and return the stored table.

    The input is scanned once and shuffled once, with logging metrics collected in the same pass.
    A bronze layer is also accepted as input, with a warning.
    """
    measurements = profiles.prepare_measurements(
        read_layer(spark, silver_path, SILVER_SCHEMA), spec
    )
    measurements = measurements.select(
        "id", "Coordx", "Coordy", "hour_mx", "traffic_value"
    )
    metric_exprs = exprs(
        "count(*) AS read",
        f"count_if({is_in_hours(spec.hours)}) AS kept",
        "coalesce(bit_or(shiftleft(1, hour_mx)), 0) AS hour_bits",
    )
    observation = Observation()
    profiles_df = profiles.aggregate_profiles(
        measurements.observe(observation, *metric_exprs), spec.hours
    )
    gold_df = write_layer(profiles_df, gold_path)

    # Spark prunes empty stages and their observations from the final plan, so compute the metrics
    # directly if no rows were written.
    row_count = gold_df.count()
    metrics = observation.get if row_count else measurements.agg(*metric_exprs).first()
    input_hours = [hour for hour in range(24) if metrics["hour_bits"] >> hour & 1]
    retained_hours = [hour for hour in input_hours if hour in spec.hours]
    log.info(
        "gold: local hours present %s, after the filter %s", input_hours, retained_hours
    )
    log.info("gold: read %d rows and kept %d", metrics["read"], metrics["kept"])
    log.info("gold: stored %d locations in %s", row_count, gold_path)
    return StoredLayer(gold_df, row_count)
