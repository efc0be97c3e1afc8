"""Test that high-cardinality aggregations do not buffer an entire input split in a task."""

import re

import pytest

from jamprint.cli import QUERIES
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    "name",
    [
        "distinct_rows",
        "distinct_readings",
        "duplicate_profile",
    ],
)
def test_lines_are_shuffled_before_counting_duplicates(spark, odd_feed, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_feed.folder))
    operators = re.findall("Aggregate|Exchange|FileScan", plan)
    assert operators[operators.index("FileScan") - 1] == "Exchange"


def test_hour_coverage_aggregates_locations_and_hours_separately(
    spark, feed, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    coverage = QUERIES["hour_coverage"](spark, feed.folder)
    num_hours = sum(row.local_days for row in coverage.collect())
    stack = [coverage._jdf.queryExecution().executedPlan()]
    group_counts = []
    while stack:
        node = stack.pop()
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName().endswith("Aggregate"):
            group_counts.append(node.longMetric("numOutputRows").value())
    assert (
        0
        < max(group_counts)
        <= num_hours + feed.dated_lines().select("id").distinct().count() + 1
    )
