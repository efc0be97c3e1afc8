"""Tests for scalar SQL expressions, using examples and pure Python reference implementations."""

import itertools
import math
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest

from jamprint.frames import create_literal_df
from jamprint.functions import clock, geo, numeric, paths, text
from jamprint.operators.readings import ensure_capture_time, with_local_time
from tests.support import reference_parse_number, utc


@pytest.fixture
def evaluate(spark):
    def run(build_expr, inputs):
        df = create_literal_df(
            spark, [(value,) for value in inputs], "x STRING"
        ).repartition(2)
        return dict(df.selectExpr("x", build_expr("x")).collect())

    return run


def test_number_parsing_follows_decimal_grammar(evaluate):
    tokens = [
        "",
        "0",
        "17",
        "999",
        ".",
        "-",
        "+",
        "e",
        "d",
        "F",
        "x1p",
        ",",
        " ",
        "\n",
        "inf",
        "１",
    ]
    inputs = {"".join(parts) for parts in itertools.product(tokens, repeat=3)} | {
        "9" * 400
    }
    assert evaluate(text.finite_number, inputs) == {
        value: reference_parse_number(value) for value in inputs
    }


def test_nan_parses_as_number_but_not_as_finite_number(evaluate):
    numbers = evaluate(text.number, [" nAn", "-NaN", "Infinity", None])
    assert math.isnan(numbers.pop(" nAn"))
    assert set(numbers.values()) == {None}
    assert evaluate(text.finite_number, ["NaN"]) == {"NaN": None}


def test_ids_are_truncated_and_must_fit_32_bits(evaluate):
    expected = {
        "581.0": 581,
        " 581.9 ": 581,
        "-581.9": -581,
        "1e2": 100,
        "2147483647.5": 2147483647,
        "2147483648": None,
        "x": None,
        "": None,
        None: None,
    }
    assert evaluate(text.location_id, expected) == expected


def test_trimming_removes_control_characters_but_keeps_non_breaking_spaces(evaluate):
    expected = {
        "\t a  b\r\n": "a  b",
        "\x00": None,
        "": None,
        "ñ\xa0": "ñ\xa0",
        None: None,
    }
    assert evaluate(text.trimmed, expected) == expected


def test_categories_ignore_case_and_padding(evaluate):
    expected = {"MB": "MB", " mb\t": "MB", "b": "B", "M B": None, "": None, None: None}
    assert evaluate(lambda x: text.parse_category(x, ["B", "MB"]), expected) == expected


def test_literals_and_identifiers_escape_special_characters(spark):
    value = "it's a \\ `name`.x"
    df = spark.sql(f"SELECT {text.literal(value)} AS {text.identifier(value)}")
    assert df.first().asDict() == {value: value}


def test_timestamp_is_extracted_from_file_name_only(evaluate):
    expected = {
        "a/20240101000000/s_20250102030405.csv": "20250102030405",
        "a/20240101000000/export.csv": "",
        "s_2025_20250102030405678_20260102030405": "20250102030405",
    }
    assert evaluate(paths.stamp, expected) == expected


def test_parses_district_and_extension_from_path(evaluate):
    assert evaluate(paths.district, ["a/b/c", "a"]) == {"a/b/c": "b", "a": ""}
    expected = {"a.CsV": True, "a.csv.tmp": False, "csv": False, "a.csv/b": False}
    assert evaluate(paths.is_csv, expected) == expected


def test_capture_time_parses_only_valid_timestamps(evaluate):
    def try_make_datetime(fields):
        try:
            return datetime(*fields)
        except ValueError:
            return None

    candidates = itertools.product(
        (0, 1900, 1969, 2000, 2024, 2025),
        (0, 2, 3, 4, 12, 13),
        (0, 10, 28, 29, 30, 31, 32),
        (2, 23, 24),
        (30, 60),
        (0, 59, 60),
    )
    expected = {
        "%04d%02d%02d%02d%02d%02d" % fields: try_make_datetime(fields)
        for fields in candidates
    }
    expected |= {"": None, None: None, "2240310023000": None}
    actual = evaluate(lambda x: f"string({clock.capture_time(x)})", expected)
    assert {raw: parsed and utc(parsed) for raw, parsed in actual.items()} == expected


@pytest.mark.parametrize(
    ("zone", "source_zone"),
    [("America/Mexico_City", "UTC"), ("Asia/Kathmandu", "Asia/Tokyo")],
)
def test_local_time_conversion_handles_daylight_saving(spark, zone, source_zone):
    timestamps = [
        utc("2021-01-01 00:30") + timedelta(hours=7 * step) for step in range(5000)
    ]
    df = create_literal_df(
        spark, [(ts,) for ts in timestamps], "datatime_ts TIMESTAMP_NTZ"
    )
    for row in with_local_time(df, zone, source_zone).toArrow().to_pylist():
        instant = row["datatime_ts"].replace(tzinfo=ZoneInfo(source_zone))
        local = instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        assert row["datatime_mx"] == local
        assert (row["local_date"], row["hour_mx"]) == (local.date(), local.hour)


def test_timezone_aware_timestamp_is_read_as_utc(spark):
    instant = datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)
    df = create_literal_df(spark, [(instant,)], "datatime_ts TIMESTAMP")
    assert ensure_capture_time(df).first().datatime_ts == utc("2024-03-10 02:30")


def test_great_circle_distance_and_tile_coordinates(spark):
    date_line_distance_expr = geo.great_circle_m("179.5", "0", "-179.5", "0")
    tile_exprs = f"{geo.tile_x('13.4D', 10)}, {geo.tile_y('52.52D', 10)}"
    distance, *tile_coords = spark.sql(
        f"SELECT {date_line_distance_expr}, {tile_exprs}"
    ).first()
    assert distance == pytest.approx(math.radians(1) * geo.EARTH_RADIUS_M)
    assert tile_coords == [550, 335]


def test_nearest_point_breaks_near_ties_by_lowest_label(spark):
    points = {5: [0.3], 2: [0.1]}
    exact, tolerant = (
        numeric.nearest_point(["0.2D"], points, near_ties)
        for near_ties in (False, True)
    )
    assert tuple(spark.sql(f"SELECT {exact}.label, {tolerant}.label").first()) == (5, 2)
