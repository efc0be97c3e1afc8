from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jamprint.operators.joins import BROADCAST_SETTING
from jamprint.queries.feed import Feed
from jamprint.sources.tables import TABLE_SCHEMAS
from tests.support import HEADER, get_data_folder, make_line, start_session, utc

ARRIVED_AT = utc("2025-03-01 12:00")
CAPTURED_AT = utc("2025-02-28 13:10")

# Synthetic test rows covering malformed input and edge cases.
EDGE_CASE_ROWS = {
    "snapshot_rows": [
        (None, None, None, None, None, "nofolder.csv", ARRIVED_AT),
        (None, None, None, None, None, "feed/d9/twin.csv", ARRIVED_AT),
        ("", "", "", "", "", "feed/d9/blank.csv", ARRIVED_AT),
        (
            "7d",
            "\tRED\n",
            "0x1p3",
            "1e999",
            " ma",
            "feed/d9/s_20250228131000.csv",
            ARRIVED_AT,
        ),
        (
            "-7.9",
            "red",
            "-.5",
            " nAn ",
            "A",
            "feed/d9/s_20250228131000.csv",
            ARRIVED_AT,
        ),
        (
            "2147483648",
            "red",
            "1",
            "inf",
            "A",
            "feed/d9/s_20250228131000.csv",
            ARRIVED_AT,
        ),
        (
            "70e-1",
            "red",
            "0.5",
            "0.50",
            "A",
            "feed/20240101000000/s_20250230080000.csv",
            ARRIVED_AT,
        ),
        ("7", "red", "0.5", "0.5", "A", "feed/d9/s_20240310023000123.CSV", ARRIVED_AT),
        *[make_line(7, 0.5, CAPTURED_AT)] * 3,
        make_line(7, 0.75, CAPTURED_AT, folder="d1/resend", delay=timedelta(days=40)),
        *(
            make_line(8, 0.4, utc("2024-12-31 19:30") + timedelta(hours=i), "red")
            for i in range(9)
        ),
        *(
            make_line(location, 0.1 * location, CAPTURED_AT)
            for location in (1, 2, 3, 4, 5)
        ),
    ],
    "snapshot_files": [
        ("nofolder.csv", 0, ARRIVED_AT),
        ("feed/d9/s_20250301990000.csv", 10, ARRIVED_AT),
        ("feed/d9/s_20250301120001.csv", 10, utc("2025-03-01 12:00:00.250")),
        ("feed/d9/s_20240310023000123.CSV", 10, ARRIVED_AT),
    ],
    "locations_2024": [
        ("7.0", "-103.3", None, None),
        ("7", "NaN", "pending", None),
        ("1", "179.9995", "10", None),
        ("2", "-179.9995", "10", None),
        ("3", "0", "0", None),
        ("4", "-0.0", "0", None),
        ("5", "19.2", "-104.1", None),
        (None, "1", "2", None),
    ],
    "locations_2025": [("7", "20.6", "-103.4", None), ("x", "3", "4", None)],
    "inbox_files": [
        ("inbox/d9/none.csv", ARRIVED_AT, None),
        ("inbox/d9/blank.csv", ARRIVED_AT, "\ufeff\r\n  \n"),
        (
            "inbox/d9/s_20250228131000.csv",
            ARRIVED_AT,
            f'\n{HEADER}\n1," a\n\n,""b"" ",,\n\n2',
        ),
    ],
    "catalog_files": [
        ("catalogs/a.csv", ARRIVED_AT, "Id,lon\n7,-100\n7,-101\n99,\n"),
        ("catalogs/b.csv", ARRIVED_AT, "lat,site_id\n21,7.0\nx,x\n"),
    ],
}


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def feed(spark):
    """Return a feed large enough for model training."""
    return Feed(spark, get_data_folder("sf0.01"))


@pytest.fixture(scope="session")
def odd_feed(spark, tmp_path_factory):
    """Return the smallest feed with ``EDGE_CASE_ROWS`` appended."""
    folder = tmp_path_factory.mktemp("odd")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{get_data_folder('sf0.001')}/{name}.parquet")
        rows = [
            dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS.get(name, [])
        ]
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, folder / f"{name}.parquet")
    return Feed(spark, str(folder))


@pytest.fixture(scope="session")
def empty_feed(spark, tmp_path_factory):
    """Return a feed in which every table except ``pattern_curves`` is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{get_data_folder('sf0.001')}/{name}.parquet")
        pq.write_table(
            table if name == "pattern_curves" else table[:0], folder / f"{name}.parquet"
        )
    return Feed(spark, str(folder))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def set_option(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def nothing_is_small(configure):
    """Disable size-based broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_SETTING, "-1")
