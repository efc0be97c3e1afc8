"""Tests for parsing CSVs with per-file headers, using examples and Python's CSV reader as a reference."""

import csv
import io
import random
import re
from collections import Counter

import pytest

from jamprint.errors import SchemaError
from jamprint.frames import create_literal_df
from jamprint.operators import catalogs, documents
from jamprint.queries import ingestion, steps, storage
from jamprint.schema import DOCUMENT_SCHEMA, SNAPSHOT_COLUMNS, TEXT_FIELDS
from tests.support import HEADER, collect_multiset, reference_parse_number, utc

REVERSED_HEADER = ",".join(reversed(SNAPSHOT_COLUMNS))


def make_documents_df(spark, contents):
    rows = [(path, utc("2025-01-01"), content) for path, content in contents.items()]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


def reference_parse_csv(content):
    """Parse CSV text, stripping unquoted padding first because csv.reader discards quoting information."""
    padding_pattern = r'("[^"]*")|[ \t\r]*([,\n])[ \t]*'
    stripped = re.sub(
        padding_pattern,
        lambda match: match[1] or match[2],
        (content or "").lstrip("\ufeff"),
    )
    records = csv.reader(io.StringIO(stripped.strip(), newline=""))
    return [[field or None for field in record] for record in records if record]


def reference_parse_id(field):
    value = reference_parse_number(field or "")
    return int(value) if value is not None and -(2**31) <= int(value) < 2**31 else None


def reference_parse_snapshots(feed, any_order):
    rows = Counter()
    for path, _, content in feed.table("inbox_files").collect():
        header, *records = reference_parse_csv(content) or [[]]
        columns = [name.lower() for name in header]
        normalize = sorted if any_order else list
        if normalize(columns) == normalize(SNAPSHOT_COLUMNS) and all(
            len(record) <= 50 for record in records
        ):
            for fields in (dict(zip(columns, record)) for record in records):
                rows[
                    (
                        path,
                        reference_parse_id(fields.get("id")),
                        *map(fields.get, TEXT_FIELDS),
                    )
                ] += 1
    return rows


def reference_catalog_updates(feed):
    for path, arrived_at, content in feed.table("catalog_files").collect():
        header, *records = reference_parse_csv(content) or [[]]
        try:
            column_mapping = catalogs.resolve_columns(header)
        except SchemaError:
            continue
        for record in records:
            fields = {
                target: dict(zip(header, record)).get(source)
                for target, source in column_mapping.items()
            }
            point = [
                reference_parse_number(fields.get(axis) or "")
                for axis in ("Coordx", "Coordy")
            ]
            yield arrived_at, path, reference_parse_id(fields["id"]), *point


def test_validation_assigns_expected_status_to_each_file(spark):
    # Synthetic test data with intentionally malformed files.
    contents = {
        "unreadable": None,
        "empty": "\ufeff\r\n \n",
        "too_wide": f"{HEADER}\n{',' * 50}",
        "wrong_columns": HEADER.replace("predominant_color", "id"),
        "reordered": f"{REVERSED_HEADER}\nB,1,1,red,7",
        "header_only": f"\ufeff{HEADER.upper()}\r\n",
        "ok": f'{HEADER}\n1,"a\n{"," * 60}",2,3,B\n\n1,2\n{"," * 49}\n',
    }
    results = documents.validate_snapshots(make_documents_df(spark, contents)).collect()
    assert {row.file_path: row.status for row in results} == {
        name: name for name in contents
    }
    counts = {row.status: row[2:] for row in results if row[2:] != (None, None)}
    assert counts == {"reordered": (1, 0), "header_only": (0, 0), "ok": (3, 2)}


def test_unclosed_quote_does_not_fail_validation_or_load(spark):
    files_df = make_documents_df(spark, {"a": f'{HEADER}\n1,"open\n2,b\n', "b": '"'})
    assert documents.validate_snapshots(files_df).count() == 2
    assert documents.load_snapshots(files_df).rows.first().id == "1"


def test_reordered_columns_are_rejected_or_matched_by_name(spark):
    files_df = make_documents_df(
        spark, {"a": f"{REVERSED_HEADER}\nB,0.25,0.125,green,7.0"}
    )
    strict = documents.load_snapshots(files_df)
    assert strict.rows.isEmpty()
    assert collect_multiset(strict.refused) == {("a", "reordered"): 1}
    by_name = documents.load_snapshots(files_df, any_order=True)
    actual = collect_multiset(by_name.rows.select(*SNAPSHOT_COLUMNS))
    assert actual == {("7.0", "green", "0.125", "0.25", "B"): 1}
    assert by_name.refused.isEmpty()


def test_csv_round_trip_preserves_fields(spark):
    rng = random.Random(1)
    records = [
        (
            i,
            *(
                "".join(rng.choices('a ,"\r\n\\ñ', k=rng.randrange(6)))
                for _ in TEXT_FIELDS
            ),
        )
        for i in range(3000)
    ]
    records.append((0, 'x"\n' * 100_000, "", "", ""))
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_NONNUMERIC).writerows(
        [SNAPSHOT_COLUMNS, *records]
    )
    loaded_df = documents.load_snapshots(
        make_documents_df(spark, {"a": buffer.getvalue()})
    ).rows
    expected = Counter(
        tuple(str(field) or None for field in record) for record in records
    )
    assert collect_multiset(loaded_df.select(*SNAPSHOT_COLUMNS)) == expected


def test_large_file_is_parsed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files_df = make_documents_df(
        spark, {"large": HEADER + "\n1,green,0.125,0.25,B" * 60_000}
    )
    partition_sizes = collect_multiset(
        documents.load_snapshots(files_df).rows.selectExpr("spark_partition_id()")
    )
    assert partition_sizes.total() == 60_000 and max(partition_sizes.values()) < 20_000


def test_inbox_load_matches_reference_parser(spark, feed, caplog):
    loaded_df = ingestion.load_snapshots(spark, feed.folder)
    assert collect_multiset(loaded_df.drop("datatime")) == reference_parse_snapshots(
        feed, any_order=False
    )
    assert "files were refused" in caplog.text


@pytest.mark.parametrize(
    ("query", "any_order"),
    [(ingestion.union_snapshots_by_name, True), (steps.union_by_name, True)],
)
def test_union_contains_feed_and_accepted_inbox_rows(spark, odd_feed, query, any_order):
    union_df = query(spark, odd_feed.folder).select("file_path", *SNAPSHOT_COLUMNS)
    from_inbox = "startswith(file_path, 'inbox/')"
    assert collect_multiset(union_df.filter(from_inbox)) == reference_parse_snapshots(
        odd_feed, any_order
    )
    assert union_df.filter(f"NOT {from_inbox}").count() == odd_feed.lines().count()


@pytest.mark.parametrize(
    ("header", "outcome"),
    [
        ("avenida,Id,LON", (2, 3.0, None)),
        (" Latitud ,point_id,coordx", (2, 3.0, 1.0)),
        ("name,lon,lat", "no id column among"),
        ("point_id,avenida,lat", "several id columns: point_id, avenida"),
        ("id,lon,longitude", "several Coordx columns: lon, longitude"),
    ],
)
def test_column_resolution_is_consistent_for_files_and_tables(spark, header, outcome):
    result = documents.load_catalogs(
        make_documents_df(spark, {"a": f"{header}\n1,2,3"})
    )
    catalog_df = spark.sql("SELECT '1', '2', '3'").toDF(*header.split(","))
    if isinstance(outcome, str):
        assert result.rows.isEmpty()
        assert result.refused.first().reason.startswith(outcome)
        with pytest.raises(SchemaError, match=outcome):
            catalogs.merge_catalogs([catalog_df])
    else:
        assert collect_multiset(result.rows.select("id", "Coordx", "Coordy")) == {
            outcome: 1
        }
        assert collect_multiset(catalogs.merge_catalogs([catalog_df])) == {outcome: 1}


def test_catalog_load_matches_reference_parser(spark, feed):
    expected = Counter(update[1:] for update in reference_catalog_updates(feed))
    assert (
        collect_multiset(ingestion.normalize_catalogs(spark, feed.folder)) == expected
    )


def test_catalog_upsert_matches_sequential_updates(spark, odd_feed):
    initial = {
        row.id: list(row[1:])
        for row in odd_feed.locations().collect()
        if row.id is not None
    }
    updates = [
        update
        for update in reference_catalog_updates(odd_feed)
        if update[2] is not None
    ]
    final = {update[2]: [None, None] for update in updates}
    final |= {location_id: list(point) for location_id, point in initial.items()}
    for axis in (0, 1):
        candidates = [
            (arrived_at, path, -point[axis], location_id)
            for arrived_at, path, location_id, *point in updates
            if point[axis] is not None
        ]
        for *_, negated_coord, location_id in sorted(candidates):
            final[location_id][axis] = -negated_coord

    def get_status(location_id):
        if location_id not in initial:
            return "inserted"
        return "unchanged" if initial[location_id] == final[location_id] else "updated"

    expected = Counter(
        (location_id, *point, get_status(location_id))
        for location_id, point in final.items()
    )
    assert collect_multiset(storage.catalog_upsert(spark, odd_feed.folder)) == expected


def test_quoting_or_padding_one_field_does_not_affect_others(spark):
    # Synthetic test data: a random mix of well-formed and malformed records.
    rng = random.Random(2)
    tokens = ['"', '","', '","', ",", "a", "ñ", "😀", " ", "\r", "\n"]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(1500)]
    records = [
        record for body in bodies for record in (body, f'"{body}"', f'"{body}"\r')
    ]
    quoted_df, unquoted_df, padded_df = (
        make_documents_df(
            spark,
            {str(i): f"{HEADER}\n{id_field},{rest}" for i, rest in enumerate(records)},
        )
        for id_field in ('"7"', "7", "7 ")
    )
    expected = collect_multiset(documents.load_snapshots(padded_df).rows)
    assert collect_multiset(documents.load_snapshots(quoted_df).rows) == expected
    assert collect_multiset(documents.load_snapshots(unquoted_df).rows) == expected
