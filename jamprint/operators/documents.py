"""Parse CSV files whose headers may differ, resolving columns per file.

Spark's CSV source applies one schema to all files in a scan and fails on the first mismatch. Here
each file is a row, its header is validated and matched by name with built-in string functions,
and an invalid file is rejected without failing the others.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from jamprint.frames import (
    repartition_for_compute,
    with_columns,
    with_columns_no_pushdown,
)
from jamprint.functions import text
from jamprint.operators.catalogs import COORDINATE_ALIASES
from jamprint.schema import COORDINATES, MAX_CSV_FIELDS, SNAPSHOT_COLUMNS

LARGE_FILE_BYTES = 2**20
FILE_COLUMNS = ("file_path", "arrived_at")

# Commas and newlines are delimiters only outside quotes. A record starts at a character that is
# neither blank nor the byte-order mark. Possessive groups keep matching linear in the file size.
# The quantifiers inside them are greedy, which is faster in Java and never backtracks there.
_QUOTED = '"[^"]*"?'
_FIELD = rf'[^",\n]*(?:{_QUOTED}[^",\n]*)*+'
_TRIMMED_FIELD = rf',[\x00-\x20]*+((?:[\x00-\x20]*+(?:[^",\x00-\x20]+|{_QUOTED}))*+)'
_RECORD = rf'(?=[^\x00-\x20])(?!\A\x{{FEFF}})[^"\n]*(?:{_QUOTED}[^"\n]*)*+'
_WITHIN_FIELD_LIMIT = (
    rf"\A(?:(?>{_FIELD})(?:,{_FIELD}){{0,{MAX_CSV_FIELDS - 1}}}+(?:\n|\z))*+\z"
)
_NO_QUOTE_OR_BLANK = r'\A(?>[^"\x00-\x20]*)\z'

_DATA_RECORDS = (
    f"slice(regexp_extract_all(csv_text, r'{_RECORD}', 0), 2, octet_length(csv_text))"
)


class LoadResult(NamedTuple):
    """The ``rows`` of the accepted files, and the ``refused`` files with a ``reason`` each."""

    rows: DataFrame
    refused: DataFrame


def validate_snapshots(documents: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, if loadable, its ``data_rows`` and ``ragged_rows``."""
    records_expr = f"if(status IN ('ok', 'reordered'), {_DATA_RECORDS}, NULL)"
    ragged_expr = f"filter(records, record -> size({_fields('record')}) != {len(SNAPSHOT_COLUMNS)})"
    return with_columns(
        _with_snapshot_status(documents), records=records_expr
    ).selectExpr(
        "file_path",
        "if(status = 'ok' AND size(records) = 0, 'header_only', status) AS status",
        "bigint(array_size(records)) AS data_rows",
        f"bigint(array_size({ragged_expr})) AS ragged_rows",
    )


def count_records(documents: DataFrame) -> DataFrame:
    """Count ``data_rows`` per file; null if the header is missing or narrower than any record."""
    has_extra_fields = (
        f"exists(records, record -> size({_fields('record')}) > size(header))"
    )
    return with_columns(_with_header(documents), records=_DATA_RECORDS).selectExpr(
        "file_path",
        f"if(header IS NULL OR {has_extra_fields}, NULL, bigint(size(records))) AS data_rows",
    )


def load_snapshots(
    documents: DataFrame,
    any_order: bool = False,
    share_large: bool = True,
    keep: Sequence[str] = FILE_COLUMNS,
) -> LoadResult:
    """Parse snapshot files with the expected header into lines, rejecting invalid files.

    Short records are padded with null and extra fields are dropped. A file with reordered columns
    is rejected, or matched by name if ``any_order`` is set; it is never read by position.
    With ``share_large``, the records of large files are repartitioned, which scans the files twice.
    Each line starts with the file-level columns listed in ``keep``.
    """
    validated_files = _with_snapshot_status(documents)
    is_accepted = text.is_one_of("status", ["ok", "reordered"] if any_order else ["ok"])
    header_names = {name: f"'{name}'" for name in SNAPSHOT_COLUMNS}
    return LoadResult(
        rows=_read_fields(
            validated_files.filter(is_accepted), header_names, share_large, keep
        ),
        refused=validated_files.filter(f"NOT {is_accepted}").selectExpr(
            "file_path", "status AS reason"
        ),
    )


def load_catalogs(documents: DataFrame) -> LoadResult:
    """Parse catalog files into ``id``, ``Coordx`` and ``Coordy`` columns.

    Columns are resolved as in :func:`jamprint.operators.catalogs.resolve_columns`, but per
    file: a missing id or an ambiguous match rejects only that file.
    """
    candidates = {
        "id": "filter(header, name -> "
        "if(array_contains(header, 'id'), name = 'id', contains(name, 'id')))",
        **{
            axis: f"filter(header, name -> {text.is_one_of('name', aliases)})"
            for axis, aliases in COORDINATE_ALIASES.items()
        },
    }
    ambiguity_clauses = " ".join(
        f"WHEN size({names}) > 1 THEN concat('several {target} columns: ', array_join({names}, ', '))"
        for target, names in candidates.items()
    )
    reason_expr = f"""
        CASE WHEN csv_text IS NULL THEN 'unreadable'
             WHEN header IS NULL THEN 'empty'
             WHEN size({candidates["id"]}) = 0
                 THEN concat('no id column among: ', array_join(header, ', '))
             {ambiguity_clauses} END"""
    validated_files = with_columns_no_pushdown(
        _with_header(documents), reason=reason_expr
    )
    records = _read_fields(
        validated_files.filter("reason IS NULL"),
        {target: f"get({names}, 0)" for target, names in candidates.items()},
    )
    coordinates = {axis: text.finite_number(axis) for axis in COORDINATES}
    return LoadResult(
        rows=with_columns_no_pushdown(
            records, id=text.location_id("id"), **coordinates
        ),
        refused=validated_files.filter("reason IS NOT NULL").selectExpr(
            "file_path", "reason"
        ),
    )


def _fields(record: str) -> str:
    return f"regexp_extract_all(concat(',', {record}), r'{_TRIMMED_FIELD}', 1)"


def _with_fields(records: DataFrame) -> DataFrame:
    """Split each ``record`` into ``fields`` for :func:`_unquote_expr`; may append an empty field.

    Most writers quote every field or none. Such records are split on their delimiters, which is
    much cheaper than matching each field; all other records fall back to the regex.
    """
    line_expr = r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"
    delimited_expr = r"""replace(concat('",', line, ',"'), '","', '\n')"""
    fields_expr = rf"""
        CASE WHEN NOT (contains(parted, '"') OR contains(line, '\n'))
                 THEN split(substring(parted, 2), '\n')
             WHEN line RLIKE r'{_NO_QUOTE_OR_BLANK}' THEN split(line, ',')
             ELSE {_fields("record")} END"""
    lines = with_columns(with_columns(records, line=line_expr), parted=delimited_expr)
    return with_columns(lines, fields=fields_expr)


def _unquote_expr(field: str) -> str:
    unescaped_expr = (
        f"replace(substring({field}, 2, length({field}) - 2), '\"\"', '\"')"
    )
    return f"nullif(if(startswith({field}, '\"'), {unescaped_expr}, {field}), '')"


def _with_header(documents: DataFrame) -> DataFrame:
    """Add ``header``: the trimmed, lowercase names in the first record, or null if it is absent."""
    first_record_expr = f"regexp_substr(csv_text, r'{_RECORD}')"
    names_expr = f"transform({_fields('header')}, field -> {_unquote_expr('field')})"
    header_expr = f"transform({names_expr}, name -> coalesce({text.ascii_lower(text.trimmed('name'))}, ''))"
    return with_columns(
        with_columns_no_pushdown(documents, header=first_record_expr),
        header=header_expr,
    )


def _with_snapshot_status(documents: DataFrame) -> DataFrame:
    expected_header = f"array({', '.join(map(text.literal, SNAPSHOT_COLUMNS))})"
    status_expr = f"""
        CASE WHEN csv_text IS NULL THEN 'unreadable'
             WHEN header IS NULL THEN 'empty'
             WHEN csv_text NOT RLIKE r'{_WITHIN_FIELD_LIMIT}' THEN 'too_wide'
             WHEN sort_array(header) != sort_array({expected_header}) THEN 'wrong_columns'
             WHEN header != {expected_header} THEN 'reordered'
             ELSE 'ok' END"""
    return with_columns_no_pushdown(_with_header(documents), status=status_expr)


def _explode_records(
    files: DataFrame, share_large: bool, keep: Sequence[str]
) -> DataFrame:
    """Explode files to one row per data record, repartitioning only the records of large files."""
    is_large = f"octet_length(csv_text) > {LARGE_FILE_BYTES}"
    record_expr = f"posexplode({_DATA_RECORDS}) AS (record_no, record)"
    columns = *keep, "positions", record_expr
    if not share_large:
        return files.selectExpr(*columns)
    small_df, large_df = (
        files.filter(condition).selectExpr(*columns)
        for condition in (f"!({is_large})", is_large)
    )
    return small_df.union(repartition_for_compute(large_df, "file_path", "record_no"))


def _read_fields(
    files: DataFrame,
    header_names: Mapping[str, str],
    share_large: bool = True,
    keep: Sequence[str] = FILE_COLUMNS,
) -> DataFrame:
    """Return one row per data record, looking up each output column by its mapped header name."""
    position_exprs = (
        f"int(array_position(header, {name}))" for name in header_names.values()
    )
    indexed_files = with_columns(files, positions=f"array({', '.join(position_exprs)})")
    records = _explode_records(indexed_files, share_large, keep)
    selected_df = _with_fields(records).selectExpr(
        *keep,
        *(
            f"get(fields, positions[{i}] - 1) AS {name}"
            for i, name in enumerate(header_names)
        ),
    )
    return with_columns(
        selected_df, **{name: _unquote_expr(name) for name in header_names}
    )
