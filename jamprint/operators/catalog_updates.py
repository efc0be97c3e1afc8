"""Idempotent, order-independent upserts of field updates into a location table.

Each location stores its initial coordinates and the latest update per coordinate, with the source
file's arrival time and path. An older or replayed file therefore never overwrites a newer one.
"""

from pyspark.sql import DataFrame

from jamprint.frames import exprs, with_columns
from jamprint.schema import COORDINATES

# Updates are ordered field by field; the value is negated so that the smallest one wins a tie.
_UPDATE_TYPE = "STRUCT<arrived_at: TIMESTAMP_NTZ, file_path: STRING, negated: DOUBLE>"


def entries_from_locations(locations: DataFrame) -> DataFrame:
    """Convert the initial ``locations`` to table entries."""
    return locations.filter("id IS NOT NULL").selectExpr(
        "id",
        "true AS was_listed",
        *(f"{axis} AS {axis}_start" for axis in COORDINATES),
        *(f"CAST(NULL AS {_UPDATE_TYPE}) AS {axis}_update" for axis in COORDINATES),
    )


def entries_from_updates(updates: DataFrame) -> DataFrame:
    """Convert update records to table entries. A null coordinate leaves the value unchanged."""
    return updates.filter("id IS NOT NULL").selectExpr(
        "id",
        "false AS was_listed",
        *(f"double(NULL) AS {axis}_start" for axis in COORDINATES),
        *(
            f"if({axis} IS NULL, NULL, struct(arrived_at, file_path, -{axis} AS negated)) "
            f"AS {axis}_update"
            for axis in COORDINATES
        ),
    )


def combine(entries: DataFrame) -> DataFrame:
    """Merge entries into one per location, keeping the latest update for each coordinate."""
    max_exprs = (f"max({name}) AS {name}" for name in entries.columns if name != "id")
    return entries.groupBy("id").agg(*exprs(*max_exprs))


def get_current_locations(entries: DataFrame) -> DataFrame:
    """Return current locations, marked inserted, updated or unchanged since the initial load."""
    current_coords = {
        axis: f"coalesce(-{axis}_update.negated, {axis}_start)" for axis in COORDINATES
    }
    is_unchanged = " AND ".join(f"{axis} <=> {axis}_start" for axis in COORDINATES)
    status_expr = f"if(was_listed, if({is_unchanged}, 'unchanged', 'updated'), 'inserted') AS status"
    return with_columns(entries, **current_coords).selectExpr(
        "id", *COORDINATES, status_expr
    )
