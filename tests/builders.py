"""Builders for small, hand-written source tables. All people, payments and cases are synthetic."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from labeltrail.sources.schemas import SCHEMAS

EVENT_TYPES = {"I": "INSERT", "U": "UPDATE", "D": "DELETE", "?": None}
OPEN_END_TIME = datetime(9999, 1, 1)

_id_counter = count(1)


def day(number: float) -> datetime:
    """Return 10:00 on the given day of September 2026. Out-of-range days roll over into other months."""
    return datetime(2026, 8, 31, 10) + timedelta(days=number)


def make_scope(entity_id: object, **changes: object) -> dict:
    """Build the scope columns, defaulting to a transfer owned by profile 1."""
    entity_id_str = None if entity_id is None else str(entity_id)
    defaults = {
        "owner_entity_id": "1",
        "owner_entity_type": "PROFILE",
        "entity_type": "TRANSFER",
        "team": "AML",
    }
    return defaults | {"entity_id": entity_id_str} | changes


def make_history(entity_id: object, story: str, **changes: object) -> list[dict]:
    """Log rows from text such as ``"I A@1, U B@2, D B@3"``: type, label and day, with ``?`` for null."""
    events = []
    for event_spec in story.split(", "):
        label, _, event_day = event_spec[2:].partition("@")
        event = {
            "id": next(_id_counter),
            "event_type": EVENT_TYPES[event_spec[0]],
            "label": None if label == "?" else label,
            "created_at": None if event_day == "?" else day(float(event_day)),
            "_sdc_batched_at": day(1),
        }
        events.append(event | make_scope(entity_id, **changes))
    return events


def movement(number: int, **changes: object) -> dict:
    """Build an eligible GBP 100 payment on day 1, using ``number`` as both the movement ID and the profile ID."""
    return {
        "money_movement_id": number,
        "profile_id": number,
        "action_completed_at_timestamp": day(1),
        "action_amount_gbp": Decimal(100),
        "is_duplicate_money_movement": False,
        "is_successful_money_movement": True,
        "aggregation_type": "same_ccy",
    } | changes


def make_association(
    label_id: int, case_id: int | None, created_at: datetime | None, **changes: object
) -> dict:
    """Build an active label-to-case association row."""
    return {
        "id": next(_id_counter),
        "label_id": label_id,
        "dd_case_id": case_id,
        "created_at": created_at,
    } | changes


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the source table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def make_source_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the source table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_sources(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all nine source tables as Parquet and return the directory path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


def append_source_file(source_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a table's directory, so a running stream never reads a partial file."""
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )
