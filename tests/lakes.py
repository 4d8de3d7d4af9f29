"""Test data lake builders: small lakes from literal rows, and dirty copies of clean lakes."""

import os
import random
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from merchlake.sources.output import HIVE_DEFAULT_PARTITION
from merchlake.sources.schemas import LOAD_DAY_COLUMNS, SCHEMAS

NOON = "2026-03-24 03:00"
PRODUCT_DEFAULTS = dict(
    product_type="GENERAL", artist_name="Moon", mall_name="Shop", biz_partner_id=1
)

# Non-null columns in the lake, in addition to each table's key, load day and creation time.
REQUIRED_COLUMNS = {
    "stock_usage_ro": "updated_at sku_id stock_id type before_quantity after_quantity delta",
    "stock_ro": "updated_at sku_id warehouse_id physical_quantity available_quantity reserved_quantity",
    "sku_ro": "updated_at",
    "bundled_sku_ro": "updated_at sku_id bundled_sku_id quantity",
    "payment_ro": "updated_at ref_id",
    "orders_ro": "updated_at",
    "order_line_ro": "updated_at order_id order_bundle_id order_product_id quantity",
    "claim_line_ro": "updated_at claim_id claim_updated_at order_id quantity",
    "warehouse_item_ro": "updated_at kind header_id sku_id quantity",
    "delivery_item_ro": "delivery_id sku_id quantity",
    "master_ro": "kind",
    "landed_files": "kind landed_at",
}
TABLES_WITH_DUPLICATES = ("stock_usage_ro", "payment_ro", "landed_files")

# Columns that a dirty lake skews by setting them to a single value in a third of a table's rows.
HOT_KEY_COLUMNS = {
    "stock_usage_ro": ("sku_id", "stock_id"),
    "order_line_ro": (
        "order_id",
        "order_bundle_id",
        "sku_id",
        "created_at",
        "log_date",
    ),
    "claim_line_ro": ("order_id",),
    "bundled_sku_ro": ("bundled_sku_id",),
    "warehouse_item_ro": ("sku_id",),
    "delivery_item_ro": ("sku_id", "outgoing_id"),
}


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def get_required_columns(table: str) -> set[str]:
    names = arrow_schema(table).names
    return {
        names[0],
        "created_at",
        "log_date",
        "dt",
        *REQUIRED_COLUMNS[table].split(),
    } & set(names)


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write partial rows to Parquet, filling in required columns. Timestamps and amounts may be strings."""
    schema = arrow_schema(table)
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [
        _coerce_value(_with_defaults(table, row, row_number), pa.struct(schema))
        for row_number, row in enumerate(rows, 1)
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_lake(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a lake with the given rows, leaving all other tables empty, and return its path."""
    for table in SCHEMAS.keys() | tables.keys():
        write_rows(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def write_load(
    lake: Path | str, table: str, day: str, rows: Iterable[dict], file: str = "part-0"
) -> None:
    """Write or overwrite one file of a table partitioned by load day."""
    partition = f"{LOAD_DAY_COLUMNS[table]}={day or HIVE_DEFAULT_PARTITION}"
    write_rows(
        Path(lake, f"{table}.parquet", partition, f"{file}.parquet"), table, rows
    )


def partition_lake_by_load_day(lake: str, folder: Path) -> str:
    """Copy a lake, partitioning each table by its load day column if it has one."""
    for table in SCHEMAS:
        rows, partition_column = pq.read_table(
            f"{lake}/{table}.parquet"
        ).to_pylist(), LOAD_DAY_COLUMNS.get(table)
        if not partition_column:
            write_rows(folder / f"{table}.parquet", table, rows)
            continue
        (folder / f"{table}.parquet").mkdir(parents=True)
        for day in {row[partition_column] for row in rows}:
            write_load(
                folder,
                table,
                day,
                [row for row in rows if row[partition_column] == day],
            )
    return str(folder)


def corrupt_files_preserving_metadata(files: Iterable[Path]) -> None:
    """Zero out files but preserve their size and timestamps, so a job fails only if it opens one of them."""
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def _with_defaults(table: str, row: dict, row_number: int) -> dict:
    schema = arrow_schema(table)
    timestamp = str(row.get("created_at") or row.get("updated_at") or NOON)
    defaults = {
        schema.names[0]: row_number,
        "dt": timestamp[:10],
        "log_date": timestamp[:10].replace("-", ""),
    }
    type_defaults = {pa.int64(): 1, pa.timestamp("us"): timestamp, pa.string(): ""}
    return {
        name: defaults.get(name, type_defaults[schema.field(name).type])
        for name in get_required_columns(table)
    } | row


def _coerce_value(value: object, target_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_struct(target_type):
        return {
            name: _coerce_value(field_value, target_type.field(name).type)
            for name, field_value in value.items()
        }
    if pa.types.is_list(target_type):
        return [_coerce_value(element, target_type.value_type) for element in value]
    if pa.types.is_timestamp(target_type):
        return datetime.fromisoformat(str(value))
    if pa.types.is_date(target_type):
        return date.fromisoformat(str(value))
    return Decimal(str(value)) if pa.types.is_decimal(target_type) else value


def make_stock_event(
    id: int, at: str, before: int, after: int, **others: object
) -> dict:
    """Build a stock event row. The type defaults to a receipt if the quantity increases, otherwise a shipment."""
    event_type = "INCOMING_COMPLETED" if after > before else "OUTGOING_COMPLETED"
    quantities = dict(
        before_quantity=before, after_quantity=after, delta=after - before
    )
    return dict(id=id, updated_at=at, type=event_type) | quantities | others


def make_bom_entry(kit_id: int, component_id: int, quantity: int = 1) -> dict:
    """Build a bill of materials row."""
    return dict(sku_id=kit_id, bundled_sku_id=component_id, quantity=quantity)


def payment(order_id: int, at: str = NOON, **others: object) -> dict:
    """Build a completed payment row."""
    return (
        dict(
            id=order_id,
            ref_id=order_id,
            user_id=1,
            status="COMPLETED",
            created_at=at,
            completed_at=at,
        )
        | others
    )


def order(order_id: int, at: str = NOON, **others: object) -> dict:
    """Build a completed order row for 100 KRW."""
    completion_fields = dict(status="COMPLETED", created_at=at, completed_at=at)
    return (
        dict(id=order_id, base_currency_payment_amount=100) | completion_fields | others
    )


def make_order_line(
    line_id: int, order_id: int, at: str = NOON, **others: object
) -> dict:
    """Build an order line row for a product that is included in reports."""
    keys = dict(
        id=line_id,
        order_id=order_id,
        order_bundle_id=order_id,
        order_product_id=line_id,
        created_at=at,
    )
    return keys | PRODUCT_DEFAULTS | others


def write_dirty_lake(clean_lake: str, folder: Path) -> str:
    """Copy a lake, injecting hot keys, nulls, swapped and corrupted values, truncated files and duplicates."""
    rng = random.Random(7)
    return write_lake(
        folder, **{table: _make_dirty_rows(clean_lake, table, rng) for table in SCHEMAS}
    )


def _make_dirty_rows(clean_lake: str, table: str, rng: random.Random) -> list[dict]:
    key, *columns = arrow_schema(table).names
    clean_rows = list(
        {
            row[key]: row
            for row in pq.read_table(f"{clean_lake}/{table}.parquet").to_pylist()
        }.values()
    )
    hot_key_row = max(
        clean_rows[len(clean_rows) // 2 :],
        key=lambda row: row.get("status") in ("COMPLETED", "CONFIRMED"),
    )
    rows = [dict(row) for row in clean_rows]
    for row in rows:
        for column in columns:
            draw = rng.random()
            if draw < 0.04 and column not in get_required_columns(table):
                row[column] = None
            elif draw < 0.08 and column not in ("kind", "body"):
                row[column] = rng.choice(clean_rows)[column]
            elif draw < 0.11 and column != "kind" and row[column] is not None:
                row[column] = rng.choice(_get_corrupted_values(column, row[column]))
        if rng.random() < 1 / 3:
            row.update(
                {
                    column: hot_key_row[column]
                    for column in HOT_KEY_COLUMNS.get(table, ())
                }
            )
    if table in TABLES_WITH_DUPLICATES:
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _get_corrupted_values(column: str, value: object) -> list:
    if column in ("log_date", "dt"):
        return ["", "junk", "20260230"]
    if column == "body":
        return [value[:-20], value + " x"]
    if isinstance(value, str):
        return ["", value.lower(), f" {value}", f"{value}😀"]
    if isinstance(value, Decimal):
        return [-value, value + Decimal("0.5"), Decimal(0)]
    if isinstance(value, datetime):
        return [value.replace(hour=15, minute=0, second=0, microsecond=0)]
    if isinstance(value, list):
        return [[], [*value, *value, None]]
    return [0, -value] if column.endswith(("quantity", "delta")) else [value]
