"""Builders for small retail datasets. All test names, addresses and records are synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.schemas import INPUT_TABLES

DEFAULT_TIMESTAMP = "2025-12-31 12:00"


class SourceFolder:
    """A source directory that starts with every input table empty and simulates file arrivals."""

    def __init__(self, root: Path):
        self.path = str(root)
        self._files = 0
        for table in INPUT_TABLES:
            (root / f"{table}.parquet").mkdir(parents=True)
            self.land(table, [])

    def land(self, table: str, rows: Iterable[dict]) -> None:
        """Write a Parquet file with a later mtime than all prior files. Missing columns are null."""
        self._files += 1
        file = Path(self.path, f"{table}.parquet", f"{self._files:04d}.parquet")
        temp_file = file.with_name(".landing")
        pq.write_table(
            pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table]), temp_file
        )
        mtime = at(DEFAULT_TIMESTAMP).timestamp() + self._files
        os.utime(temp_file, (mtime, mtime))
        temp_file.rename(file)


def at(timestamp: str | date) -> datetime:
    """Parse an ISO string or date as a UTC datetime."""
    return datetime.fromisoformat(str(timestamp)).replace(tzinfo=UTC)


def money(amount: float | str) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def make_order(
    order_id: str, placed_at=DEFAULT_TIMESTAMP, total=10, loaded=None, **others
) -> dict:
    """Build an order row that defaults to completed, undiscounted and loaded at order time."""
    return {
        "order_id": order_id,
        "customer_id": "c",
        "order_date": at(placed_at),
        "status": "completed",
        "total_amount": money(total),
        "discount_amount": money(0),
        "created_at": at(loaded or placed_at),
    } | others


def line(
    order_id: str,
    product_id="p",
    quantity=1,
    price=10,
    loaded=DEFAULT_TIMESTAMP,
    **others,
) -> dict:
    """Build an order item row."""
    return {
        "order_id": order_id,
        "product_id": product_id,
        "quantity": quantity,
        "unit_price": money(price),
        "total_price": money(price) * quantity,
        "created_at": at(loaded),
    } | others


def make_order_document(**overrides) -> str:
    """Build a JSON order document from valid defaults and `overrides`."""
    defaults = {
        "order_id": "o",
        "order_date": "2025-03-01 10:00:00",
        "status": "completed",
        "total_amount": 10,
        "discount_amount": 0,
    }
    return json.dumps(defaults | overrides)


def records(
    payloads: Iterable[str | dict | None],
    first_id: int = 1,
    received_at=DEFAULT_TIMESTAMP,
) -> list[dict]:
    """Build feed records from raw message bodies or dicts of customer fields."""
    return [
        {"feed_id": feed_id, "file_name": "delivery", "received_at": at(received_at)}
        | (payload if isinstance(payload, dict) else {"body": payload})
        for feed_id, payload in enumerate(payloads, first_id)
    ]


def _arrow_schema(columns_ddl: str) -> pa.Schema:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE t ({columns_ddl.replace(' timestamp', ' timestamptz')})"
        )
        return connection.sql("FROM t").to_arrow_table().schema


ARROW_SCHEMAS = {
    table: _arrow_schema(columns_ddl) for table, columns_ddl in INPUT_TABLES.items()
}
