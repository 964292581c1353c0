"""Builders for small shop test datasets. All customers, addresses and data quality errors are synthetic."""

import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schema import (
    CUSTOMERS,
    INSTANT,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    TABLES,
    SourceTable,
)

_DEFAULTS = {
    CUSTOMERS: dict(country_code="DE", acquisition_channel="organic"),
    PRODUCTS: dict(
        product_name="Kettle",
        category="home",
        list_price=10,
        unit_cost=4,
        is_active=True,
    ),
    ORDERS: dict(
        customer_id=1, order_status="paid", sales_channel="web", currency="EUR"
    ),
    ORDER_ITEMS: dict(
        order_id=1, product_id=1, quantity=1, unit_price=10, discount_amount=0
    ),
    PAYMENTS: dict(
        order_id=1, payment_method="card", payment_status="succeeded", amount=10
    ),
    RETURNS: dict(
        order_item_id=1, return_quantity=1, refund_amount=10, return_reason="damaged"
    ),
}


def instant(moment: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(moment).replace(tzinfo=UTC)
        if isinstance(moment, str)
        else moment
    )


def make_valid_row(
    table: SourceTable, key: int | None, timestamp: str | datetime, **overrides
) -> dict:
    """Build a row from valid defaults and `overrides`. Timestamp columns default to `timestamp`."""
    row = {field.name: timestamp for field in table.schema if field.dataType == INSTANT}
    row |= {table.key: key} | (
        {table.unique: f"{key}@example.test"} if table.unique else {}
    )
    row |= _DEFAULTS[table] | overrides
    converters = {INSTANT: instant, MONEY: lambda amount: Decimal(str(amount))}
    for field in table.schema:
        if row[field.name] is not None and field.dataType in converters:
            row[field.name] = converters[field.dataType](row[field.name])
    return row


class Shop:
    """Build a baseline export and its change feeds row by row."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self.export: dict[SourceTable, list[dict]] = {table: [] for table in TABLES}
        self.feeds: dict[SourceTable, list[dict]] = {table: [] for table in TABLES}
        self._written: dict[str, int] = {}

    def add(
        self,
        table: SourceTable,
        key: int,
        timestamp: str | datetime = "2024-01-01",
        **overrides,
    ) -> dict:
        self.export[table].append(make_valid_row(table, key, timestamp, **overrides))
        return self.export[table][-1]

    def deliver(
        self,
        table: SourceTable,
        key: int | None,
        timestamp: str | datetime = "2024-02-01",
        **overrides,
    ) -> dict:
        load_metadata = dict(batch_no=1, load_seq=len(self.feeds[table]) + 1)
        self.feeds[table].append(
            make_valid_row(table, key, timestamp, **load_metadata | overrides)
        )
        return self.feeds[table][-1]

    def open(self, customers: int = 1) -> None:
        """Seed the export with one product and the given number of customers, with IDs starting at 1."""
        self.add(PRODUCTS, 1)
        for customer_id in range(1, customers + 1):
            self.add(CUSTOMERS, customer_id)

    def sell(
        self, key: int, timestamp: str, paid_at: str | None = None, **order_overrides
    ) -> None:
        """Add an order with one line item and one payment of 10.00, all using `key` as their ID."""
        self.add(ORDERS, key, timestamp, **order_overrides)
        self.add(ORDER_ITEMS, key, timestamp, order_id=key)
        self.add(PAYMENTS, key, paid_at or timestamp, order_id=key)

    def write(self) -> str:
        """Append rows added since the last call as one Parquet file per table and return the output directory."""
        for table in TABLES:
            self._write(
                table.raw_name, self.export[table], to_arrow_schema(table.schema)
            )
            self._write(
                table.feed_name, self.feeds[table], to_arrow_schema(table.feed_schema)
            )
        return self.folder

    def _write(self, name: str, rows: Sequence[dict], schema: pa.Schema) -> None:
        table_dir = Path(self.folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        if self._written.get(name) != len(rows):
            new_rows = pa.Table.from_pylist(rows[self._written.get(name, 0) :], schema)
            pq.write_table(new_rows, table_dir / f"{uuid4().hex}.parquet")
            self._written[name] = len(rows)


_ROW_COUNTS = {
    CUSTOMERS: 60,
    PRODUCTS: 20,
    ORDERS: 400,
    ORDER_ITEMS: 900,
    PAYMENTS: 900,
    RETURNS: 400,
}
_MONTHS = [
    instant(f"{month}-01")
    for month in ("2023-12", "2024-01", "2024-02", "2024-03", "2024-04", "2024-05")
]
_WINDOW_EDGES = (-90, -89, -31, -30, -29, -1, 0, 1, 29, 30, 31)
_BATCH_TIMES = {1: "2024-07-14", 2: "2024-07-15", 3: "2024-06-20", 4: "2024-07-19"}


def make_edge_case_shop(folder: Path, seed: int = 7) -> Shop:
    """Generate a shop dataset that covers edge cases.

    Events fall on the first or last microsecond of window boundary days. Foreign keys are skewed: a third of
    each child table references parent ID 1. Rows include padded or unknown codes, negative amounts and orphaned
    foreign keys. The feeds contain duplicate keys and rows; batch 2 has invalid data and batch 3 arrives late.
    """
    shop, rng = Shop(folder), random.Random(seed)

    def sample_boundary_time() -> datetime:
        day = rng.choice(_MONTHS) + timedelta(days=rng.choice(_WINDOW_EDGES))
        return day + rng.choice((timedelta(0), timedelta(days=1, microseconds=-1)))

    for table, row_count in _ROW_COUNTS.items():
        for key in range(1, row_count + 1):
            values = _random_values(rng, table, faulty=key > 1 and rng.random() < 0.15)
            timestamp = sample_boundary_time()
            if table is PAYMENTS and 1 < values["order_id"] <= _ROW_COUNTS[ORDERS]:
                timestamp = shop.export[ORDERS][values["order_id"] - 1][
                    "ordered_at"
                ] + timedelta(rng.choice((-1, 0, 0, 1)))
            updated_at = timestamp + timedelta(days=rng.choice((-1, 0, 0, 0, 0, 1, 40)))
            shop.add(table, key, timestamp, updated_at=updated_at, **values)
    shop.export[ORDERS][0].update(
        order_status="completed", ordered_at=_MONTHS[1], updated_at=_MONTHS[1]
    )

    for table, row_count in _ROW_COUNTS.items():
        for batch_no, loaded_at in _BATCH_TIMES.items():
            for _ in range(2 if table is PRODUCTS and batch_no != 2 else 25):
                values = _random_values(rng, table, faulty=batch_no == 2)
                key = rng.randint(2, row_count + row_count // 4)
                row = shop.deliver(
                    table,
                    key,
                    sample_boundary_time(),
                    batch_no=batch_no,
                    _loaded_at=loaded_at,
                    **values,
                )
                if batch_no == 2 and rng.random() < (0.8 if table is PRODUCTS else 0.3):
                    row[rng.choice(table.columns[:-1])] = None
                shop.feeds[table].extend([row] * rng.choice((0, 0, 0, 2)))
        rng.shuffle(shop.feeds[table])
    return shop


def _random_values(rng: random.Random, table: SourceTable, faulty: bool) -> dict:
    def sample_amount(max_amount: int) -> Decimal:
        return Decimal(rng.randint(0, max_amount * 100)) / 100

    values = {
        name: rng.choice((*codes, *[_DEFAULTS[table][name]] * 3))
        for name, codes in table.codes.items()
    }
    values |= {
        parent.key: max(1, rng.randint(-_ROW_COUNTS[parent] // 2, _ROW_COUNTS[parent]))
        for parent in table.parents
    }
    measures = dict(
        list_price=50 + sample_amount(9),
        unit_cost=sample_amount(50),
        quantity=rng.randint(1, 4),
        unit_price=5 + sample_amount(90),
        discount_amount=rng.choice((0, sample_amount(5))),
        amount=sample_amount(200),
        return_quantity=rng.randint(1, 3),
        refund_amount=rng.choice((0, sample_amount(80), sample_amount(80))),
    )
    values |= {
        name: value for name, value in measures.items() if name in table.own_columns
    }
    if faulty:
        faults = [
            (name, bad_value)
            for name in table.codes
            for bad_value in (f" {values[name].title()} ", "", "other\t")
        ]
        faults += [
            (name, bad_value)
            for name in measures
            if name in values
            for bad_value in (-values[name], 0, 999)
        ]
        faults += [
            (parent.key, _ROW_COUNTS[parent] + rng.randint(1, 5))
            for parent in table.parents
        ] * 3
        faults += (
            [(table.unique, "1@example.test"), (table.unique, " 2@Example.test")] * 3
            if table.unique
            else []
        )
        values.update([rng.choice(faults)])
    return values
