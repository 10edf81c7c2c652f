"""Incremental maintenance of the persisted order fact table.

An order is open while any of its rows lacks an invoice or payment date. Once it is closed, loads
ignore its late-arriving lines, invoices and payments (`starloom.quality.audits` detects this drift).

The table is partitioned by open/closed state and by order month. A run overwrites the open
partitions and appends files to the closed ones, so it never rewrites historical data.
"""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.operators.frames import union_by_name
from starloom.operators.joins import skew_join
from starloom.operators.sizes import is_small_input
from starloom.plans.fact import build_fact_with_state, open_orders, with_known_customer
from starloom.schemas import BOOLEAN, DEFAULT_MONEY_SCALE, extend_schema, fact_schema
from starloom.sources.bucketed_keys import BucketedKeys
from starloom.sources.operational import OrderSources
from starloom.sources.partitions import Partitioning
from starloom.sources.scratch import materialize
from starloom.sources.table import TableProperties, Table

log = logging.getLogger(__name__)

_OPEN, _CLOSED = "is_open=true", "is_open=false"

_BY_STATE_AND_MONTH = Partitioning(
    {"is_open": "is_open", "order_month": "coalesce(order_date_id div 100, 0)"},
    first_folder=f"{_CLOSED}/order_month=0",
)

# Table property that gets a new value whenever the set of closed orders may have changed.
_CLOSED_STATE_KEY = "closed_orders"


class StoredFact:
    """The fact table maintained by the daily load.

    Each load is a single write, recoverable if interrupted, and returns the number of rows written.
    """

    def __init__(
        self, spark: SparkSession, path: str, money_scale: int = DEFAULT_MONEY_SCALE
    ) -> None:
        schema = extend_schema(fact_schema(money_scale), is_open=BOOLEAN)
        self.table = Table(
            spark,
            path,
            schema,
            ["order_number"],
            _BY_STATE_AND_MONTH,
            sort_by=["order_date_id"],
        )
        self._closed_keys = BucketedKeys(
            spark, f"{self.table.path}_closed_keys", "order_number"
        )

    def create(self) -> StoredFact:
        """Create an empty table if it does not exist."""
        self.table.create()
        return self

    def read(self) -> DataFrame:
        """Return all fact rows, without the `is_open` column."""
        return self.table.read().drop("is_open")

    def open_rows(self) -> DataFrame:
        """Return all rows of the open orders."""
        return self.table.read(_OPEN).drop("is_open")

    def closed_rows(self) -> DataFrame:
        """Return all rows of the closed orders."""
        return self.table.read(_CLOSED).drop("is_open")

    def month(self, year: int, month: int) -> DataFrame:
        """Return all rows for the given order month, scanning only that month's partitions."""
        return self.table.read(f"is_open=*/order_month={100 * year + month}").drop(
            "is_open"
        )

    def pending(self, orders: DataFrame) -> DataFrame:
        """Return the source orders that a run must process: those that are new or still open.

        Closed order keys are never shuffled: a small set is broadcast and a large one is bucketed.
        """
        closed_keys = self.closed_rows().select("order_number")
        if not is_small_input(closed_keys):
            closed_keys = self._closed_keys.read(
                self.table.marks.get(_CLOSED_STATE_KEY, ""), closed_keys
            )
        return orders.join(closed_keys, "order_number", "left_anti")

    def refresh(
        self,
        sources: OrderSources,
        legacy_lag: bool = False,
        properties: TableProperties | None = None,
    ) -> int:
        """Combine `append_new_orders` and `rebuild_open_orders` in one pass over the sources."""
        if not self.table.exists():
            return self.replace_open_orders(
                build_fact_with_state(sources, legacy_lag), properties
            )
        with sources.narrowed_to(self.pending(sources.orders)) as pending_sources:
            return self.replace_open_orders(
                build_fact_with_state(pending_sources, legacy_lag), properties
            )

    def append_new_orders(self, sources: OrderSources, legacy_lag: bool = False) -> int:
        """Append rows for orders not yet in the table, regardless of order date."""
        if not self.table.exists():
            return self._append(build_fact_with_state(sources, legacy_lag))
        with sources.narrowed_to(self._unseen(sources.orders)) as new_sources:
            return self._append(build_fact_with_state(new_sources, legacy_lag))

    def take_over(self, fact: DataFrame) -> int:
        """Import rows unchanged from another fact table, skipping orders already stored."""
        open_flags = open_orders(fact).withColumn("is_open", lit(True))
        new_orders = self._unseen(fact.select("order_number").distinct())
        order_states = new_orders.join(open_flags, "order_number", "left").fillna(
            {"is_open": False}
        )
        return self._append(skew_join(fact, order_states, "order_number"))

    def rebuild_open_orders(
        self, sources: OrderSources, legacy_lag: bool = False
    ) -> int:
        """Rebuild open orders from the source, deleting those that no longer exist there."""
        with sources.narrowed_to(
            orders_present_in(self.open_rows(), sources.orders)
        ) as open_sources:
            return self.replace_open_orders(
                build_fact_with_state(open_sources, legacy_lag)
            )

    def replace_open_orders(
        self, df: DataFrame, properties: TableProperties | None = None
    ) -> int:
        """Replace all open orders with `df` in a single write. `df` must include `is_open`."""
        rows_written = self._write(_OPEN, df, properties)
        log.info("wrote %d fact rows in place of the open orders", rows_written)
        return rows_written

    def rebuild_orders(
        self, order_numbers: DataFrame, sources: OrderSources, legacy_lag: bool = False
    ) -> int:
        """Rebuild the given orders from the source, including closed ones, which may reopen."""
        keys = materialize(order_numbers.select("order_number"))
        with sources.narrowed_to(
            orders_present_in(keys, sources.orders)
        ) as selected_sources:
            # Also delete by key, to handle orders that change partition or were removed upstream.
            changes = union_by_name(
                [build_fact_with_state(selected_sources, legacy_lag), keys]
            )
            rows_written = self.table.upsert(
                changes, _new_state_properties(), col("is_open").isNull()
            )
        log.info("rebuilt the given orders as %d fact rows", rows_written)
        return rows_written

    def repair_customers(self, orders: DataFrame, customers: DataFrame) -> int:
        """Backfill `customer_id` on rows that were loaded before their customer record arrived."""
        order_customers = (
            with_known_customer(orders, customers)
            .where(col("customer_id").isNotNull())
            .select("order_number", "customer_id")
        )
        # All rows of an order share its customer, so this selects whole orders, as `upsert` needs.
        missing_customer = (
            self.table.read().where(col("customer_id").isNull()).drop("customer_id")
        )
        rows_repaired = self.table.upsert(
            skew_join(missing_customer, order_customers, "order_number")
        )
        log.info("repaired the customer of %d fact rows", rows_repaired)
        return rows_repaired

    def _unseen(self, orders: DataFrame) -> DataFrame:
        return orders_absent_from(self.open_rows(), self.pending(orders))

    def _append(self, df: DataFrame) -> int:
        rows_written = self._write(None, df)
        log.info("appended %d fact rows of new orders", rows_written)
        return rows_written

    def _write(
        self,
        replaced_partition: str | None,
        df: DataFrame,
        properties: TableProperties | None = None,
    ) -> int:
        """Write the closed order keys and the fact rows.

        A failure between the two leaves their state IDs mismatched, so the keys are rebuilt.
        """
        previous_state = self.table.marks.get(_CLOSED_STATE_KEY)
        state_properties = _new_state_properties()

        def add_closed_keys(staged: DataFrame) -> None:
            self._closed_keys.extend(
                previous_state,
                state_properties[_CLOSED_STATE_KEY],
                staged.where("NOT is_open"),
            )

        properties = {**state_properties, **(properties or {})}
        return self.table.replace_folders(
            replaced_partition, df, properties, add_closed_keys
        )


def orders_absent_from(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the orders that have no row in the fact table."""
    return orders.join(
        fact.select("order_number").distinct(), "order_number", "left_anti"
    )


def orders_present_in(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the orders that have at least one row in the fact table."""
    return orders.join(
        fact.select("order_number").distinct(), "order_number", "left_semi"
    )


def flag_repaired(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add a `repaired` flag to `after`, true where `customer_id` was backfilled since `before`."""
    missing_customer = (
        before.where(col("customer_id").isNull()).select("order_number").distinct()
    )
    flagged = skew_join(
        after, missing_customer.withColumn("_lacked", lit(True)), "order_number", "left"
    )
    is_repaired = col("_lacked").isNotNull() & col("customer_id").isNotNull()
    return flagged.select(*after.columns, is_repaired.alias("repaired"))


def _new_state_properties() -> TableProperties:
    return {_CLOSED_STATE_KEY: uuid4().hex}
