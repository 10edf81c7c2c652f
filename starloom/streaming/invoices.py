"""Overdue invoice alerts, computed from the invoice and payment streams."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from starloom.operators.concurrency import run_concurrently
from starloom.operators.frames import union_by_name
from starloom.operators.joins import semi_join_keys
from starloom.schemas import STRING, TIMESTAMP, schema_of
from starloom.sources.loads import append_new_rows
from starloom.sources.partitions import by_key_range
from starloom.sources.scratch import cached
from starloom.sources.table import TableProperties, Table
from starloom.streaming.job import Batch, Feeds, StreamJob

DUE_INVOICE = schema_of(invoice_number=STRING, order_number=STRING, due_at=TIMESTAMP)
PAYMENT = schema_of(invoice_number=STRING, paid_at=TIMESTAMP)

# Table properties holding the entry time high-water marks: for payments, and across both streams.
_PAYMENTS_UNTIL = "payments_until"
_EITHER_UNTIL = "either_until"


class OverdueInvoiceStream(StreamJob):
    """Appends to `alerts` each invoice with no payment entered within `term` of its entry time.

    Both feeds must arrive in `entered_at` order, but one may run ahead of the other. An invoice is
    therefore only reported once the payment feed has passed its due time; `close_out` relaxes this
    when both feeds are known to be complete. `waiting` stores the pending invoices, and `unclaimed`
    buffers unmatched payments, whose invoices may arrive later.
    """

    def __init__(
        self, spark: SparkSession, location: str, term: timedelta = timedelta(days=30)
    ) -> None:
        self.term = term
        key = ["invoice_number"]
        partitioning = by_key_range("invoice_number")
        self.alerts = Table(
            spark, f"{location}/overdue_invoices", DUE_INVOICE, key, partitioning
        )
        self.waiting = Table(spark, f"{location}/waiting_invoices", DUE_INVOICE)
        self.unclaimed = Table(
            spark, f"{location}/unclaimed_payments", PAYMENT, key, partitioning
        )

    def stream(self, feeds: Feeds) -> DataFrame:
        entered_at = col("entered_at")
        invoices = feeds.read("invoices").withColumn(
            "due_at", entered_at + lit(self.term)
        )
        payments = feeds.read("payments").withColumn("paid_at", entered_at)
        return union_by_name([invoices, payments]).select(
            *DUE_INVOICE.names, "paid_at", entered_at
        )

    def apply(self, batch: Batch) -> None:
        batch.write_once(self.waiting, partial(self._match, batch))

    def close_out(self) -> int:
        """Report pending invoices due before the latest entry in either feed; return their count.

        Call this only while the stream is stopped and no earlier payment can still arrive.
        """
        high_water_mark = _timestamp_property(self.waiting.marks, _EITHER_UNTIL)
        return append_new_rows(
            self.alerts, self.waiting.read().where(col("due_at") < high_water_mark)
        )

    def _match(self, batch: Batch, properties: TableProperties) -> None:
        """Match payments to invoices and report the overdue invoices.

        `waiting` is written last, so retrying an interrupted batch produces the same result.
        """
        high_water_marks = self._clocks_after(batch.rows)
        is_invoice = col("due_at").isNotNull()
        is_past_due = (
            col("due_at") < _timestamp_property(high_water_marks, _PAYMENTS_UNTIL)
        ).eqNullSafe(True)

        incoming_df = batch.rows.dropna(subset=["invoice_number"])
        new_invoices = incoming_df.where(is_invoice).select("invoice_number")
        early_payments = semi_join_keys(
            self.unclaimed.read_near(new_invoices), new_invoices
        )
        merged_df = (
            union_by_name([self.waiting.read(), early_payments, incoming_df])
            .groupBy("invoice_number")
            .agg(
                *[
                    F.min(name).alias(name)
                    for name in ("order_number", "due_at", "paid_at")
                ]
            )
        )
        with cached(merged_df):
            unpaid_invoices = merged_df.where(is_invoice).where(
                "paid_at IS NULL OR paid_at > due_at"
            )
            append_unmatched_payments = partial(
                self.unclaimed.append, merged_df.where(~is_invoice)
            )
            run_concurrently(
                self.alerts.spark,
                lambda: append_new_rows(
                    self.alerts, unpaid_invoices.where(is_past_due)
                ),
                lambda: batch.write_once(self.unclaimed, append_unmatched_payments),
            )
            self.waiting.overwrite(
                unpaid_invoices.where(~is_past_due), {**properties, **high_water_marks}
            )

    def _clocks_after(self, batch_df: DataFrame) -> TableProperties:
        previous_properties = self.waiting.marks
        latest_df = batch_df.agg(
            *[
                greatest(F.max(column), _timestamp_property(previous_properties, name))
                .cast("string")
                .alias(name)
                for name, column in (
                    (_PAYMENTS_UNTIL, "paid_at"),
                    (_EITHER_UNTIL, "entered_at"),
                )
            ]
        )
        return {
            name: value
            for name, value in latest_df.first().asDict().items()
            if value is not None
        }


def _timestamp_property(properties: TableProperties, name: str) -> Column:
    return lit(properties.get(name)).cast(TIMESTAMP)
