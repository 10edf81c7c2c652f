"""Streaming jobs that maintain the review tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, pmod

from starloom.functions.text import STOP_WORDS
from starloom.operators.concurrency import run_concurrently
from starloom.reviews.cleaning import FILE_RECORD, clean_and_rejected_lines
from starloom.reviews.current import valid_rating
from starloom.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    SOURCE_SCHEMAS,
    STRING,
    extend_schema,
    schema_of,
)
from starloom.sources.loads import append_new_rows, upsert_latest
from starloom.sources.partitions import by_key_range, by_year
from starloom.sources.table import Table
from starloom.streaming.job import Batch, Feeds, StreamJob

LATEST_REVIEW = schema_of(
    id=BIGINT, line_id=BIGINT, rating=INT, lang=STRING, kept_words=STRING
)
REJECTED_LINE = extend_schema(SOURCE_SCHEMAS["review_lines"], reason=STRING)
RATING_WINDOW = schema_of(
    product_id=BIGINT,
    window_start=DATE,
    rating_count=BIGINT,
    low_count=BIGINT,
    mean_rating=DOUBLE,
)

# To limit skew, resent reviews are deduplicated in this many salt buckets before the final pass.
_RESEND_SALTS = 64


class ReviewCleaningStream(StreamJob):
    """Cleans the JSON Lines feed into `latest`, one row per review; rejects go to `quarantine`."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        stop_words: Collection[str] = STOP_WORDS,
    ) -> None:
        self.stop_words = stop_words
        self.latest = Table(
            spark,
            f"{location}/latest_reviews",
            LATEST_REVIEW,
            ["id"],
            by_key_range("id"),
        )
        self.quarantine = Table(
            spark, f"{location}/review_quarantine", REJECTED_LINE, ["line_id"]
        )

    def stream(self, feeds: Feeds) -> DataFrame:
        return feeds.read("review_lines")

    def apply(self, batch: Batch) -> None:
        with clean_and_rejected_lines(batch.rows, FILE_RECORD, self.stop_words) as (
            clean_df,
            rejected_df,
        ):
            run_concurrently(
                self.latest.spark,
                lambda: upsert_latest(self.latest, clean_df, "line_id"),
                lambda: append_new_rows(self.quarantine, rejected_df),
            )


class RatingStream(StreamJob):
    """Aggregates each product's ratings into four-week sliding `windows` that start every Monday.

    Duplicates are dropped however late they arrive, so the state retains every distinct rating.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str) -> None:
        path = f"{location}/product_rating_windows"
        key = ["product_id", "window_start"]
        self.windows = Table(spark, path, RATING_WINDOW, key, by_year("window_start"))

    def stream(self, feeds: Feeds) -> DataFrame:
        dedup_cols = ["id", "product_id", "posted_at", "rating"]
        # Windows are aligned to 1970-01-01, so offset them by four days to start on a Monday.
        window = F.window("posted_at", "28 days", "7 days", startTime="4 days")
        return (
            feeds.read("reviews")
            .where(valid_rating().isNotNull())
            .dropna(subset=dedup_cols)
            .select(*dedup_cols, pmod(F.hash("row_id"), _RESEND_SALTS).alias("salt"))
            .dropDuplicates()
            .dropDuplicates(dedup_cols)
            .groupBy("product_id", window)
            .agg(
                count("*").alias("rating_count"),
                count_if(col("rating") <= 2).alias("low_count"),
                avg("rating").alias("mean_rating"),
            )
            .withColumn("window_start", col("window.start").cast("date"))
        )

    def apply(self, batch: Batch) -> None:
        self.windows.upsert(batch.rows)
