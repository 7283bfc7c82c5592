"""Course reviews: timestamp parsing, calendar features and comment text measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.store import new_version
from tessera.sources.tables import DAMAGED, SCHEMAS, read_csv_table, read_table

# A time or a date alone; anything else reads as missing.
REVIEW_TIME = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def parse_review_time(c: Column) -> Column:
    """The written clock time, whatever the time zone of the session."""
    return F.when(c.rlike(REVIEW_TIME), c.try_cast("timestamp_ntz"))


def review_date_features(spark: SparkSession, data_dir: str, as_of: str = "2025-06-01") -> DataFrame:
    ref = dt.date.fromisoformat(as_of)
    r = read_table(spark, data_dir, "course_reviews").select("review_id", parse_review_time(F.col("review_ts")).alias("reviewed_at"))
    y, m = F.year("reviewed_at"), F.month("reviewed_at")
    return r.select(
        "review_id",
        "reviewed_at",
        y.alias("year"),
        m.alias("month"),
        F.date_format("reviewed_at", "EEEE").alias("day_name"),
        (F.lit(ref.year) - y).alias("year_diff"),
        (F.lit(12) * (F.lit(ref.year) - y) + F.lit(ref.month) - m).alias("month_diff"),
    )


def comment_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    c = F.col("comment")
    return read_table(spark, data_dir, "course_reviews").select(
        "review_id",
        F.length(c).alias("chars"),
        F.when(c.isNotNull(), F.regexp_count(c, F.lit(r"(?U)\S+"))).cast("int").alias("words"),
        F.when(c.isNotNull(), F.size(F.split(c, " ", -1))).cast("int").alias("pieces"),
    )


def load_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Load an export of reviews (a folder of CSV files) into a clean table, and put damaged records into quarantine.

    Every run writes a new version: ``damaged=false`` holds the reviews and
    ``damaged=true`` the others, with their text and a reason. Returns the reviews.
    """
    schema = SCHEMAS["course_reviews"]
    expected = [f.name for f in schema.fields if f.name != "comment"]
    unread = F.array_compact(F.array(*(F.when(F.col(name).isNull(), F.lit(name)) for name in expected)))
    reason = F.when(F.size(unread) > 0, F.concat(F.lit("missing or of the wrong type: "), F.array_join(unread, ", "))).otherwise("wrong number of fields")
    damaged = F.col(DAMAGED).isNotNull() | F.col("review_id").isNull()
    records = read_csv_table(spark, path, "course_reviews", na_is_missing=False)
    folder = new_version(spark, "reviews", "records")
    records.select("*", F.when(damaged, reason).alias("reason"), damaged.alias("damaged")).write.partitionBy("damaged").parquet(folder)
    written = spark.read.schema(f"{_columns(schema)}, {DAMAGED} string, reason string, damaged boolean").parquet(folder)
    return written.where("NOT damaged").select(schema.names)


def _columns(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
