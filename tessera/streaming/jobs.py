"""Streaming jobs: daily sales per country and running course review statistics.

Both read their table as a file stream, keep progress in a checkpoint under
the session's checkpoint folder and update a result table batch by batch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.text import fold
from tessera.plans.reviews import parse_review_time
from tessera.session import job_dir
from tessera.sources.tables import SCHEMAS, table_path
from tessera.streaming import sink

_SALES = StructType().add("sale_date", "date").add("country", "string").add("sale_id", "long").add("price", "long")
_DAILY = StructType().add("sale_date", "date").add("country", "string").add("sales", "long").add("revenue", "long")


def stream_root(spark: SparkSession, job: str, source: str) -> str:
    return job_dir(spark, f"{job}/{hashlib.sha1(source.encode()).hexdigest()[:12]}")


def file_stream(spark: SparkSession, name: str, source: str, max_files: int | None):
    """Stream reader over ``source``: a folder of Parquet files, or one Parquet file."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source.endswith(".parquet"):
        # A file source lists folders; a one-character class turns the file name into a pattern.
        folder, _, file = source.rpartition("/")
        return reader.parquet(f"{folder}/[{file[0]}]{file[1:]}")
    return reader.parquet(source)


def run_daily_sales(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Sales and revenue by sale day and country of all sales delivered so far.

    Each batch is compared with a ledger of the sales counted before, of which
    only the days between its first and last sale are read. Sales may arrive
    in any order and however late.
    """
    sales = file_stream(spark, "shop_sales", source, max_files).select(
        F.to_date("sold_at").alias("sale_date"), fold(F.col("country")).alias("country"), "sale_id", F.col("price").cast("long")
    )

    def count(batch: DataFrame, attempt: str) -> None:
        session = batch.sparkSession
        done = [name for _, name in sink.commits(session, root)]
        first, last = batch.agg(F.min("sale_date"), F.max("sale_date")).first()
        known = sink.part(session, root, "ledger", _SALES, done).filter(F.col("sale_date").between(first, last))
        fresh = batch.dropDuplicates(["sale_id"]).join(known, ["sale_id", "sale_date"], "left_anti")
        path = f"{root}/ledger/attempt={attempt}"
        fresh.repartition("sale_date").write.partitionBy("sale_date").parquet(path)
        added = sink.part(session, root, "ledger", _SALES, [attempt]).groupBy("sale_date", "country").agg(
            F.count("*").alias("sales"), F.coalesce(F.sum("price"), F.lit(0)).alias("revenue")
        )
        total = sink.latest(session, root, _DAILY).unionByName(added).groupBy("sale_date", "country")
        total.agg(F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue")).write.parquet(f"{root}/table/attempt={attempt}")

    sink.run_available(spark, sales, root, count)
    return sink.latest(spark, root, _DAILY)


def sales_stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale feed into the daily sales table and return the table."""
    source = table_path(data_dir, "shop_sales")
    return run_daily_sales(spark, source, stream_root(spark, "sales_daily", source))


def course_stats_stream(stream: DataFrame) -> DataFrame:
    return stream.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("mean_rating"),
        F.sum(F.col("questions_asked").cast("long")).alias("questions"),
        F.max(parse_review_time(F.col("review_ts"))).alias("last_review"),
    )


def run_course_stats(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    stream = file_stream(spark, "course_reviews", source, max_files)
    renewed = lambda current, batch: current.join(batch, "course_id", "left_anti").unionByName(batch)
    return sink.run_merged(spark, course_stats_stream(stream), root, renewed, "update")


def course_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "course_reviews")
    return run_course_stats(spark, source, stream_root(spark, "course_reviews", source))
