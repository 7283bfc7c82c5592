"""Intermediate tables in the shared folder, which survive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_dir
from tessera.sources.tables import table_path

LISTED_ROWS = 500_000  # short ones: a hash or two each
BITS = 1 << 27  # 16 MB


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back."""
    path = job_dir(df.sparkSession, f"llm/{name}", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def listed(df: DataFrame, name: str) -> DataFrame:
    """A stored list to filter a large table by: sent to every task up to ``LISTED_ROWS`` rows, shuffled beyond."""
    rows = stored(df, name)
    return F.broadcast(rows) if rows.count() <= LISTED_ROWS else rows


def corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One of the text tables of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def marked(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """``rows`` with a column ``likely``: false where ``key`` is surely not in the first column of ``wanted``.

    The wanted keys set bits in a map of ``BITS`` bits, and every task gets that
    map, whatever the number of keys. It leaves few rows to be shuffled for an
    exact comparison.
    """
    place = lambda value: F.pmod(F.xxhash64(value), F.lit(BITS))
    bits = wanted.select(place(F.col(wanted.columns[0])).alias("place"))
    maps = stored(bits.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")), "marks")
    placed = rows.withColumn("place", place(key))
    found = placed.join(F.broadcast(maps), F.bitmap_bucket_number("place") == F.col("bucket"), "left")
    byte = F.conv(F.hex(F.substring("bits", F.expr("CAST(bitmap_bit_position(place) DIV 8 + 1 AS INT)"), F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(byte, CAST(bitmap_bit_position(place) % 8 AS INT)) & 1") == 1
    return found.withColumn("byte", F.coalesce(byte, F.lit(0))).withColumn("likely", is_set).drop("place", "bucket", "bits", "byte")


def matching(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` and text are (``left_semi``) or are not (``left_anti``) in ``found``.

    ``found`` has the columns ``doc_id`` and ``text_crc32``; a null text counts
    as an empty one. ``docs`` may have any other columns. Only rows that may be
    in ``found`` are shuffled.
    """
    marks = stored(found.select(F.struct(F.col("doc_id").cast("long").alias("id"), F.col("text_crc32").alias("crc")).alias("mark")).distinct(), "marked-documents")
    crc = F.crc32(F.coalesce(F.col("row.text").cast("string"), F.lit("")))
    whole = docs.select(F.struct("*").alias("row")).withColumn("key", F.struct(F.col("row.doc_id").cast("long").alias("id"), crc.alias("crc")))
    rows = marked(whole, F.col("key"), marks)
    exact = rows.filter("likely").join(marks, F.col("key") == F.col("mark"), how).select("row.*")
    return exact if how == "left_semi" else exact.union(rows.filter("not likely").select("row.*"))
