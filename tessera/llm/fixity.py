"""Fixity of archive replicas: Merkle trees find damaged records.

An archive is a table of records with their ``file``, ``offset`` and
``content``. Records are hashed, then the records of each fixed range of
offsets together, then each run of ranges, up to one root for each file. Two
replicas are compared by their roots; only below nodes that differ does the
comparison go on, so healthy files cost one row each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored

RANGE_BYTES = 1 << 20
FAN = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """``file``, ``offset`` and ``hash`` of each offset that holds a record.

    Missing file names count as "", missing offsets as -1. Records that claim
    the same offset are hashed together, whatever their order.
    """
    each = records.select(
        F.coalesce(F.col("file").cast("string"), F.lit("")).alias("file"),
        F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("offset"),
        F.unhex(F.sha2(F.coalesce(F.col("content").cast("binary"), F.lit(b"")), 256)).alias("hash"),
        F.col("content").isNull().cast("long").alias("empty"),
    )
    met = each.groupBy("file", "offset").agg(
        F.count("*").alias("n"), F.min("hash").alias("low"), F.max("hash").alias("high"),
        F.bit_xor(F.xxhash64("hash")).alias("all"), F.sum("empty").alias("empty"),
    )
    several = F.unhex(F.sha2(F.concat_ws(":", "n", F.hex("low"), F.hex("high"), "all", "empty"), 256))
    return met.select("file", "offset", F.when((F.col("n") == 1) & (F.col("empty") == 0), F.col("low")).otherwise(several).alias("hash"))


def _parents(nodes: DataFrame, parent: Column) -> DataFrame:
    """One node for each parent, with the hash of its children in order."""
    children = F.array_sort(F.collect_list(F.struct("node", "hash")))
    joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["node"].cast("string"), F.hex(c["hash"]))), ",")
    return nodes.groupBy("file", parent.alias("node")).agg(F.unhex(F.sha2(joined, 256)).alias("hash"))


def merkle_levels(records: DataFrame, levels: int, range_bytes: int = RANGE_BYTES, fan: int = FAN) -> list[DataFrame]:
    """Nodes (``file``, ``node``, ``hash``) of each level, records first and roots last.

    ``levels`` counts those between records and roots. A range holds
    at most ``range_bytes`` offsets, every node above ``fan`` children.
    """
    found = [stored(record_hashes(records).withColumnRenamed("offset", "node"), "fixity")]
    for level in range(levels):
        wide = range_bytes if level == 0 else fan
        found.append(stored(_parents(found[-1], F.floor(F.col("node") / wide)), "fixity"))
    found.append(stored(_parents(found[-1], F.lit(0).cast("long")), "fixity"))
    return found


def audit(left: DataFrame, right: DataFrame, range_bytes: int = RANGE_BYTES, fan: int = FAN) -> DataFrame:
    """Every file of two replicas, and each record in which they differ.

    Columns ``file``, ``offset``, ``status``, ``left_hash`` and ``right_hash``
    (hexadecimal). A row without ``offset`` gives the roots of a file, as
    ``same`` or ``differs``; rows with one give records as ``changed``,
    ``only_left`` or ``only_right``. Two empty replicas give no rows.
    """
    last = max([0, *(r[0] or 0 for r in (x.agg(F.max(F.col("offset").cast("long"))).first() for x in (left, right)))])
    levels = 1
    while last // (range_bytes * fan ** (levels - 1)) >= fan:
        levels += 1
    both = list(zip(merkle_levels(left, levels, range_bytes, fan), merkle_levels(right, levels, range_bytes, fan), strict=True))
    roots = _compared(*both[-1])
    differing = roots.filter("left_hash is distinct from right_hash").select("file", F.lit(0).cast("long").alias("node"))
    for level in range(levels, -1, -1):
        wide = {levels: None, 0: range_bytes}.get(level, fan)
        parent = F.lit(0).cast("long") if wide is None else F.floor(F.col("node") / wide)
        below = [side.withColumn("parent", parent).join(differing.select("file", F.col("node").alias("parent")), ["file", "parent"], "left_semi") for side in both[level]]
        compared = stored(_compared(*below).filter("left_hash is distinct from right_hash"), "fixity")
        differing = compared.select("file", "node")
    status = F.when(F.col("right_hash").isNull(), "only_left").when(F.col("left_hash").isNull(), "only_right").otherwise("changed")
    files = roots.select(
        "file", F.lit(None).cast("long").alias("offset"),
        F.when(F.col("left_hash").eqNullSafe(F.col("right_hash")), "same").otherwise("differs").alias("status"), "left_hash", "right_hash",
    )
    records = compared.select("file", F.col("node").alias("offset"), status.alias("status"), "left_hash", "right_hash")
    return reduce(DataFrame.union, [files, records])


def _compared(left: DataFrame, right: DataFrame) -> DataFrame:
    named = [side.select("file", "node", F.lower(F.hex("hash")).alias(f"{name}_hash")) for side, name in ((left, "left"), (right, "right"))]
    return named[0].join(named[1], ["file", "node"], "full_outer")
