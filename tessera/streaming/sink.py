"""Result tables that micro-batches update exactly once.

Every attempt to apply a batch writes to a folder of its own. The batch counts
once a commit entry names that folder; entries are numbered in order of
commit. A job that stops while writing leaves a folder that no entry names, and
the batch is simply applied again; a batch that has an entry is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import store


def commits(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Batch and attempt of each commit under ``root``, oldest first."""
    return [tuple(name.split(".")[1:]) for name in store.list_dirs(spark, f"{root}/commits")]


def part(spark: SparkSession, root: str, name: str, schema, attempts: Sequence[str]) -> DataFrame:
    """What the given attempts wrote as ``name``."""
    if not attempts:
        return spark.createDataFrame([], schema)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    written = spark.read.schema(f"{fields}, attempt string").parquet(f"{root}/{name}")
    return written.filter(F.col("attempt").isin(*attempts)).select(*schema.names)


def latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The result table after the last commit; empty before the first."""
    return part(spark, root, "table", schema, [attempt for _, attempt in commits(spark, root)][-1:])


def apply_once(root: str, write: Callable[[DataFrame, str], None]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: ``write(batch, attempt)`` applies a batch under the name of an attempt."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = commits(spark, root)
        if str(batch_id) in {batch for batch, _ in done}:
            return
        attempt = uuid.uuid4().hex
        rows = batch.persist()
        write(rows, attempt)
        store.write_marker(spark, f"{root}/commits/{len(done):012d}.{batch_id}.{attempt}/done")
        rows.unpersist()

    return apply


def run_available(spark: SparkSession, stream: DataFrame, root: str, write: Callable[[DataFrame, str], None], output_mode: str = "append") -> None:
    """Apply everything that has arrived since the last run."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(apply_once(root, write))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_merged(
    spark: SparkSession, stream: DataFrame, root: str, merge: Callable[[DataFrame, DataFrame], DataFrame], output_mode: str = "append"
) -> DataFrame:
    """Let ``merge(current, batch)`` give the next state of the result table for each batch; returns the table."""

    def write(batch: DataFrame, attempt: str) -> None:
        merge(latest(batch.sparkSession, root, stream.schema), batch).write.parquet(f"{root}/table/attempt={attempt}")

    run_available(spark, stream, root, write, output_mode)
    return latest(spark, root, stream.schema)
