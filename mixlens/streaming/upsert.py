"""Incremental upsert of feed deliveries into a curated table, with Structured Streaming.

Deliveries land as files; a file stream picks up the new ones on each
trigger.  Every micro-batch is resolved to its latest row per natural key,
and only rows at least as new as what the table already holds for that key
are written (an anti-join against the stored rows of the batch's keys).
Each batch's winners go to their own ``batch=<id>`` partition of the table,
with dynamic partition overwrite, so replaying a batch after a restart
rewrites exactly that partition: nothing is lost or written twice.  The
stream's checkpoint records which files were consumed.

Reading the table resolves it again to the latest row per key, so an older
row that reaches it never shadows a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mixlens.operators.dedup import latest_rows
from mixlens.sources.store import is_complete, path_exists


def read_upserted(spark: SparkSession, table: str, keys: Sequence[str], order: str = "loaded_at") -> DataFrame:
    """The curated table: one row per key, the latest delivered."""
    stored = spark.read.parquet(table).drop("batch")
    return latest_rows(stored, keys, order)


def upsert_batch(batch: DataFrame, batch_id: int, table: str, keys: Sequence[str], order: str) -> None:
    """Write the batch rows that are at least as new as the stored row of their key."""
    spark = batch.sparkSession
    fresh = latest_rows(batch, keys, order)
    if path_exists(spark, table) and is_complete(spark, table):
        stored = (spark.read.parquet(table).where(F.col("batch") != F.lit(batch_id))
                  .select(*keys, F.col(order).alias("_stored")))
        newer = stored.join(fresh.select(*keys, F.col(order).alias("_fresh")), list(keys), "inner") \
            .where(F.col("_stored") > F.col("_fresh")).select(*keys).distinct()
        fresh = fresh.join(newer, list(keys), "left_anti")
    (fresh.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))


def upsert_stream(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                  keys: Sequence[str], order: str = "loaded_at", glob: str | None = None,
                  files_per_batch: int = 1000) -> DataFrame:
    """Consume every delivery file under ``source`` not yet seen, upsert it, and return the table.

    Runs with an ``availableNow`` trigger: all pending files, ``files_per_batch``
    per micro-batch, then the query stops.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(source)
    query = (stream.writeStream.foreachBatch(lambda df, bid: upsert_batch(df, bid, table, keys, order))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_upserted(spark, table, keys, order)
