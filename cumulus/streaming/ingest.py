"""Streaming ingestion of finished run shards with table-wide simulation ids.

Each micro-batch is appended under its own ``batch_id`` partition of the
target, written with overwrite, so a micro-batch replayed after a failure
replaces its own output instead of adding it twice.  Beside the data, a small
ledger records every ingested shard's offset and largest local id per batch; a
new shard's offset is the sum of (largest id + 1) over the shards of earlier
batches, then over the new shards before it inside the batch in (written_at,
shard) order.  The ledger holds one row per shard and batch, never per run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def _known_shards(spark: SparkSession, ledger: str, batch_id: int) -> DataFrame:
    """Offset and largest id so far of every shard that earlier batches brought."""
    try:
        entries = spark.read.parquet(ledger)
    except AnalysisException as err:  # no batch has been ingested yet
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        entries = spark.createDataFrame([], "shard string, max_id long, offset long, batch_id long")
    earlier = entries.where(F.col("batch_id") < batch_id)
    return earlier.groupBy("shard").agg(F.max("max_id").alias("known_max"), F.min("offset").alias("known_offset"))


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str, id_col: str = "simulation_id") -> None:
    """Appends one micro-batch with continuing ids; safe to run again for the same batch_id.

    Rows of a shard that an earlier batch began get the offset it has.  If they
    hold ids past the shard's largest so far and later shards already follow, there
    is no room for them and ValueError is raised.
    """
    ledger = f"{target}/_ledger"
    known = _known_shards(spark, ledger, batch_id).cache()
    found = batch.groupBy("shard").agg(F.min("written_at").alias("written_at"), F.max(id_col).alias("max_id"))
    per_shard = found.join(known, "shard", "left").cache()
    last = known.agg(F.max("known_offset")).first()[0]
    grown = per_shard.where(F.col("max_id") > F.col("known_max"))
    if late := grown.where(F.col("known_offset") < F.lit(last)).select("shard").first():
        raise ValueError(f"shard {late[0]!r} brings new largest ids after later shards were numbered")
    room = known.agg(F.sum(F.col("known_max") + 1)).first()[0] or 0
    room += grown.agg(F.sum(F.col("max_id") - F.col("known_max"))).first()[0] or 0
    order = Window.orderBy("written_at", "shard").rowsBetween(Window.unboundedPreceding, -1)
    new = per_shard.where("known_offset is null").select(
        "shard", "written_at", "max_id", (F.lit(room) + F.coalesce(F.sum(F.col("max_id") + 1).over(order), F.lit(0))).cast("long").alias("offset")
    )
    again = per_shard.where("known_offset is not null").select("shard", "written_at", "max_id", F.col("known_offset").alias("offset"))
    offsets = new.unionByName(again).cache()
    cols = [F.col(c) if c != id_col else (F.col(id_col) + F.col("offset")).alias(id_col) for c in batch.columns]
    batch.join(offsets.select("shard", "offset"), "shard").select(*cols).write.mode("overwrite").parquet(
        f"{target}/data/batch_id={batch_id}"
    )
    offsets.write.mode("overwrite").parquet(f"{ledger}/batch_id={batch_id}")
    for table in (offsets, per_shard, known):
        table.unpersist()


def ingest_stream(
    spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the ingestion of a streaming run-shard table into ``target``.

    Progress is kept in ``checkpoint``; restarting with the same checkpoint
    resumes after the last committed batch.
    """
    writer = stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, target)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The ingested table, without the batch partition column."""
    return spark.read.parquet(f"{target}/data").select(*schema.fieldNames())
