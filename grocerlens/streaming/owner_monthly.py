"""Item sales per owner and month, kept current as register lines stream in.

The stream is a streaming aggregation over prepared lines with no watermark:
a line may arrive months after its time and must still count, so no group is
ever closed.  The state holds one running total per (card, year, month), the
same size as the result table, and lives in the checkpoint, so a restart
resumes from the last committed batch.

Each micro-batch's updated totals are written to ``updates/batch_id=<n>``
with overwrite, so a batch replayed after a failure rewrites the same folder
instead of adding rows twice.  The current table is the latest total of every
key across those folders.

So that reading the current table does not cost more with every batch the
stream has run, every ``compact_every`` batches the current table is also
written as ``snapshots/batch_id=<n>``.  A reader starts from the latest
finished snapshot and adds only the updates after it.  Snapshots only save
work: the update folders are kept, so a snapshot that was cut short by a
failure is ignored (it has no ``_SUCCESS`` marker) and the result is the same.
A snapshot is built from earlier snapshots only, so a replayed batch never
reads the folder it rewrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grocerlens.plans.sales import owner_monthly_sales, prepare_transactions
from grocerlens.sources.transactions import TRANSACTION_SCHEMA
from grocerlens.streaming.batches import finished_batches

KEYS = ("card_no", "y", "m")
COMPACT_EVERY = 100


def start_owner_monthly_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the stream from Parquet files of register lines in ``source_dir``, a folder or a pattern of paths."""
    reader = spark.readStream.schema(TRANSACTION_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source_dir)
    totals = owner_monthly_sales(prepare_transactions(lines))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            snapshot = current_owner_monthly(batch.sparkSession, out_dir, upto=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{out_dir}/snapshots/batch_id={batch_id}")

    writer = totals.writeStream.outputMode("update").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def finished_snapshots(spark: SparkSession, out_dir: str) -> list[int]:
    """Batch ids of the snapshots whose write completed, in ascending order."""
    return finished_batches(spark, f"{out_dir}/snapshots")


def current_owner_monthly(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """The kept-current table: each key's total from the latest batch that updated it.

    With ``upto``, the table as of that batch, built from snapshots taken
    before it; without, the table after the last written batch.
    """
    snapshots = [b for b in finished_snapshots(spark, out_dir) if upto is None or b < upto]
    updates = spark.read.parquet(f"{out_dir}/updates")
    if upto is not None:
        updates = updates.where(F.col("batch_id") <= upto)
    latest = updates.select(*KEYS, "sales", "batch_id")
    if snapshots:
        base_id = snapshots[-1]
        base = spark.read.parquet(f"{out_dir}/snapshots/batch_id={base_id}").select(
            *KEYS, "sales", F.lit(base_id).cast("int").alias("batch_id")
        )
        latest = base.unionByName(latest.where(F.col("batch_id") > base_id))
    return latest.groupBy(*KEYS).agg(
        F.max_by("sales", "batch_id").cast("decimal(22,2)").alias("sales")
    )
