"""Structured Streaming: merged price histories and discount counts kept current.

The stream keeps, in checkpointed state, the winning entry of every
(record, date): the tracker's entry with the highest position, else the deals
site's.  Each micro-batch's updated winners are appended to a change log under
an epoch folder; a batch that is replayed after a failure finds its folder
committed and skips it, so the log never double-counts.  The current history
is the latest logged winner per key, which equals the batch merge over all
entries that have arrived, in any order and batching, late rows included.

Discount counts log the deepest discount of each updated winner instead of its
price.  A batch costs as much as its own entries, however long the log is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewise import AS_OF
from pricewise.operators import targets as T
from pricewise.operators.history import classify_entries
from pricewise.sources.landing import path_exists
from pricewise.sources.tables import PRICE_POINTS_SCHEMA


def entry_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Price entries read as a stream of Parquet files.

    ``source`` is a folder new files land in, or a glob; a single file is
    read through a glob on its folder.
    """
    reader = spark.readStream.schema(PRICE_POINTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.endswith(".parquet") and not any(ch in source for ch in "*?["):
        folder, name = source.rsplit("/", 1)
        reader = reader.option("basePath", folder)
        source = f"{folder}/{name[0]}[{name[1]}]{name[2:]}"
    return reader.parquet(source)


def winners(entries: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Streaming aggregate: winning (rank, price) per (record_id, date) over valid entries."""
    valid = classify_entries(entries, as_of).where(F.col("reject").isNull())
    rank = F.struct(F.when(F.col("provider") == "PlatPrices", F.lit(1)).otherwise(F.lit(0)).alias("r"),
                    F.col("entry_pos").alias("pos"))
    return valid.groupBy("record_id", "date").agg(F.max_by("price", rank).alias("price"), F.max(rank).alias("rank"))


def _append_epoch(log_dir: str):
    def write(batch: DataFrame, epoch: int) -> None:
        target = f"{log_dir}/epoch={epoch}"
        spark = batch.sparkSession
        if path_exists(spark, f"{target}/_SUCCESS"):
            return
        batch.write.mode("append").parquet(target)
    return write


def _run(updates: DataFrame, write: Callable[[DataFrame, int], None], out_dir: str, wait: bool) -> StreamingQuery:
    query = (updates.writeStream
             .outputMode("update")
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .foreachBatch(write)
             .trigger(availableNow=True)
             .start())
    if wait:
        query.awaitTermination()
    return query


def run_history_merge(spark: SparkSession, source: str, out_dir: str, as_of: str = AS_OF,
                      files_per_batch: int | None = None, wait: bool = True) -> StreamingQuery:
    """Start (or resume) the history stream; with ``wait`` process everything available, then stop."""
    return _run(winners(entry_stream(spark, source, files_per_batch), as_of), _append_epoch(f"{out_dir}/log"), out_dir, wait)


def current_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged history as of the last committed batch: latest logged winner per key."""
    log = spark.read.parquet(f"{out_dir}/log")
    return (log.groupBy("record_id", "date").agg(F.max_by("price", F.col("epoch")).alias("price"))
            .select("record_id", "date", "price"))


def deepest_discount() -> Column:
    """The deepest of the discount depths that an entry reaches, null if none."""
    return F.greatest(*[F.when(T.reaches(t), F.lit(t)) for t in T.THRESHOLDS])


def run_discount_counts(spark: SparkSession, source: str, attrs: DataFrame, out_dir: str, as_of: str = AS_OF,
                        files_per_batch: int | None = None, wait: bool = True) -> StreamingQuery:
    """Stream entries and log the discount depth of every date whose winning entry changed.

    ``attrs`` holds record_id, release_date and base_price and must not change between restarts.
    """
    append = _append_epoch(f"{out_dir}/depths")

    def write(batch: DataFrame, epoch: int) -> None:
        append(batch.join(attrs, "record_id").select("record_id", "date", deepest_discount().alias("depth")), epoch)

    return _run(winners(entry_stream(spark, source, files_per_batch), as_of), write, out_dir, wait)


def running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records that reached each depth, by the last logged depth of each of their dates.

    A late entry that won its date replaces the date's depth, so it can add or remove a record.
    """
    deepest = (spark.read.parquet(f"{out_dir}/depths")
               .groupBy("record_id", "date").agg(F.max(F.struct("epoch", "depth"))["depth"].alias("depth"))
               .groupBy("record_id").agg(F.max("depth").alias("depth")))
    reached = deepest.agg(*[F.count_if(F.col("depth") >= t).alias(str(t)) for t in T.THRESHOLDS])
    return reached.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(str(t)).alias("reached")) for t in T.THRESHOLDS])))
