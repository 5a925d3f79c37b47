"""Streaming bronze, silver and prescriber-year totals.

Each job reads raw feed rows as an unbounded stream and keeps its progress
(offsets, and for silver and totals the de-duplication and aggregation
state) in a checkpoint folder, so a stopped job restarted on the same
folders neither loses nor repeats rows.

* Bronze and silver use the Parquet file sink, whose commit log makes the
  output exactly-once.
* Exact copies are dropped over the whole stream with ``dropDuplicates`` on
  every silver column. Without an event-time watermark that state keeps
  one entry per distinct silver row, partitioned across the shuffle;
  RocksDB keeps it on local disk rather than the JVM heap.
* Totals are a streaming aggregate in update mode. Each micro-batch's
  changed keys (with their full current totals, not deltas) are written to
  their own ``epoch=N`` folder, replaced whole if the batch is replayed, so
  the table of changes is idempotent; the current totals are the latest
  change of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendlens.functions import exact_sum
from spendlens.operators.conform import filter_states, typed_with_period, valid_row
from spendlens.operators.rollup import brand_flag, distinct_count
from spendlens.profile import PRESCRIBER_FEED, FeedSpec
from spendlens.sources.tables import read_or_empty

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROW_COUNT_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    Rows in the state are not counted unless the session asks for it, since that costs a lookup for every write.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB)
    if spark.conf.get(ROW_COUNT_KEY, None) is None:
        spark.conf.set(ROW_COUNT_KEY, "false")


def read_feed_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Raw feed rows of the Parquet files arriving under ``path``, a folder or a pattern, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(path)


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_bronze(raw: DataFrame, out_path: str, checkpoint: str, states: Sequence[str] | None = None,
                 spec: FeedSpec = PRESCRIBER_FEED, available_now: bool = True) -> StreamingQuery:
    """Append arriving rows (optionally only listed states) unchanged, partitioned by feed year."""
    kept = filter_states(raw, states, spec).select(spec.raw_period_column, *spec.raw_columns)
    writer = (
        kept.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(spec.raw_period_column)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def silver_stream(raw: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Cleaned, valid rows stamped with their feed year, exact copies dropped across the stream.

    Validity is tested last: before the copies are dropped, the test would run
    every parse and normalisation a second time.
    """
    typed = typed_with_period(raw, spec).select(*spec.silver_columns)
    return typed.dropDuplicates(list(spec.silver_columns)).where(valid_row(spec))


def start_silver(raw: DataFrame, out_path: str, checkpoint: str, spec: FeedSpec = PRESCRIBER_FEED,
                 available_now: bool = True) -> StreamingQuery:
    use_rocksdb_state(raw.sparkSession)
    writer = (
        silver_stream(raw, spec)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(spec.period_column)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def totals_stream(raw: DataFrame, spec: FeedSpec = PRESCRIBER_FEED) -> DataFrame:
    """Running totals per (npi, year) over the de-duplicated stream.

    The distinct-drug count keeps the set of generic names per prescriber
    and year in state: bounded by the drug list, not by row volume.
    """
    brand = brand_flag(spec)
    money = F.col(spec.money_column)
    claims = F.col(spec.count_column)
    return silver_stream(raw, spec).groupBy(spec.id_column, spec.period_column).agg(
        F.sum(claims).alias("total_claims"),
        exact_sum(money).alias("total_cost"),
        F.sum(F.when(brand, claims).otherwise(F.lit(0))).alias("brand_claims"),
        exact_sum(F.when(brand, money).otherwise(F.lit(0.0))).alias("brand_cost"),
        distinct_count(spec.item_column).alias("distinct_drugs"),
    )


def start_totals(raw: DataFrame, changes_path: str, checkpoint: str, spec: FeedSpec = PRESCRIBER_FEED,
                 available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's changed totals to ``changes_path/epoch=N``."""
    use_rocksdb_state(raw.sparkSession)

    def write_changes(changed: DataFrame, epoch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{changes_path}/epoch={int(epoch)}")

    writer = (
        totals_stream(raw, spec)
        .writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


TOTALS_SCHEMA = (
    "npi string, year int, total_claims bigint, total_cost double, brand_claims bigint, "
    "brand_cost double, distinct_drugs bigint, epoch bigint"
)


def current_totals(spark: SparkSession, changes_path: str) -> DataFrame:
    """The latest change of every (npi, year): the totals as of the last batch."""
    changes = read_or_empty(spark, changes_path, TOTALS_SCHEMA)
    cols = ["total_claims", "total_cost", "brand_claims", "brand_cost", "distinct_drugs"]
    latest = changes.groupBy("npi", "year").agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("_t"))
    return latest.select(
        "npi",
        F.col("year").cast("int"),
        F.col("_t.total_claims").cast("bigint").alias("total_claims"),
        F.col("_t.total_cost").alias("total_cost"),
        F.col("_t.brand_claims").cast("bigint").alias("brand_claims"),
        F.col("_t.brand_cost").alias("brand_cost"),
        F.col("_t.distinct_drugs").cast("bigint").alias("distinct_drugs"),
    )
