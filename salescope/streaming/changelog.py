"""A restart-safe result table for streaming aggregations.

Each micro-batch of an ``update``-mode aggregation carries the new totals of
the keys it touched. ``foreachBatch`` writes them to ``changes/batch_id=N``
with dynamic partition overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it; together with the query's
checkpoint this gives exactly-once results. The current table is the latest
row of every key across batches.

Every ``compact_every`` batches the sink writes the whole current table as
that batch's partition and then records the batch in ``<path>_snapshots``;
readers start from the latest snapshot, so reading the current table does
not grow with the number of batches. A replayed batch rebuilds the same
snapshot from the same earlier partitions, so compaction is idempotent too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salescope.sources.tables import read_if_stored

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off the JVM heap) unless a provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Idempotent write of one micro-batch's rows under ``batch_id=N``."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def changelog_sink(path: str, also: Callable[[DataFrame, int], None] | None = None,
                   keys: Sequence[str] | None = None, values: Sequence[str] | None = None,
                   compact_every: int = 50):
    """A ``foreachBatch`` function writing each batch to ``path``; with
    ``keys`` and ``values`` it also writes a snapshot every ``compact_every``
    batches."""
    def sink(df: DataFrame, batch_id: int) -> None:
        if keys is not None and compact_every and (batch_id + 1) % compact_every == 0:
            spark = df.sparkSession
            earlier = _log_since_snapshot(spark, path, below=batch_id)
            rows = df.select(*keys, *values).withColumn("batch_id", F.lit(batch_id).cast("long"))
            if earlier is not None:
                rows = earlier.select(*keys, *values, "batch_id").unionByName(rows)
            snapshot = _latest(rows, keys, values).checkpoint()
            write_batch(snapshot, batch_id, path)
            spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append") \
                .parquet(f"{path}_snapshots")
        else:
            write_batch(df, batch_id, path)
        if also is not None:
            also(df, batch_id)
    return sink


def _latest_snapshot(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    marks = read_if_stored(spark, f"{path}_snapshots")
    if marks is None:
        return None
    if below is not None:
        marks = marks.filter(F.col("batch_id") < below)
    return marks.agg(F.max("batch_id")).first()[0]


def _log_since_snapshot(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """The changelog from the latest snapshot on (before batch ``below``)."""
    log = read_if_stored(spark, path)
    if log is None:
        return None
    start = _latest_snapshot(spark, path, below)
    if start is not None:
        log = log.filter(F.col("batch_id") >= start)
    if below is not None:
        log = log.filter(F.col("batch_id") < below)
    return log


def _latest(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_to_completion(query_df: DataFrame, sink, checkpoint: str,
                      output_mode: str = "update") -> StreamingQuery:
    """Process everything available (in as many batches as the source's
    per-trigger limit needs) and stop; a later call resumes from the
    checkpoint with the files that arrived since."""
    q = (query_df.writeStream.outputMode(output_mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def current_table(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                  schema: str | StructType) -> DataFrame:
    """Latest value of every key over all written batches (NULL keys are keys)."""
    log = _log_since_snapshot(spark, path)
    if log is None:
        return spark.createDataFrame([], schema)
    return _latest(log, keys, values)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows appended through ``write_batch`` (empty with ``schema`` if none)."""
    log = read_if_stored(spark, path)
    return spark.createDataFrame([], schema) if log is None else log.drop("batch_id")
