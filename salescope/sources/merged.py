"""Stored tables that changes are merged into.

A table is split into parts, such as months or hash buckets of a key. A batch of
changes writes new folders for the parts it touches and then a short list that names
them; each part's rows are in the folder listed last. Nothing that is being read is
overwritten, untouched parts keep their files, and a stop before the list is written
leaves the table as it was. The list also carries a mark, such as the latest load time
merged, so table and mark always change together.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.sources.tables import LINE_KEY, read_if_stored


class MergedTable:
    """A table below ``path`` with the columns of ``schema``; ``part`` gives the number
    of the part that a row belongs to, and must stay the same for one table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: Column):
        self.spark, self.path, self.schema, self.part = spark, path, schema, part.cast("int")

    def _listed(self, before: int | None = None) -> dict[int, int]:
        """The latest batch (below ``before``) of each part: one entry a part."""
        listed = read_if_stored(self.spark, f"{self.path}/batches")
        if listed is None:
            return {}
        if before is not None:
            listed = listed.where(F.col("batch") < before)
        latest = listed.where("part is not null").groupBy("part").agg(F.max("batch").alias("batch"))
        return {r["part"]: r["batch"] for r in latest.collect()}

    def last(self) -> tuple[int, dt.datetime | None]:
        """The number of the last batch, -1 if there is none, and its mark."""
        listed = read_if_stored(self.spark, f"{self.path}/batches")
        if listed is None:
            return -1, None
        batch, mark = listed.agg(F.max("batch"), F.max_by("mark", "batch")).first()
        return (-1, None) if batch is None else (batch, mark)

    def exists(self) -> bool:
        return bool(self._listed())

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write ``rows`` as new folders of their parts; the table does not change yet.
        Rows that already have a column ``part`` are written from where they are."""
        placed = rows if "part" in rows.columns else rows.withColumn("part", self.part).hint("rebalance", "part")
        placed.select(*self.schema.names, "part") \
            .write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/rows/batch={batch}")

    def commit(self, batch: int, mark: dt.datetime | None = None) -> None:
        """List the folders that ``batch`` wrote; from now on they are the table."""
        written = read_if_stored(self.spark, f"{self.path}/rows/batch={batch}")
        listed = self.spark.createDataFrame([(None,)], "part int")
        if written is not None:
            listed = listed.union(written.select("part").distinct())
        listed.withColumn("mark", F.lit(mark).cast("timestamp")).coalesce(1).write.mode("overwrite") \
            .parquet(f"{self.path}/batches/batch={batch}")

    def read(self, before: int | None = None, touched: set[int] | None = None) -> DataFrame:
        """The table, as it was before a batch and in some parts only if asked."""
        paths = [f"{self.path}/rows/batch={batch}/part={part}" for part, batch in self._listed(before).items()
                 if touched is None or part in touched]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, changes: DataFrame, batch: int, apply: Callable[[DataFrame, DataFrame], DataFrame],
              mark: dt.datetime | None = None) -> None:
        """Rewrite the parts of ``changes`` as ``apply(rows, changes)``. A batch that is
        run again starts from the same rows and replaces its own output."""
        changes = changes.checkpoint()
        touched = {r[0] for r in changes.select(self.part).distinct().collect()}
        self.write(apply(self.read(batch, touched), changes), batch)
        self.commit(batch, mark)


# What lines are dealt to tasks by: the part, and slices that keep a large part in several tasks.
DEALT_BY = ["part", "slice"]
SLICES = 32


class MergedLines(MergedTable):
    """A table of order lines, parted into ``buckets`` by a hash of the line key."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, buckets: int = 64):
        super().__init__(spark, path, schema, F.pmod(F.xxhash64(*LINE_KEY), F.lit(buckets)))

    def dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the columns ``DEALT_BY`` and partitioned by them, so that one
        shuffle serves all work on single lines and the writing of parts."""
        slice_ = F.pmod(F.xxhash64(F.lit("slice"), *LINE_KEY), F.lit(SLICES)).cast("int")
        return rows.withColumns({"part": self.part, "slice": slice_}).repartition(*DEALT_BY)


# Lines that a bucket of a keyed table holds, more or less, unless that takes more than MOST_BUCKETS.
BUCKET_LINES = 250_000
# Up to this many partitions (spark.shuffle.sort.bypassMergeThreshold), a task that shuffles
# writes its rows straight to files; with more it first holds all of them in memory.
MOST_BUCKETS = 200


class KeyedLines:
    """Order lines below ``path``, one a key, in Spark buckets of the line key: joins on
    the key shuffle the other side only. The table is written once; its number of buckets
    is noted last, so a table whose writing was stopped does not exist."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _buckets(self) -> int | None:
        noted = read_if_stored(self.spark, f"{self.path}/buckets")
        return None if noted is None else noted.first()["buckets"]

    def exists(self) -> bool:
        return self._buckets() is not None

    def _table(self, buckets: int) -> str:
        """The name of the rows in the session's catalogue; they stay in their folder."""
        name, keys = f"keyed_lines_{hashlib.sha256(self.path.encode()).hexdigest()[:32]}", ", ".join(LINE_KEY)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        location = f"{self.path}/rows".replace("\\", r"\\").replace("'", r"\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({keys}) "
                       f"SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{location}'")
        return name

    def build(self, lines: DataFrame) -> None:
        """Store the most recently loaded row of each line, with one shuffle. Rows that
        tie on the load time are told apart by a hash, so the choice is stable."""
        buckets = max(1, min(math.ceil(lines.count() / BUCKET_LINES), MOST_BUCKETS))
        newest = F.max_by(F.struct(*lines.columns), F.struct("loaded_at", F.xxhash64(*lines.columns)))
        rows = lines.repartition(buckets, *LINE_KEY).groupBy(*LINE_KEY).agg(newest.alias("row")).select("row.*")
        rows.select(*self.schema.names).write.mode("overwrite").insertInto(self._table(buckets))
        self.spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(f"{self.path}/buckets")

    def read(self) -> DataFrame:
        return self.spark.table(self._table(self._buckets()))

    def aligned(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt like the stored lines, so that a join on the key leaves those in place."""
        return rows.repartition(self._buckets(), *LINE_KEY).hint("shuffle_hash")
