"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.storage import stored
from salescope.sources.tables import read_table

# The largest mean of one draw; larger means are sums of several draws.
DRAWN = 64


def _cumulative(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, until nothing is left."""
    step = F.struct(
        F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("below"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(4 * DRAWN)), step,
        lambda s, k: F.struct((s["p"] * mean / k).alias("p"),
                              F.concat(s["below"], F.array(F.element_at(s["below"], -1) + s["p"] * mean / k)).alias("below")),
        lambda s: s["below"])


def repetition_rates(docs: DataFrame, targets: dict[str, float] | None, flatten: float,
                     size: float) -> DataFrame:
    """(source, draws, below): how often each source's documents repeat, as the
    number of Poisson draws to add up and the distribution of each.

    Sources are measured in characters of text. ``targets`` gives relative weights;
    sources it does not name get none. Without it a source's weight is its own
    share to the power ``flatten``. ``size`` is the output's size against the input's.
    """
    amounts = stored(docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("amount")),
                     "amounts")
    if targets is None:
        weight = F.pow(F.col("amount").cast("double"), F.lit(flatten))
    else:
        named = [F.when(F.col("source") == k, F.lit(float(v))) for k, v in targets.items()]
        weight = F.coalesce(*named, F.lit(0.0))
    weighed = amounts.withColumn("weight", weight)
    total = weighed.agg(F.sum("amount").alias("all"), F.sum("weight").alias("weights")).first()
    rate = F.col("weight") * ((total["all"] or 0) * size / (total["weights"] or 1)) / F.col("amount")
    rates = weighed.select("source", rate.alias("rate")).withColumn(
        "draws", F.greatest(F.ceil(F.col("rate") / DRAWN), F.lit(1)).cast("int"))
    return stored(rates.select("source", "draws", _cumulative(F.col("rate") / F.col("draws")).alias("below")),
                  "rates")


def mix_sources(docs: DataFrame, targets: dict[str, float] | None = None, flatten: float = 0.7,
                size: float = 1.0, seed: int = 1) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights,
    in random order over all partitions.

    Each document's number of copies inverts the Poisson distribution with its
    source's repetition rate at a uniform number hashed from ``seed``, doc_id and
    text (high rates add up several such draws), so a rerun, or a task run twice, gives the same rows. A NULL source is
    a source of its own. NULL and empty texts count as one character. The result
    has the columns of ``docs``, whatever their names.
    """
    rates = repetition_rates(docs, targets, flatten, size)
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
                       docs["source"].alias("from"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))

    def drawn_copies(number: Column) -> Column:
        bits = F.when(number == 0, F.col("draw")).otherwise(F.xxhash64(number, "draw"))
        uniform = F.shiftrightunsigned(bits, 11) * F.lit(2.0 ** -53)
        return F.size(F.filter("below", lambda p: p <= uniform))

    copies = F.aggregate(F.sequence(F.lit(0), F.col("draws") - 1), F.lit(0), lambda n, k: n + drawn_copies(k))
    drawn = (rows.join(rates, rows["from"].eqNullSafe(rates["source"]))
             .select("row", "draw", F.posexplode(F.array_repeat(F.lit(0), copies)).alias("copy", "zero")))
    place = F.xxhash64("draw", "copy")
    return (drawn.withColumn("place", place).repartition("place").sortWithinPartitions("place")
            .select("row.*"))


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """The ``documents`` table with its sources' shares flattened."""
    return mix_sources(read_table(spark, data_dir, "documents"))
