"""Market-basket analyses over orders: frequent product-line sets,
association rules and co-ordered product-code pairs.

An order's basket is the set of distinct non-NULL values on its rows, so
repeated rows change nothing. Frequent sets are mined with Spark ML's
parallel FP-growth; the support threshold is turned into an exact integer
count first, so the floating-point ``minSupport`` can never round a set in
or out.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.sources import tables


def baskets(lines: DataFrame, item: str) -> DataFrame:
    """One row per order: ``items``, its distinct non-NULL ``item`` values.
    Orders without any value keep an empty basket, so they count in N."""
    return lines.groupBy("order_number").agg(F.collect_set(item).alias("items"))


def min_count(share: float | str | Fraction, n: int) -> int:
    """Smallest whole support that is at least ``share x n``, computed exactly."""
    return math.ceil(Fraction(str(share)) * n)


def frequent_sets(baskets_df: DataFrame, share: float | str = 0.01,
                  partitions: int | None = None) -> tuple[DataFrame, int]:
    """All frequent item sets (``items`` sorted by code point, ``size``,
    ``support``) and the number of baskets N."""
    n = baskets_df.count()
    spark = baskets_df.sparkSession
    schema = "items array<string>, size int, support bigint"
    if n == 0:
        return spark.createDataFrame([], schema), 0
    threshold = max(min_count(share, n), 1)
    # ceil(minSupport * n) == threshold for this minSupport, so FP-growth keeps
    # exactly the sets with support >= threshold.
    fp = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / n, minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    sets = fp.fit(baskets_df).freqItemsets
    out = sets.select(F.array_sort("items").alias("items"),
                      F.size("items").cast("int").alias("size"),
                      F.col("freq").cast("long").alias("support"))
    return out.filter(F.col("support") >= threshold), n


def association_rules(sets: DataFrame, n: int, confidence: float | str = 0.3) -> DataFrame:
    """Rules A -> y from frequent sets S (A = S without y) with exact support
    counts: confidence = support(S) / support(A), lift = confidence x N /
    support({y}). Every subset of a frequent set is frequent, so both
    lookups always match."""
    c = Fraction(str(confidence))
    multi = sets.filter(F.col("size") >= 2)
    rules = multi.select(F.col("items").alias("_set"), F.col("support"),
                         F.explode("items").alias("consequent")) \
        .withColumn("antecedent", F.array_remove("_set", F.col("consequent")))
    lhs = sets.select(F.col("items").alias("antecedent"), F.col("support").alias("_lhs"))
    rhs = sets.filter(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("_rhs"))
    joined = rules.join(lhs, "antecedent").join(rhs, "consequent")
    kept = joined.filter(F.col("support") * F.lit(c.denominator) >= F.col("_lhs") * F.lit(c.numerator))
    conf = F.col("support").cast("double") / F.col("_lhs").cast("double")
    return kept.select("antecedent", "consequent", "support",
                       conf.alias("confidence"),
                       (conf * F.lit(float(n)) / F.col("_rhs").cast("double")).alias("lift"))


def frequent_product_line_sets(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Sets of product lines held together by at least ``share`` of all orders."""
    lines = tables.order_lines(spark, data_dir)
    return frequent_sets(baskets(lines, "product_line"), share)[0]


def product_line_association_rules(spark: SparkSession, data_dir: str, share: float = 0.01,
                                   confidence: float = 0.3) -> DataFrame:
    """Rules 'orders holding these lines also hold that line' with confidence and lift."""
    lines = tables.order_lines(spark, data_dir)
    sets, n = frequent_sets(baskets(lines, "product_line"), share)
    return association_rules(sets, n, confidence)


def code_pairs(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of different product codes held together by at least
    ``min_orders`` orders. A pair can only reach the threshold when each of
    its codes does, so baskets are first cut to such codes; pairs are then
    formed within each order by a self-join on the order number. That join
    is a sort-merge join, so adaptive execution's skew handling splits an
    order with very many codes over several tasks (each piece meets a copy
    of the other side), keeping one huge basket from landing on one task."""
    items = lines.filter(F.col("product_code").isNotNull()) \
        .select("order_number", "product_code").distinct()
    per_code = items.groupBy("product_code").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = per_code.filter(F.col("baskets") >= min_orders).select("product_code")
    kept = items.join(frequent, "product_code", "left_semi")
    a = kept.select("order_number", F.col("product_code").alias("code_a"))
    b = kept.select("order_number", F.col("product_code").alias("code_b"))
    pairs = a.join(b, "order_number").filter(F.col("code_a") < F.col("code_b"))
    counted = pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("orders")) \
        .filter(F.col("orders") >= min_orders)
    sizes = per_code.select(F.col("product_code").alias("code_a"), F.col("baskets"))
    out = counted.join(sizes, "code_a")
    return out.select("code_a", "code_b", "orders",
                      (F.col("orders") / F.col("baskets")).cast("double").alias("share_of_a"))


def product_code_pairs(spark: SparkSession, data_dir: str, min_orders: int = 5) -> DataFrame:
    """Pairs of product codes bought in the same order, with their order counts."""
    return code_pairs(tables.order_lines(spark, data_dir), min_orders)
