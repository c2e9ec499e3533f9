"""Basket mining against brute force, and sketches within their error bounds."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from salescope.plans import analytics, baskets, outlook
from salescope.sources import tables


def brute_force_sets(basket_list, threshold):
    counts = Counter()
    for b in basket_list:
        items = sorted(b)
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(items, size):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= threshold}


def test_frequent_sets_and_rules(spark, data_root):
    lines = tables.order_lines(spark, os.path.join(data_root, "sf0.001"))
    per_order = defaultdict(set)
    orders = set()
    for r in lines.select("order_number", "product_line").collect():
        orders.add(r[0])
        if r[1] is not None:
            per_order[r[0]].add(r[1])
    n = len(orders)
    share = 0.05
    expected = brute_force_sets(per_order.values(), math.ceil(share * n))
    sets, got_n = baskets.frequent_sets(baskets.baskets(lines, "product_line"), share)
    got = {tuple(r["items"]): r["support"] for r in sets.collect()}
    assert got_n == n and got == expected
    rules = baskets.association_rules(sets, n, 0.3).collect()
    for r in rules:
        whole = tuple(sorted([*r["antecedent"], r["consequent"]]))
        conf = expected[whole] / expected[tuple(r["antecedent"])]
        assert r["support"] == expected[whole] and conf >= 0.3
        assert math.isclose(r["confidence"], conf)
        assert math.isclose(r["lift"], conf * n / expected[(r["consequent"],)])


def test_code_pairs(spark, data_root):
    lines = tables.order_lines(spark, os.path.join(data_root, "sf0.001"))
    per_order = defaultdict(set)
    for r in lines.select("order_number", "product_code").collect():
        if r[1] is not None:
            per_order[r[0]].add(r[1])
    pair_counts, code_counts = Counter(), Counter()
    for codes in per_order.values():
        code_counts.update(codes)
        pair_counts.update(itertools.combinations(sorted(codes), 2))
    expected = {k: v for k, v in pair_counts.items() if v >= 3}
    got = {(r[0], r[1]): (r[2], r[3]) for r in baskets.code_pairs(lines, 3).collect()}
    assert set(got) == set(expected)
    for k, (orders, share) in got.items():
        assert orders == expected[k] and math.isclose(share, orders / code_counts[k[0]])


def test_approx_distinct_within_bound(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    approx = {(r[0], r[1]): r[3] for r in analytics.approx_distinct_customers_by_month(spark, d).collect()}
    exact = {(r[0], r[1]): r[2] for r in analytics.distinct_customers_by_month(spark, d).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert (approx[k] == 0) == (v == 0)
        assert abs(approx[k] - v) <= 0.1 * v


def test_quantiles_within_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    lines = tables.order_lines(spark, d)
    values = defaultdict(list)
    for r in lines.select("product_line", (F.col("quantity_ordered") * F.col("price_each")).alias("v")).collect():
        if r[1] is not None:
            values[r[0]].append(r[1])
    for r in outlook.approx_line_revenue_quantiles(spark, d).collect():
        vs = sorted(values[r["product_line"]])
        assert r["n"] == len(vs)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert r[name] in vs
            share = sum(1 for v in vs if v <= r[name]) / len(vs)
            lo = sum(1 for v in vs if v < r[name]) / len(vs)
            assert lo - 0.01 <= q <= share + 0.01


def test_heavy_codes(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    counts = Counter(r[0] for r in tables.order_lines(spark, d).select("product_code").collect())
    total = sum(counts.values())
    got = {r[0]: r[1] for r in outlook.approx_heavy_product_codes(spark, d).collect()}
    for code, c in counts.items():
        share = 100 * c / total
        if share >= 1.0:
            assert code in got and abs(got[code] - share) <= 0.1
        if share < 0.9:
            assert code not in got


def test_forecast_matches_least_squares(spark, data_root):
    import numpy as np
    d = os.path.join(data_root, "sf0.01")
    got = outlook.revenue_forecast_by_line(spark, d).collect()
    one = [r for r in got if r["product_line"] == "Vintage Roadsters"]
    assert len(one) == 3
    lines = tables.order_lines(spark, d)
    monthly = (lines.filter((F.col("order_date") < "2024-05-01")
                            & (F.col("product_line") == "Vintage Roadsters"))
               .groupBy(F.trunc("order_date", "month").alias("m"))
               .agg(F.sum(F.col("quantity_ordered") * F.col("price_each")).alias("v")).collect())
    ys = [float(v) for _, v in sorted((r["m"], r["v"]) for r in monthly)]
    n = len(ys)
    assert n == 40  # a sale in every month since January 2021
    slope, intercept = np.polyfit(np.arange(n), ys, 1)
    for r, step in zip(sorted(one, key=lambda r: r["month_start"]), (1, 2, 3)):
        assert abs(float(r["forecast_revenue"]) - (intercept + slope * (n + step))) < 0.02
