"""salescope: monthly sales-deck analytics on Spark.

From a table of order lines it computes the datasets of a four-slide monthly
revenue deck (top product lines, trailing trends, scorecards, revenue mix,
regional drill-downs and peak months) plus the surrounding reporting and
data-hygiene jobs, all as Spark DataFrames built from built-in operators.

Layout:
    functions/  column expressions: revenue, periods, regions, labels, exact rounding
    operators/  reusable DataFrame operators: top-k, pivots, argmax, shaping
    sources/    readers and writers: Parquet tables, JDBC, SQL text, exports, rollup store
    plans/      the report and analysis jobs, each a function of (spark, data_dir)
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
