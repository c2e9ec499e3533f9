"""Running one report SQL statement, given as text or as a file, over the
order lines registered as the view ``sales``.

The statement is Spark SQL; Catalyst plans it like any DataFrame query, so
filters and column choices reach the Parquet scan. Named parameters are
bound with ``spark.sql(text, args)``, never by string formatting.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from salescope.sources import tables


def read_sql_file(spark: SparkSession, path: str) -> str:
    """The text of a SQL file on any file system Spark can read."""
    return spark.read.text(path, wholetext=True).first()[0]


def single_statement(text: str) -> str:
    """The statement without a trailing semicolon; more than one is refused."""
    body = text.strip().rstrip(";").strip()
    if ";" in _strip_literals(body):
        raise ValueError("expected one SQL statement")
    return body


def _strip_literals(text: str) -> str:
    """The text without quoted literals and comments, to look for separators."""
    out, quote, i = [], None, 0
    while i < len(text):
        ch = text[i]
        if quote:
            if ch == quote:
                quote = None
        elif text.startswith("--", i):
            end = text.find("\n", i)
            i = len(text) if end < 0 else end
            continue
        elif text.startswith("/*", i):
            end = text.find("*/", i + 2)
            i = len(text) if end < 0 else end + 2
            continue
        elif ch in ("'", '"', "`"):
            quote = ch
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def run_report_sql(spark: SparkSession, sales: DataFrame, query: str, is_path: bool = False,
                   args: dict | None = None) -> DataFrame:
    """Register ``sales`` and run ``query`` (text, or a file path with ``is_path``)."""
    text = read_sql_file(spark, query) if is_path else query
    sales.createOrReplaceTempView("sales")
    return spark.sql(single_statement(text), args or None)


def packaged_report_sql(name: str) -> str:
    """A report statement shipped with the library (``sql/<name>.sql``)."""
    return resources.files("salescope.sources").joinpath(f"sql/{name}.sql").read_text()


def sql_text_report(spark: SparkSession, data_dir: str, query: str | None = None,
                    is_path: bool = False) -> DataFrame:
    """Run a report statement over the order lines; by default the packaged
    statement that ranks the top history product lines."""
    text = query if query is not None else packaged_report_sql("top_history_lines")
    return run_report_sql(spark, tables.order_lines(spark, data_dir), text, is_path and query is not None,
                          args={"k": 3, "lag": 2})
