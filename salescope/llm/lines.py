"""Removing repeated and nearly repeated lines across documents.

Two lines are near if one word more, less or different turns one into the other.
Each line's deletion neighbourhood, the line without one of its words, is hashed;
near lines share a key. Only lines that share half their words with another
line can be near any, so only these emit their neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.storage import stored
from salescope.sources.tables import read_table

# Shorter lines count as repeated only if they are equal.
NEAR_WORDS = 5


def _words(line: Column) -> Column:
    return F.split(line, " ")


def _halves(words: Column) -> Column:
    """Keys of a line's halves, cut for its own length and for one word less."""
    n = F.size(words)

    def cut(length: Column) -> list[Column]:
        half = F.floor(length / 2).cast("int")
        return [F.xxhash64(F.lit(0), length, F.slice(words, F.lit(1), half)),
                F.xxhash64(F.lit(1), length, F.slice(words, n - (length - half) + 1, length - half))]

    return F.array(*cut(n), *cut(n - 1))


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether the equal words at both ends leave one word at most."""
    def common(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: ~p.eqNullSafe(q)), True)
        return F.when(differs > 0, differs - 1).otherwise(F.least(F.size(x), F.size(y)).cast("long"))

    longer = F.greatest(F.size(a), F.size(b))
    return ((F.abs(F.size(a) - F.size(b)) <= 1)
            & (common(a, b) + common(F.reverse(a), F.reverse(b)) >= longer - 1))


def near_repeats(lines: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """(place) of those ``lines`` (place, words) that are one word apart from a line
    at a smaller place. Each place holds one line, given as its words.

    Joins tie each line to the earliest that shares a key, never to all of them:
    lines that differ in the same word are all one word apart from each other.
    """
    variants = stored(
        lines.where(F.size("words") >= near_words)
        .select("place", F.posexplode(F.transform(
            F.sequence(F.lit(1), F.size("words")),
            lambda i: F.xxhash64(F.slice("words", F.lit(1), i - 1), F.slice("words", i + 1, F.size("words"))))
        ).alias("missing", "rest")), "variants")
    # Another word in the same place.
    earliest = (variants.groupBy("missing", "rest").agg(F.min("place").alias("other"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    replaced = variants.join(earliest, ["missing", "rest"]).where("other < place").select("place", "other")
    # One word more: a shortened line is another line as it stands.
    whole = lines.where(F.size("words") >= near_words).select(
        F.col("place").alias("short"), F.xxhash64("words").alias("rest"))
    added = (variants.join(whole, "rest").where("short <> place")
             .select(F.greatest("short", "place").alias("place"), F.least("short", "place").alias("other"))
             .groupBy("place").agg(F.min("other").alias("other")))
    return (replaced.union(added).distinct().join(lines.withColumnRenamed("words", "own"), "place")
            .join(lines.withColumnRenamed("place", "other"), "other")
            .where(_one_word_apart(F.col("own"), F.col("words"))).select("place").distinct())


def drop_repeated_lines(docs: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """``docs`` without lines that occur earlier, in the order of doc_id and line.

    A line goes if an equal line, but for white space at its ends, or a line one
    word apart (both of ``near_words`` words at least) stands earlier, removed or
    not. Blank lines and all rows stay; a text may become empty, and NULL stays
    NULL. Rows equal in doc_id and text keep the same lines. The result has the
    columns of ``docs``, whatever their names; an ``n_chars`` column is counted anew.
    """
    key = [docs["doc_id"].alias("doc"), F.xxhash64(docs["text"]).alias("same")]
    rows = docs.select(*key, F.split(docs["text"], "\n").alias("lines"))
    blanks = " \t\r"
    lines = (rows.select("doc", "same", F.posexplode("lines").alias("at", "line"))
             .withColumn("line", F.trim("line", F.lit(blanks))).where("line <> ''")
             .withColumn("words", _words(F.col("line"))))
    halves = F.when(F.size("words") >= near_words, _halves(F.col("words")))
    place = F.struct("doc", "same", "at")
    first = stored(lines.select(F.xxhash64("line").alias("line1"), F.xxhash64(F.lit(1), "line").alias("line2"),
                                place.alias("place"), halves.alias("halves"))
                   .groupBy("line1", "line2").agg(F.min("place").alias("place"), F.any_value("halves").alias("halves")),
                   "lines")
    keys = first.select("place", "line1", F.explode("halves").alias("half"))
    shared = (keys.groupBy("half").agg(F.min("line1").alias("least"), F.max("line1").alias("most"))
              .where("least <> most").select("half"))
    maybe = (keys.join(shared, "half").select("place.*").distinct()
             .groupBy("doc", "same").agg(F.collect_list("at").alias("at")))
    found = rows.join(maybe, rows["doc"].eqNullSafe(maybe["doc"]) & (rows["same"] == maybe["same"]))
    near = near_repeats(stored(
        found.select(rows["doc"], rows["same"], F.explode("at").alias("at"), "lines")
        .withColumn("line", F.trim(F.get("lines", F.col("at")), F.lit(blanks)))
        .select(place.alias("place"), _words(F.col("line")).alias("words"))
        .dropDuplicates(["place"]), "near"), near_words)
    kept = (first.select("place").join(near, "place", "left_anti").select("place.*")
            .groupBy("doc", "same").agg(F.collect_list("at").alias("kept")))
    blank = F.filter(F.sequence(F.lit(0), F.size("lines") - 1),
                     lambda i: F.trim(F.get("lines", i), F.lit(blanks)) == "")
    order = F.array_sort(F.concat(F.coalesce("kept", F.array().cast("array<int>")), blank))
    text = F.when(F.col("lines").isNotNull(), F.array_join(F.transform(order, lambda i: F.get("lines", i)), "\n"))
    # Texts are split after the join, so that they are shuffled once.
    whole = docs.select(*key, F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))
    cleaned = (whole.join(kept, whole["doc"].eqNullSafe(kept["doc"]) & (whole["same"] == kept["same"]), "left")
               .select("row", "kept", F.split("row.text", "\n").alias("lines")).select("row", text.alias("text")))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    columns = [(new[c].cast(docs.schema[c].dataType) if c in new else F.col(f"row.`{c}`")).alias(c)
               for c in docs.columns]
    return cleaned.select(*columns)


def documents_without_repeated_lines(spark, data_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated and nearly repeated lines."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
