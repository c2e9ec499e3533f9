"""Operators on texts against plain Python versions, on small made-up tables with
odd rows: NULL, empty and long texts, repeated rows, extra columns, no rows."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from salescope.llm import lines, mixing, packing, passages
from salescope.llm.labelled import held_out, labelled_texts, perhaps_among
from salescope.llm.language import score_language
from salescope.llm.minhash import near_duplicates
from salescope.llm.quality import score_quality
from salescope.llm.toxicity import drop_toxic, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, row string, n_chars long"


def texts() -> list[str | None]:
    """Made-up texts: base texts, copies, copies with changed words, shared passages."""
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 6))) for _ in range(400)]
    out: list[str | None] = [None, "", " \n ", "One", "one", "Two words", "a b\n\na b\nc"]
    passage = " ".join(rnd.choices(vocabulary, k=45))
    for i in range(12):
        words = rnd.choices(vocabulary, k=rnd.choice([30, 90, 200]))
        base = " ".join(words)
        out += [base, base, base.upper(), base + "\n" + passage + "\n" + base]
        for _ in range(6):
            changed = list(words)
            for _ in range(rnd.randint(1, 3)):
                changed[rnd.randrange(len(changed))] = rnd.choice(vocabulary)
            out.append(" ".join(changed))
    out.append(" ".join(rnd.choices(vocabulary, k=9000)))
    return out


@pytest.fixture(scope="module")
def rows():
    return [(i, t, f"s{i % 3}" if i % 7 else None, "kept", len(t or "")) for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, length):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < length:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


@pytest.mark.parametrize("length,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, rows, length, percent):
    sets = {r[0]: shingles(r[1], length) for r in rows}
    component = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            changed |= component[a] != component[b]
            component[a] = component[b] = least
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, length, percent).collect()}
    assert got == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_repeated_passages_match_all_windows(docs, rows):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    first: dict[tuple, tuple] = {}
    for i in sorted(words):
        for s in range(len(words[i]) - 19):
            first.setdefault(tuple(words[i][s:s + 20]), (i, s))
    for r in passages.drop_repeated_passages(docs).collect():
        own = words[r.doc_id]
        gone = [False] * len(own)
        for s in range(len(own) - 19):
            if first[tuple(own[s:s + 20])] < (r.doc_id, s):
                gone[s:s + 20] = [True] * 20
        assert (r.n_words, r.n_removed) == (len(own), sum(gone))
        assert r.kept_text == " ".join(w for w, g in zip(own, gone) if not g)


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    # Made-up words; the long text repeats the first one at a place the short one does not have.
    shared, other, short = ([f"{k}{i}" for i in range(40)] for k in "abc")
    sample = [(1, " ".join(shared)), (5, " ".join(other + shared)), (5, " ".join(short)), (5, "few words"),
              (6, " ".join(short))]
    got = passages.drop_repeated_passages(spark.createDataFrame(sample, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == sorted([
        (1, 40, 0, " ".join(shared)), (5, 80, 40, " ".join(other)), (5, 40, 0, " ".join(short)),
        (5, 2, 0, "few words"), (6, 40, 40, "")])


def one_word_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    return any(short[:i] + short[i + (len(a) == len(b)):] == long[:i] + long[i + 1:] for i in range(len(long)))


def test_repeated_lines_match_all_pairs(spark):
    # Lines made up for this test; the last document holds one line of many words.
    base = "the quick brown fox jumps over dogs"
    sample = [(1, base + "\n\nshort one"), (2, base.replace("quick", "slow") + "\nshort two"), (3, " " + base + "\r\nnew"),
              (4, base + " today"), (5, "quick brown fox jumps over dogs"), (6, None), (7, ""), (8, "new\nnew\nown"),
              (9, "the slow brown fox jumps under dogs"), (10, " ".join(f"w{i}" for i in range(3000)))]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(
        spark.createDataFrame([(i, t, 0, "x") for i, t in sample], "doc_id long, text string, n_chars int, at string")).collect()}
    seen: list[list[str]] = []
    for i, text in sample:
        kept = []
        for line in (text or "").split("\n"):
            words = line.strip(" \t\r").split(" ")
            repeated = words in seen or any(
                one_word_apart(words, s) for s in seen if len(s) >= 5 and len(words) >= 5)
            if words == [""] or not repeated:
                kept.append(line)
            if words != [""]:
                seen.append(words)
        assert got[i].text == (None if text is None else "\n".join(kept)), i
        assert got[i].at == "x" and got[i].n_chars == (None if text is None else len(got[i].text))


def test_packing_is_a_round_trip(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = packing.vocabulary()
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary)
    pieces = sorted(packing.pack(docs, vocabulary, 256).collect())
    for i, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected = [(i, at // 256, at, min(256, len(ids) - at), zlib.crc32(ids[at:at + 256].tobytes()))
                    for at in range(0, len(ids), 256)]
        assert [tuple(p)[:5] for p in pieces if p.doc_id == i] == expected
    at: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == at.get(p.sequence_id, 0)
        at[p.sequence_id] = p.offset + p.length
    assert max(at.values()) <= 256
    assert len(at) <= 1.1 * sum(at.values()) / 256 + 1


def test_plan_places_every_piece_once():
    rnd = random.Random(1)
    for counts in ({}, {7: 3}, {100: 1}, {51: 10}, {n: rnd.randint(0, 900) for n in range(1, 101)},
                   {n: 10 ** 9 for n in range(1, 101)}):
        plan = sorted(packing.plan(dict(counts), 100))
        ends = {n: [p.rank for p in plan if p.length == n] for n in counts if counts[n]}
        assert all(ranks[0] == 0 and ranks == sorted(set(ranks)) for ranks in ends.values())


def test_mixing_reaches_targets_and_keeps_columns(spark):
    # Made-up documents of equal length: source a holds nine tenths of them.
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"),
                                      F.when(F.col("id") % 10 > 0, "a").otherwise("b").alias("source"),
                                      F.lit(1).alias("rate"), F.lit(2).alias("draw"))
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 1}).cache()
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns and mixed.where("rate <> 1 or draw <> 2").count() == 0
    assert abs(counts["a"] - 20_000) < 800 and abs(counts["b"] - 20_000) < 800
    again = mixing.mix_sources(docs.repartition(3), {"a": 1, "b": 1})
    assert mixed.groupBy("doc_id").count().exceptAll(again.groupBy("doc_id").count()).count() == 0
    copies = {r["copies"]: r["n"] for r in mixed.where("source = 'b'").groupBy("doc_id").agg(
        F.count("*").alias("copies")).groupBy("copies").agg(F.count("*").alias("n")).collect()}
    # A mean of five: the share of documents with five copies is 0.175.
    assert abs(copies[5] / 4000 - 0.175) < 0.03


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: every fourth is insulting, every fifth is shouted junk."""
    rnd = random.Random(2)
    vocabulary = ["".join(rnd.choices("aeilmnorst", k=rnd.randint(2, 8))) for _ in range(300)]
    docs, labels = [], []
    for i in range(900):
        words = rnd.choices(vocabulary, k=rnd.randint(20, 80))
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rnd.randrange(len(words)), rnd.choice(["Nitwit!", "blockhead"]))
        if i % 5 == 0:
            words = [w.upper() + "!!" for w in words]
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 5 > 0), int(i % 4 == 0)) if i % 3 else (i, None, None))
    docs += [(1000, None, "x"), (1001, "", "x")]
    return (spark.createDataFrame(docs, "doc_id long, text string, label string").repartition(4),
            spark.createDataFrame(labels + [(5000, 1, 1)], "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("score,good", [(score_quality, lambda i: i % 5 > 0), (score_toxicity, lambda i: i % 4 == 0)])
def test_classifiers_tell_unseen_documents_apart(labelled, score, good):
    docs, labels = labelled
    unseen = held_out(4, 2)
    got = score(docs, labels, unseen).select("*", unseen.alias("unseen")).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    tested = [r for r in got if r.unseen and r.doc_id < 1000]
    assert sum(r.predicted == good(r.doc_id) for r in tested) >= 0.95 * len(tested)
    unlabelled = score(docs, labels.limit(0), unseen).select("score").distinct().collect()
    assert [r.score for r in unlabelled] == [0.5]


def test_toxicity_learns_from_every_labelled_document(spark):
    """Made-up texts, as many as no bounded sample would hold."""
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('word ', id) AS text")
    texts = labelled_texts(docs, docs.selectExpr("doc_id", "1 AS toxic"), "toxic", held_out(5, 0))
    assert texts.count() == docs.where(~held_out(5, 0)).count() > 20_000


def test_texts_without_a_label_are_left_out_before_the_shuffle(spark):
    docs = spark.range(-5000, 5000).selectExpr("id AS doc_id", "'made-up text' AS text")
    ids = docs.where("doc_id % 10 = 0").select("doc_id")
    kept = perhaps_among(docs, ids)
    assert kept.columns == docs.columns and 1000 <= kept.count() < 1100
    assert kept.join(ids, "doc_id").count() == 1000


def test_toxic_documents_go_with_all_their_columns(labelled):
    docs, labels = labelled
    kept = drop_toxic(docs, labels, held_out(5, 0))
    toxic = score_toxicity(docs, labels, held_out(5, 0)).where("predicted = 1")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.join(toxic, "doc_id", "left_anti").collect()}


def test_repeated_rows_and_shared_ids_leave_one_row_a_group(spark):
    # Made-up texts: a repeated row, and two texts under one doc_id of which one is a copy.
    one, two, three = (" ".join(f"{k}{i}" for i in range(30)) for k in "abc")
    docs = spark.createDataFrame([(1, one), (1, one), (2, two), (3, two), (3, three), (4, three + " more")],
                                 "doc_id long, text string").withColumn("content", F.upper("text"))
    left = drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left)) == [(1, one, one.upper()), (2, two, two.upper()), (3, three, three.upper())]
    found = near_duplicates(docs).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert sorted((r.doc_id, r.kept) for r in found if not r.chosen) == [(1, True), (3, False), (4, False)]


def test_copies_of_a_small_source_spread_like_a_poisson_variable(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'same length' AS text", "'small' AS source")
    copies = [r["count"] for r in mixing.mix_sources(docs, size=200).groupBy("doc_id").count().collect()]
    assert len(copies) == 400 and abs(np.mean(copies) - 200) < 4
    assert 140 < np.var(copies) < 270


def test_language_scores_prefer_the_corpus_own_words(spark):
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choices(["ta", "ne", "ri", "so", "mu"], k=rnd.randint(1, 4))) for _ in range(80)]
    sample = [(i, " ".join(rnd.choices(vocabulary, k=30))) for i in range(299)]
    sample.append((299, sample[0][1]))
    odd = [(900, "xqz jjv wkk zzx qqp vvw kjx"), (901, None), (902, "")]
    got = {r.doc_id: r for r in score_language(
        spark.createDataFrame(sample + odd, "doc_id long, text string")).collect()}
    assert got[0].mean_log_likelihood > got[900].mean_log_likelihood + 1
    assert got[901].n_bytes == got[902].n_bytes == 0 and got[901].mean_log_likelihood is None
    assert got[0].log_likelihood == pytest.approx(got[299].log_likelihood)


def test_language_scores_depend_on_the_order_of_words(spark):
    # Made-up texts in which each word follows from the one before it.
    rnd = random.Random(6)
    cycle = ["".join(rnd.choices(["ta", "ne", "ri", "so", "mu"], k=3)) for _ in range(40)]
    ordered = [(i, " ".join(cycle[(i + k) % 40] for k in range(60))) for i in range(400)]
    mixed = [(1000 + i, " ".join(rnd.sample(ordered[i][1].split(), 60))) for i in range(4)]
    got = {r.doc_id: r.mean_log_likelihood for r in score_language(
        spark.createDataFrame(ordered + mixed, "doc_id long, text string")).collect()}
    assert min(got[i] for i in range(400)) > max(got[1000 + i] for i in range(4)) + 0.3


def test_empty_tables_give_empty_results(nothing):
    labels = nothing.selectExpr("doc_id", "1 AS quality", "1 AS toxic")
    for result in (near_duplicates(nothing), passages.drop_repeated_passages(nothing), lines.drop_repeated_lines(nothing),
                   mixing.mix_sources(nothing), packing.pack(nothing, packing.vocabulary()), score_language(nothing),
                   score_quality(nothing, labels, held_out(4, 2)), score_toxicity(nothing, labels, held_out(5, 0))):
        assert result.count() == 0


def test_repeated_rows_stay_rows(docs):
    twice = docs.where("doc_id < 40").union(docs.where("doc_id < 40"))
    n = twice.count()
    assert near_duplicates(twice).count() == n
    assert passages.drop_repeated_passages(twice).count() == n
    assert lines.drop_repeated_lines(twice).count() == n
    assert packing.pack(twice, packing.vocabulary()).agg(
        F.count_distinct("sequence_id", "offset")).first()[0] == n
