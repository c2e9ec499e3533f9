"""Token links against a comparison of all tokens in plain Python, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from salescope.llm import alignment

TEXTS = ["Hello there, world", "don't  stop\n\n now ", "<|endoftext|> <s> <0x41>", "naïve Überraschung 東京 🙂", "a▁b", "ﬁne",
         " ", "x" * 300, "12345 67", "tab\tand\x00zero", "é", "", None]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 9))) for _ in range(300)]
    return TEXTS + [" ".join(draw.choices(words, k=draw.choice([3, 40, 400]))) for _ in range(60)] + TEXTS[:3]


def spans(tokens):
    at = 0
    for i, token in tokens:
        yield i, at, at + len(token)
        at += len(token)


def expected(texts, files):
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    known = alignment.tokenizers(*files)
    one, two = known.bytes_one.to_pylist(), known.bytes_two.to_pylist()
    links, figures, holders = [], [], defaultdict(set)
    for n, text in enumerate(texts):
        whole = (" " + (text or "")).encode()
        a = [(i, one[i]) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, two[i]) for i in known.two.encode(text or "")]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        a, b = list(spans(a)), list(spans(b))
        links.append(Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e))
        for pair in links[-1]:
            holders[pair].add(n)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b))
                  for low, high in zip([0, *ends], ends)]
        figures.append((len(a), len(b), len(groups), links[-1].total(),
                        hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    most = defaultdict(int)
    for (i, _), held in holders.items():
        most[i] = max(most[i], len(held))
    return {n: (*f[:4], sum(c for (i, j), c in l.items() if len(holders[i, j]) == most[i]),
                sum(c * len(holders[p]) for p, c in l.items()), f[4]) for n, (f, l) in enumerate(zip(figures, links))}


def test_links_of_all_tokens(spark, texts, files):
    table = spark.createDataFrame([(n, t, "x", 0) for n, t in enumerate(texts)], "doc_id long, text string, pair string, n int")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.token_links(table.repartition(3), *files).collect()}
    assert got == expected(texts, files)


def test_no_documents(spark, files):
    assert alignment.token_links(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
