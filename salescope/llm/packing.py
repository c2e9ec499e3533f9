"""Packing documents into training sequences by linear grouping.

Documents become token pieces no longer than a sequence. Only the number of
pieces of each length, a table bounded by the sequence length, goes to the
driver. There, long pieces are rounded up within groups of equal cardinality,
the few sizes left are combined into cost-optimal patterns, the true lengths
take the places of the rounded ones, and short pieces fill the gaps, each in the
tightest that holds it. The plan speaks of ranks within a length, so it does not
grow with the table; executors look up their pieces in it.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.bytelevel import BYTE
from salescope.llm.storage import stored
from salescope.llm.words import slices, text_bytes
from salescope.sources.tables import read_table

SEQUENCE = 2048
# Pieces over this share of a sequence are long; groups of them by cardinality.
LONG_SHARE = 1 / 8
GROUPS = 64
# Distinct words that fill one of the two generations of ids a worker remembers.
REMEMBERED = 300_000
SEPARATOR = 0
# How the vocabulary's special tokens begin, which are matched as they stand.
SPECIAL = b"<|"
# Stands for the end of a word where words are encoded as bytes.
END = b"\x01"

_known: dict[str, tuple] = {}


def _word_ids(path: str):
    """The tokenizer at ``path``, its vocabulary for single words, which ids end a word,
    and the ids of words it has met in this worker."""
    if path not in _known:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        suffix = tokenizer.model.end_of_word_suffix
        last, ranks = np.zeros(tokenizer.get_vocab_size(), bool), {}
        for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
            last[i] = token.endswith(suffix)
            ranks[bytes(BYTE[c] for c in token.removesuffix(suffix)) + (END if last[i] else b"")] = i
        words = tiktoken.Encoding("words", pat_str="[^\x01]+\x01", mergeable_ranks=ranks, special_tokens={})
        _known[path] = (tokenizer, words, last, {}, {})
    return _known[path]


def _encode(tokenizer, vocabulary, last: np.ndarray, words: list[bytes], known: dict[bytes, bytes]) -> None:
    """Add the ids of ``words`` to ``known``. Letters, and marks after them, are parts of
    their own to the tokenizer, so words of this kind are encoded in one go."""
    texts = b" ".join(words).decode().split(" ") if words else []
    stems = [t.rstrip(string.punctuation) for t in texts]
    even = iter(tokenizer.normalizer.normalize_str(" ".join(s for s in stems if s.isalpha())).split(" "))
    chosen, parts, counts, others = [], [], [], []
    for word, text, stem in zip(words, texts, stems):
        # A letter can lose that quality in its normal form.
        if stem.isalpha() and (normal := next(even)).isalpha():
            chosen.append(word)
            parts.append(normal)
            if len(stem) < len(text):
                parts.append(text[len(stem):])
                counts.append(2)
            else:
                counts.append(1)
        else:
            others.append(word)
    if chosen:
        ids = np.array(vocabulary.encode_ordinary(END.decode().join(parts) + END.decode()), "<u4")
        ends = (4 * np.flatnonzero(last[ids]) + 4)[np.cumsum(counts) - 1].tolist()
        ids = ids.tobytes()
        known.update((word, ids[a:b]) for word, a, b in zip(chosen, [0, *ends], ends))
    for word, got in zip(others, tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)):
        ids = got.ids
        known[word] = struct.pack(f"<{len(ids)}I", *ids)


def token_ids(column: pa.Array, path: str) -> list[bytes]:
    """Each text's ids as little-endian 32-bit numbers, with the separator last.

    The vocabulary is one of lower-case words: white space always ends a token and
    A-Z count as a-z, so words are encoded once each and joined.
    """
    tokenizer, vocabulary, last, known, older = _word_ids(path)
    data, offsets = text_bytes(column)
    text = data.tobytes()
    if SPECIAL not in text:
        text = text.lower()
    documents = [text[a:b].split() for a, b in zip(offsets, offsets[1:])]
    if len(known) > REMEMBERED:
        _known[path] = (tokenizer, vocabulary, last, {}, known)
        known, older = _known[path][3:]
    new = []
    for word in set().union(*documents).difference(known):
        if word in older:
            known[word] = older[word]
        else:
            new.append(word)
    _encode(tokenizer, vocabulary, last, new, known)
    end = np.array([SEPARATOR], "<u4").tobytes()
    return [b"".join([known[w] for w in words]) + end for words in documents]


def token_pieces(docs: DataFrame, path: str, sequence: int = SEQUENCE) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents cut into pieces of
    ``sequence`` tokens, the last one shorter."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, rows = [], []
            for d, ids in enumerate(token_ids(batch.column("text"), path)):
                for piece, at in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[at:at + 4 * sequence]
                    owner.append(d)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Placement(NamedTuple):
    """Pieces of one length, by rank from ``rank`` on: ``each`` in every sequence
    from ``sequence`` on, side by side from ``offset``."""

    length: int
    rank: int
    each: int
    sequence: int
    offset: int


def patterns(sizes: list[int], demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Contents (pieces of each size) and numbers of the sequences that hold
    ``demand`` at the least cost, as fractions: linear programming in which the
    pattern worth most at current prices replaces another one."""
    k = len(sizes)
    basis = np.diag([float(capacity // s) for s in sizes])
    while True:
        used = np.linalg.solve(basis, demand)
        price = np.linalg.solve(basis.T, np.ones(k))
        # worth[c]: the best total price within capacity c, one more piece a round.
        worth, picks = np.zeros(capacity + 1), []
        for _ in range(capacity // min(sizes)):
            offers = np.stack([np.concatenate([np.full(s, -1.0), worth[:-s] + p]) for s, p in zip(sizes, price)]
                              + [worth])
            picks.append(offers.argmax(0))
            worth = offers.max(0)
        if worth[capacity] <= 1 + 1e-6:
            return basis.T, np.maximum(used, 0)
        column, room = np.zeros(k), capacity
        for pick in reversed(picks):
            if pick[room] < k:
                column[pick[room]] += 1
                room -= sizes[pick[room]]
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratio.argmin()] = column


def plan(counts: dict[int, int], capacity: int = SEQUENCE) -> list[Placement]:
    """Where the pieces go, given how many there are of each length."""
    out: list[Placement] = []
    left = {n: c for n, c in counts.items() if c}
    ranks = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def take(length: int, count: int, each: int, sequence: int, offset: int) -> None:
        out.append(Placement(length, ranks[length], each, sequence, offset))
        ranks[length] += count
        left[length] -= count

    if capacity in left:
        take(capacity, left[capacity], 1, 0, 0)
        sequences = ranks[capacity]
    long = sorted((n for n, c in left.items() if c and n > capacity * LONG_SHARE), reverse=True)
    if long:
        # Equal-cardinality groups of whole lengths, each as large as its longest.
        total, group, seen = sum(left[n] for n in long), [], 0
        for n in long:
            at = seen * GROUPS // total
            if not group or at > group[-1][0]:
                group.append((at, []))
            group[-1][1].append(n)
            seen += left[n]
        members = [lengths for _, lengths in group]
        demand = np.array([sum(left[n] for n in lengths) for lengths in members], float)
        contents, numbers = patterns([lengths[0] for lengths in members], demand, capacity)
        for content, number in zip(contents.astype(int), np.floor(numbers + 1e-9).astype(int)):
            slots = [g for g, n in enumerate(content) for _ in range(n)]
            while number > 0 and slots:
                # The longest stretch of equal sequences: true lengths in every slot.
                chosen: list[int] = []
                for g in slots:
                    chosen.append(next((n for n in members[g] if left[n] > chosen.count(n)), 0))
                chosen = [n for n in chosen if n]
                if not chosen:
                    break
                run = min([number, *(left[n] // chosen.count(n) for n in chosen)])
                offset = 0
                for n in chosen:
                    take(n, run, 1, sequences, offset)
                    offset += n
                gaps.setdefault(capacity - offset, []).append((sequences, run))
                sequences += run
                number -= run
    for length in sorted(left, reverse=True):
        while left[length]:
            gap = min((g for g, runs in gaps.items() if g >= length and runs), default=None)
            if gap is None:
                each = capacity // length
                gaps.setdefault(capacity, []).append((sequences, -(-left[length] // each)))
                sequences += -(-left[length] // each)
                continue
            first, number = gaps[gap].pop()
            each = min(gap // length, left[length])
            used = min(number, left[length] // each)
            take(length, used * each, each, first, capacity - gap)
            gaps.setdefault(gap - each * length, []).append((first, used))
            if number > used:
                gaps[gap].append((first + used, number - used))
    return out


def pack(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset): one row a piece.

    A NULL or empty text is the separator alone. Only documents longer than
    ``sequence`` tokens are cut. Repeated rows are packed each for itself; columns
    other than doc_id and text are ignored. ``tokenizer`` is a vocabulary file that
    every executor finds under this path.
    """
    pieces = stored(token_pieces(docs, tokenizer, sequence), "pieces")
    # Ranks within a length, counted in parts so that no length is one task's work.
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    sizes = stored(dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = sizes.selectExpr("length", "part", "sum(n) OVER (PARTITION BY length ORDER BY part) - n AS before")
    ranked = (dealt.selectExpr("*", "row_number() OVER (PARTITION BY length, part ORDER BY doc_id, piece, ids_crc32)"
                               " - 1 AS own")
              .join(before, ["length", "part"]).select(*columns, (F.col("before") + F.col("own")).alias("rank")))

    places = np.array(sorted(plan(counts, sequence)), np.int64).reshape(-1, 5)
    keys = places[:, 0] << 44 | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, each, sequence_id, offset = places[np.searchsorted(keys, length << 44 | rank, "right") - 1].T
            own = rank - first
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence_id + own // each),
                 pa.array(offset + own % each * length)], [*columns, "sequence_id", "offset"])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), vocabulary())
