"""Aligning the tokens of two tokenizers over a corpus by inverted pair bitmaps.

Two tokens of one text are linked if their bytes overlap. For every pair of token
ids, each chunk of documents keeps a posting: a compressed bitmap of the documents
that hold the pair, and further bitmaps, the multiplicity planes, with the binary
digits of how many more links of this kind a document has. Chunks hold different
documents, so a pair's postings are merged by adding up their bits. The postings
then carry the pair's figures back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.bytelevel import BYTE
from salescope.llm.storage import stored
from salescope.llm.words import ranges, slices, text_bytes
from salescope.sources.tables import read_table

# How byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A chunk's documents, whose places fit 16 bits, and the bytes of text that end it.
CHUNK_DOCUMENTS, CHUNK_BYTES = 1 << 16, 1 << 25
SLICE_BYTES, SLICE_DOCUMENTS = 1 << 20, 1 << 13

_known: dict[tuple[str, str], Tokenizers] = {}


class Tokenizers(NamedTuple):
    """Two tokenizers, the bytes of their tokens, and the ids as text with what can follow."""

    one: object
    two: object
    bytes_one: pa.Array
    bytes_two: pa.Array
    names: pa.Array


def byte_level(path: str):
    """The byte-level vocabulary at ``path`` as an encoder, and the bytes of its tokens."""
    import tiktoken
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ranks = {bytes(BYTE[c] for c in token): i for token, i in content["model"]["vocab"].items()
             if all(c in BYTE for c in token) and i not in {t["id"] for t in content["added_tokens"]}}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), tokens


def tokenizers(one: str, two: str) -> Tokenizers:
    """The byte-level vocabulary ``one`` and the sentence-piece model ``two``, loaded
    once in a worker."""
    if (one, two) not in _known:
        from sentencepiece import SentencePieceProcessor
        encoder, tokens = byte_level(one)
        pieces = SentencePieceProcessor(model_file=two)
        texts = [pieces.id_to_piece(i) for i in range(pieces.vocab_size())]
        other = [bytes([int(t[1:-1], 16)]) if pieces.is_byte(i) else t.replace("▁", " ").encode()
                 for i, t in enumerate(texts)]
        names = [f"{i}{end}" for ids, ends in ((tokens, ",|"), (other, ",;")) for end in ends for i in range(len(ids))]
        _known[one, two] = Tokenizers(encoder, pieces, pa.array(tokens, pa.binary()), pa.array(other, pa.binary()),
                                      pa.array(names, pa.binary()))
    return _known[one, two]


def _encoded(ids: list[list[int]], tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """All ids, the number before each text's end, where tokens end, and each text's bytes."""
    ends = np.cumsum([0, *map(len, ids)])
    flat = np.fromiter((i for part in ids for i in part), np.int64, ends[-1])
    data, offsets = text_bytes(tokens.take(pa.array(flat)))
    data = data.tobytes()
    return flat, ends, offsets[1:], [data[offsets[a]:offsets[b]] for a, b in zip(ends, ends[1:])]


class Aligned(NamedTuple):
    """Figures of each text, and its links: pair, text and how often."""

    n_one: np.ndarray
    n_two: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    digests: list[str]
    pairs: np.ndarray
    owners: np.ndarray
    times: np.ndarray


def align(texts: list[str | None], known: Tokenizers) -> Aligned:
    """Links between the tokens of each text. A text that is empty, or that the tokens
    of either side do not spell, has no tokens."""
    wanted = [(" " + t).encode() if t else None for t in texts]
    one = [known.one.encode_ordinary(" " + t) if t else [] for t in texts]
    two = known.two.encode([t or "" for t in texts], num_threads=1)
    spelled = [_encoded(ids, tokens)[3] for ids, tokens in ((one, known.bytes_one), (two, known.bytes_two))]
    good = [w is not None and a == w == b for w, a, b in zip(wanted, *spelled)]
    one, two = ([ids if ok else [] for ids, ok in zip(side, good)] for side in (one, two))
    a, a_first, a_ends, _ = _encoded(one, known.bytes_one)
    b, b_first, b_ends, _ = _encoded(two, known.bytes_two)
    n = len(texts)
    owner, other_owner = (np.repeat(np.arange(n), np.diff(first)) for first in (a_first, b_first))

    # Tokens that end where one of the other side ends close a group.
    before = np.searchsorted(b_ends, np.append(0, a_ends[:-1]) if len(a) else a_ends, "right")
    until = np.searchsorted(b_ends, a_ends)
    closes = b_ends[until] == a_ends
    other_closes = a_ends[np.searchsorted(a_ends, b_ends)] == b_ends
    group, other_group = (np.cumsum(c) - c for c in (closes, other_closes))
    size, other_size = np.bincount(group), np.bincount(other_group)
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + (np.cumsum(other_size) - other_size)[group]] = a + len(known.bytes_one) * closes
    order[np.arange(len(b)) + np.cumsum(size)[other_group]] = (
        2 * len(known.bytes_one) + b + len(known.bytes_two) * other_closes)
    data, offsets = text_bytes(known.names.take(pa.array(order)))
    data, at = data.tobytes(), offsets[a_first + b_first]
    digests = [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(at, at[1:])]

    links = until - before + 1
    keys = np.repeat(a, links) * len(known.bytes_two) + b[ranges(before, links)]
    keys, times = np.unique(keys << 16 | np.repeat(owner, links), return_counts=True)
    return Aligned(np.diff(a_first), np.diff(b_first), np.bincount(owner[closes], minlength=n),
                   np.bincount(owner, links, n).astype(np.int64), digests, keys >> 16, keys & 0xFFFF, times)


def postings(pairs: np.ndarray, places: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each pair, the number of its documents, and its bitmaps.

    Bitmaps keep only bytes that are not zero, as numbers made of the plane, the
    byte's place and the byte. Plane 0 has the documents; planes 1, 2, 3 ... have the
    digits for 1, 2, 4 ... further links.
    """
    order = np.argsort(pairs << 16 | places)
    keys, more = (pairs << 16 | places)[order], times[order] - 1
    found = []
    for plane in range(int(more.max(initial=0)).bit_length() + 1):
        held = keys[more >> (plane - 1) & 1 == 1] if plane else keys
        first = np.flatnonzero(np.append(True, held[1:] >> 3 != held[:-1] >> 3)) if len(held) else []
        bits = np.add.reduceat(1 << (held & 7), first) if len(held) else held
        held = held[first] if len(held) else held
        found.append((held >> 16, plane << 21 | (held & 0xFFFF) >> 3 << 8 | bits))
    owners, words = (np.concatenate(parts) for parts in zip(*found))
    order = np.argsort(owners, kind="stable")
    distinct, first = np.unique(owners[order], return_index=True)
    words = pa.ListArray.from_arrays(pa.array(np.append(first, len(words)).astype(np.int32)),
                                     pa.array(words[order].astype(np.int32)))
    return distinct, np.bincount(np.searchsorted(distinct, keys >> 16), minlength=len(distinct)), words


def spread(words: pa.Array, values: np.ndarray, documents: int) -> np.ndarray:
    """For each document, its links times the value of their pair, added up."""
    owner = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
    numbers = words.flatten().to_numpy().astype(np.int64)
    weight = values[owner] << np.maximum((numbers >> 21) - 1, 0)
    total = np.zeros(documents, np.int64)
    for bit in range(8):
        held = numbers >> bit & 1 == 1
        np.add.at(total, (numbers[held] >> 8 & 0x1FFF) * 8 + bit, weight[held])
    return total


DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
ROWS = f"chunk long, place int, {DOCUMENT}, pair long, n long, words array<int>"
ARROW = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}.get(kind, pa.list_(pa.int32())))
                   for name, kind in (column.split() for column in ROWS.split(", "))])


def token_links(docs: DataFrame, one: str, two: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every
    row of ``docs`` (doc_id, text).

    ``one`` is a byte-level vocabulary file, which reads each text after a space, and
    ``two`` a sentence-piece model, which adds that space itself; every executor finds
    them under these paths. ``n_a`` and ``n_b`` count a text's tokens, ``n_links`` the
    pairs of them whose bytes overlap, and ``n_groups`` the parts between places where
    tokens of both end. A pair of ids counts once for every document that has it
    linked: ``count_sum`` adds up the counts of a text's links, and ``n_best`` counts
    links whose pair has the highest count of all with its first id, ties included.
    ``groups_sha256`` is the digest of the groups' ids, written like ``1,2|7;3|8,9``.

    Texts that are NULL or empty, or that either side's tokens do not spell exactly,
    have no tokens: zeros and an empty digest. Repeated rows count each for itself;
    other columns are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers(one, two)
        chunk, place, size = TaskContext.get().partitionId() << 32, 0, 0
        links: list[tuple] = []

        def rows(length: int, **columns) -> pa.RecordBatch:
            given = {"chunk": pa.array(np.full(length, chunk))} | columns
            return pa.RecordBatch.from_arrays([given.get(f.name, pa.nulls(length, f.type)) for f in ARROW], schema=ARROW)

        def posted() -> Iterator[pa.RecordBatch]:
            pairs, n, words = postings(*(np.concatenate(parts) for parts in zip(*links)))
            for at in range(0, len(pairs), 1 << 16):
                part = slice(at, at + (1 << 16))
                yield rows(len(pairs[part]), pair=pa.array(pairs[part]), n=pa.array(n[part]), words=words[part])

        for batch in slices(batches, SLICE_BYTES):
            for at in range(0, len(batch), SLICE_DOCUMENTS):
                part = batch.slice(at, SLICE_DOCUMENTS)
                if links and (size > CHUNK_BYTES or place + len(part) > CHUNK_DOCUMENTS):
                    yield from posted()
                    chunk, place, size, links = chunk + 1, 0, 0, []
                got = align(part.column("text").to_pylist(), known)
                links.append((got.pairs, got.owners + place, got.times))
                yield rows(len(part), place=pa.array(np.arange(place, place + len(part), dtype=np.int32)),
                           doc_id=part.column("doc_id"), n_a=pa.array(got.n_one), n_b=pa.array(got.n_two),
                           n_groups=pa.array(got.n_groups), n_links=pa.array(got.n_links),
                           groups_sha256=pa.array(got.digests, pa.string()))
                place += len(part)
                size += part.column("text").nbytes
        if links:
            yield from posted()

    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, ROWS), "links")
    vocabulary = len(tokenizers(one, two).bytes_two)
    posting = rows.where("pair is not null")
    counts = stored(posting.groupBy("pair").agg(F.sum("n").alias("n"))
                    .withColumn("a", F.expr(f"pair div {vocabulary}")), "pairs")
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    scores = counts.join(best, "a").select(F.col("pair").alias("scored"), F.col("n").alias("count"),
                                           (F.col("n") == F.col("most")).alias("best"))

    def give_back(key: tuple, held: pa.Table, scored: pa.Table) -> pa.Table:
        pairs = scored.column("scored").to_numpy()
        order = np.argsort(pairs)
        at = order[np.searchsorted(pairs, held.column("pair").to_numpy(), sorter=order)]
        words = held.column("words").combine_chunks()
        sums = [spread(words, scored.column(c).to_numpy().astype(np.int64)[at], CHUNK_DOCUMENTS) for c in ("best", "count")]
        place = np.flatnonzero(sums[1])
        return pa.table({"chunk": pa.array(np.full(len(place), key[0].as_py())), "place": pa.array(place.astype(np.int32)),
                         "n_best": sums[0][place], "count_sum": sums[1][place]})

    # Bitmaps move once, to their chunk; the figures of its pairs come to meet them.
    scored = posting.select(F.col("chunk").alias("home"), F.col("pair").alias("scored")).join(scores, "scored")
    returned = (posting.select("chunk", "pair", "words").groupBy("chunk").cogroup(scored.groupBy("home"))
                .applyInArrow(give_back, "chunk long, place int, n_best long, count_sum long"))
    zero = F.lit(0).cast("long")
    return (rows.where("pair is null").join(returned, ["chunk", "place"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
                    F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"))


def document_token_links(spark, data_dir: str) -> DataFrame:
    """How two public tokenizers, found in the folder that TOKENIZER_DIR names, cut the
    whole ``documents`` table."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_links(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                       os.path.join(folder, "piece_bpe_32k.model"))
