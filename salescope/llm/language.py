"""Masked scoring of documents by a bidirectional token network.

Texts are read as tokens: the corpus's most frequent words, pieces of up to three
characters for other words, and single bytes for what is left, so that tokens
cover every byte. A network predicts each token from several neighbours on both
sides; a document's score sums the log-probabilities of its tokens. Each partition
trains a copy of the network on all its windows, and the copies are averaged
after each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.storage import stored
from salescope.llm.words import slices, text_bytes
from salescope.sources.tables import read_table

# A token is predicted in two steps: its group, then the member of the group.
GROUPS, MEMBERS = 64, 64
TOKENS = GROUPS * MEMBERS
PIECES = 768
PIECE_CHARACTERS = 3
SIDE = 3
HIDDEN = 32
# Every window is trained on in one of the rounds; a partition with few windows
# repeats them until it has made the least number of steps.
ROUNDS, BATCH, LEAST_STEPS = 4, 4096, 60
RATE = 0.15
# Numbers of the network that are averaged together.
BLOCK = 1 << 14

BYTES = [bytes([b]) for b in range(256)]
LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
SHAPES = ((2 * SIDE, TOKENS + 1, HIDDEN), (HIDDEN,), (HIDDEN, GROUPS), (GROUPS,),
          (GROUPS, HIDDEN, MEMBERS), (GROUPS, MEMBERS))

Weights = list[np.ndarray]


def _units(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Where units begin, and the units, which cover ``data`` without gaps."""
    starts = np.flatnonzero(begins)
    ends = np.append(starts, len(data)).astype(np.int32)
    return starts, pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _word_begins(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the first byte of every word. A word is a run of letters with the space
    before it; digits, signs and other white space stand alone."""
    letter = LETTER[data]
    begins = np.ones(len(data), bool)
    begins[1:] = ~(letter[1:] & (letter[:-1] | (data[:-1] == 32)))
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return begins


def _piece_begins(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Marks the first byte of every piece of the words that start at ``begins``."""
    character = (data & 0xC0) != 0x80
    number = np.cumsum(character)
    starts = np.flatnonzero(begins)
    number -= np.repeat(number[starts], np.diff(np.append(starts, len(data))))
    return begins | (character & (number % PIECE_CHARACTERS == 0))


def encode(data: np.ndarray, offsets: np.ndarray, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of some texts, and the number of tokens before each text's end."""
    ids = np.full(len(data), -1, np.int16)
    begins, where = _word_begins(data, offsets), np.arange(len(data))
    for finer in (_piece_begins, lambda part, _: np.ones(len(part), bool), None):
        starts, units = _units(data, begins)
        found = pc.fill_null(pc.index_in(units, value_set=vocabulary), -1).to_numpy()
        ids[where[starts]] = found
        missed = np.repeat(found < 0, np.diff(np.append(starts, len(data))))
        if finer is None or not missed.any():
            break
        data, begins, where = data[missed], begins[missed], where[missed]
        begins = finer(data, begins)
    at = np.flatnonzero(ids >= 0)
    return ids[at], np.searchsorted(at, offsets)


def _sums(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(F.sum("n").alias("n"))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of all words of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 22):
            data, offsets = text_bytes(batch.column("text"))
            found = pc.value_counts(_units(data, _word_begins(data, offsets))[1])
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    return _sums(docs.select("text").mapInArrow(count, "word binary, n long"), "word")


def learn_vocabulary(words: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """The tokens, most frequent first, and how often each occurs in the corpus.
    What occurs only once is spelled."""
    def most(counts: DataFrame, key: str, number: int) -> list[bytes]:
        top = counts.where((F.col("n") > 1) & (F.length(key) > 1)).orderBy(F.desc("n"), key).limit(number)
        return [bytes(r[0]) for r in top.collect()]

    chosen = most(words, "word", TOKENS - PIECES - len(BYTES))
    known = pa.array(chosen, pa.binary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.invert(pc.is_in(batch.column("word"), value_set=known)))
            data, offsets = text_bytes(batch.column("word"))
            begins = np.zeros(len(data), bool)
            begins[offsets[:-1]] = True
            starts, pieces = _units(data, _piece_begins(data, begins))
            n = batch.column("n").to_numpy()[np.searchsorted(offsets, starts, "right") - 1]
            yield pa.RecordBatch.from_arrays([pieces, pa.array(n)], ["piece", "n"])

    pieces = most(_sums(words.mapInArrow(cut, "piece binary, n long"), "piece"), "piece", PIECES)
    tokens = pa.array(list(dict.fromkeys(BYTES + chosen + pieces)), pa.binary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(tokens))
        for batch in batches:
            ids, ends = encode(*text_bytes(batch.column("word")), tokens)
            total += np.bincount(ids, np.repeat(batch.column("n").to_numpy(), np.diff(ends)), len(tokens))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(tokens))), pa.array(total.astype(np.int64))], ["id", "n"])

    n = np.zeros(len(tokens), np.int64)
    for r in _sums(words.mapInArrow(count, "id long, n long"), "id").collect():
        n[r["id"]] = r["n"]
    order = np.argsort(-n, kind="stable")
    return tokens.take(pa.array(order)), n[order]


def tokenized(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """(doc_id, n_bytes, tokens) of every row; tokens are 16-bit numbers."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            ids, ends = encode(data, offsets, vocabulary)
            tokens = pa.Array.from_buffers(pa.binary(), len(batch), [
                None, pa.py_buffer((2 * ends).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), tokens],
                                             ["doc_id", "n_bytes", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        apply, "doc_id long, n_bytes long, tokens binary")


def windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token: its neighbours (a row for each place), the token, and its
    text. Beyond a text's ends stands the number ``TOKENS``."""
    data, offsets = text_bytes(column)
    ids = data.view(np.int16)
    text = np.repeat(np.arange(len(column)), np.diff(offsets) // 2)
    at = np.arange(len(ids)) + SIDE * (text + 1)
    padded = np.full(len(ids) + SIDE * (len(column) + 1), TOKENS, np.int16)
    padded[at] = ids
    return np.stack([padded[at + step] for step in (*range(-SIDE, 0), *range(1, SIDE + 1))]), ids, text


def _hidden(weights: Weights, context: np.ndarray) -> np.ndarray:
    total = weights[0][0].take(context[0], 0)
    for table, tokens in zip(weights[0][1:], context[1:]):
        total += table.take(tokens, 0)
    total += weights[1]
    return np.maximum(total, 0, out=total)


def _normalised(out: np.ndarray) -> np.ndarray:
    """Probabilities from scores, row by row, in place."""
    out -= out.max(1, keepdims=True)
    np.exp(out, out=out)
    out /= (out @ np.ones(out.shape[1], out.dtype))[:, None]
    return out


def _by_group(target: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that brings tokens of one group together, and each group's range."""
    order = np.argsort(target, kind="stable")
    ends = np.searchsorted(target[order], np.arange(GROUPS + 1) * MEMBERS)
    return order, [(g, a, b) for g, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]


def log_probabilities(weights: Weights, context: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log-probability of each token given its neighbours."""
    out = np.empty(len(target))
    for at in range(0, len(target), 4 * BATCH):
        part = target[at:at + 4 * BATCH]
        order, ranges = _by_group(part)
        part = part[order]
        hidden = _hidden(weights, context[:, at:at + 4 * BATCH][:, order])
        chance = _normalised(hidden @ weights[2] + weights[3])[np.arange(len(part)), part // MEMBERS].astype(float)
        for g, a, b in ranges:
            chance[a:b] *= _normalised(hidden[a:b] @ weights[4][g] + weights[5][g])[np.arange(b - a), part[a:b] % MEMBERS]
        out[at + order] = np.log(np.maximum(chance, 1e-30))
    return out


def _learn(weights: Weights, squares: Weights, context: np.ndarray, target: np.ndarray) -> None:
    """One step of Adagrad on a batch of windows, in place."""
    def change(which: int, at, gradient: np.ndarray) -> None:
        size = squares[which][at] + gradient * gradient
        squares[which][at] = size
        weights[which][at] -= RATE * gradient / np.sqrt(size)

    order, ranges = _by_group(target)
    context, target = context[:, order], target[order]
    hidden = _hidden(weights, context)
    error = _normalised(hidden @ weights[2] + weights[3])
    error[np.arange(len(target)), target // MEMBERS] -= 1
    back = error @ weights[2].T
    change(2, ..., hidden.T @ error)
    change(3, ..., error.sum(0))
    for g, a, b in ranges:
        error = _normalised(hidden[a:b] @ weights[4][g] + weights[5][g])
        error[np.arange(b - a), target[a:b] % MEMBERS] -= 1
        back[a:b] += error @ weights[4][g].T
        change(4, g, hidden[a:b].T @ error)
        change(5, g, error.sum(0))
    back *= hidden > 0
    change(1, ..., back.sum(0))
    for place, tokens in enumerate(context):
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        change(0, (place, tokens[first]), np.add.reduceat(back.take(order, 0), first, axis=0))


def _parted(flat: np.ndarray) -> Weights:
    ends = np.cumsum([np.prod(shape) for shape in SHAPES])
    return [part.reshape(shape).copy() for part, shape in zip(np.split(flat, ends[:-1]), SHAPES)]


def _mean(table: pa.Table) -> pa.Table:
    """The mean of one block over all copies, weighted by their windows."""
    copies = sorted(zip(table.column("n").to_pylist(), table.column("numbers").to_pylist()))
    total = sum(n * np.frombuffer(numbers, np.float32).astype(float) for n, numbers in copies)
    mean = (total / sum(n for n, _ in copies)).astype(np.float32)
    return pa.table({"block": table.column("block")[:1], "numbers": pa.array([mean.tobytes()], pa.binary())})


def train(texts: DataFrame, counts: np.ndarray) -> np.ndarray:
    """The network's numbers, learnt from the windows of all ``texts``. It starts
    from the tokens' own frequencies."""
    draw = np.random.default_rng(5)
    start = [draw.normal(0, 0.1, shape).astype(np.float32) for shape in SHAPES]
    plain = np.full(TOKENS, 1e-9)
    plain[:len(counts)] = counts + 0.5
    plain = plain.reshape(GROUPS, MEMBERS)
    start[3][:], start[5][:] = np.log(plain.sum(1) / plain.sum()), np.log(plain / plain.sum(1, keepdims=True))
    flat = np.concatenate([w.ravel() for w in start])
    for number in range(ROUNDS):
        def local(batches: Iterator[pa.RecordBatch], flat: np.ndarray = flat, number: int = number) -> Iterator[pa.RecordBatch]:
            weights, squares = _parted(flat), [np.ones(shape, np.float32) for shape in SHAPES]
            draw, n, steps, row, few = np.random.default_rng(number), 0, 0, 0, []
            for batch in slices(batches, 1 << 21, "tokens"):
                chosen = np.flatnonzero((row + np.arange(len(batch))) % ROUNDS == number)
                row += len(batch)
                context, target, _ = windows(batch.column("tokens").take(pa.array(chosen)))
                n += len(target)
                if steps < LEAST_STEPS:
                    few.append((context, target))
                order = draw.permutation(len(target))
                for at in range(0, len(order), BATCH):
                    _learn(weights, squares, context[:, order[at:at + BATCH]], target[order[at:at + BATCH]])
                    steps += 1
            if n and steps < LEAST_STEPS:
                context, target = (np.concatenate(parts, axis=-1) for parts in zip(*few))
                for _ in range(steps, LEAST_STEPS):
                    picked = draw.integers(0, n, min(n, BATCH))
                    _learn(weights, squares, context[:, picked], target[picked])
            if n:
                got = np.concatenate([w.ravel() for w in weights])
                for block, at in enumerate(range(0, len(got), BLOCK)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), pa.array([n]), pa.array([got[at:at + BLOCK].tobytes()], pa.binary())],
                        ["block", "n", "numbers"])

        means = (texts.select("tokens").mapInArrow(local, "block long, n long, numbers binary")
                 .groupBy("block").applyInArrow(_mean, "block long, numbers binary").collect())
        if means:
            flat = np.concatenate([np.frombuffer(r["numbers"], np.float32) for r in sorted(means)])
    return flat


def score_language(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, log_likelihood, mean_log_likelihood) of every row of ``docs``.

    The model learns from all texts of ``docs``. ``log_likelihood`` sums, over a
    text's tokens, the natural log-probability of each token given both sides; the
    mean is per UTF-8 byte. NULL and empty texts have 0 bytes, a sum of 0 and no
    mean. Repeated rows give repeated results; other columns are ignored.
    """
    vocabulary, counts = learn_vocabulary(stored(word_counts(docs), "words"))
    texts = stored(tokenized(docs, vocabulary), "tokens")
    flat = train(texts, counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _parted(flat)
        for batch in slices(batches, column="tokens"):
            context, target, text = windows(batch.column("tokens"))
            total = np.bincount(text, log_probabilities(weights, context, target), len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(total)],
                                             ["doc_id", "n_bytes", "log_likelihood"])

    return (texts.mapInArrow(score, "doc_id long, n_bytes long, log_likelihood double")
            .withColumn("mean_log_likelihood", F.when(F.col("n_bytes") > 0, F.col("log_likelihood") / F.col("n_bytes"))))


def document_language_scores(spark, data_dir: str) -> DataFrame:
    """Masked language-model scores of the whole ``documents`` table."""
    return score_language(read_table(spark, data_dir, "documents"))
