"""Score texts with a hidden Markov language model trained on the corpus itself.

Hidden states stand for kinds of running text (languages, registers, noise); each has its own
word distribution.  Training is Baum-Welch: every partition runs the forward and backward
recursions over its texts and returns expected counts, which are summed across partitions.
Scoring is the scaled forward recursion over a whole text, so a score is the exact
log-probability of its word sequence under the model, end included.

The vocabulary is open.  The most frequent words are symbols of the model.  Any other word is
drawn in two steps: its class, by its last two bytes, from the state, and then the word within
its class by smoothed counts over all training texts.  These counts are joined to the texts'
rare words as tables, since they grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.llm.text import batch_words, text_slices
from roomreel.session import Staging

FREQUENT = 60_000   # words that are symbols of the model; fits 16-bit symbols with the classes
CLASSES = 256       # classes of all other words
END = -1            # stands for the end of a text among words; its low byte is no class of words
STATES, ROUNDS = 8, 4
WINDOW = 256        # training reads long texts in windows of so many words
GROUPS = 24         # groups of training texts from which the states' first word distributions are taken


@dataclass
class Model:
    """start (S,), move (S, S) and emit (symbols, S): probabilities; share (S,): how often each
    state occurs, from which windows inside a text start."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    share: np.ndarray


def text_symbols(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Symbol of each word: its place in the sorted ``frequent``, or its class after those."""
    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[at] == words, at, len(frequent) + (words & (CLASSES - 1))).astype(np.uint16)


def _longest_first(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of texts by falling length, and how many are longer than each position."""
    order = np.argsort(-lengths, kind="stable")
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    return order, running


def log_probabilities(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log-probability of each symbol sequence ``symbols[bounds[i]:bounds[i + 1]]``.

    All sequences advance together, a position at a time; after each step the state
    probabilities are scaled to sum to one and the scale is added to the logarithm.
    """
    order, running = _longest_first(np.diff(bounds))
    at = bounds[:-1][order]
    total = np.zeros(len(order))
    states = np.tile(model.start, (len(order), 1))
    for step, n in enumerate(running.tolist()):
        if step:
            states = states[:n] @ model.move
        states = states[:n] * model.emit[symbols[at[:n] + step]]
        scale = states.sum(axis=1)
        states /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def expected_counts(model: Model, symbols: np.ndarray, bounds: np.ndarray,
                    begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts (S,), moves (S, S) and emissions (symbols, S) over all sequences.

    ``begins`` marks sequences at the start of a text; others start from ``model.share``.
    """
    order, running = _longest_first(np.diff(bounds))
    at, steps = bounds[:-1][order], len(running)
    first = np.where(begins[order][:, None], model.start, model.share)
    forward, scales, places = [], [], []
    states = first
    for step in range(steps):
        n = running[step]
        places.append(at[:n] + step)
        states = (states[:n] @ model.move if step else states) * model.emit[symbols[places[-1]]]
        scales.append(states.sum(axis=1, keepdims=True))
        states = states / scales[-1]
        forward.append(states)
    occupied = np.empty((len(symbols), len(model.start)))
    moves = np.zeros_like(model.move)
    later = np.ones_like(first)
    for step in range(steps - 1, -1, -1):
        n = running[step]
        occupied[places[step]] = forward[step] * later[:n]
        if step:
            ahead = model.emit[symbols[places[step]]] * later[:n] / scales[step]
            moves += forward[step - 1][:n].T @ ahead
            later[:n] = ahead @ model.move.T
    moves *= model.move
    emitted = np.stack([np.bincount(symbols, occupied[:, s], len(model.emit))
                        for s in range(len(model.start))], axis=1)
    return occupied[bounds[:-1][begins]].sum(axis=0), moves, emitted


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text with its end, as signed 64-bit values whose low byte is the class."""
    words, bounds = batch_words(texts, with_ending=True)
    return np.insert(words.view(np.int64), bounds[1:], END), bounds + np.arange(len(bounds))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, max_bytes=16 << 20):
            words, counts = np.unique(_words(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])


def _encode(frequent: np.ndarray, logs: np.ndarray):
    """Rows of symbols and rare words; ``base`` sums ``logs`` over the frequent words."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, bounds = _words(part.column("text"))
                symbols = text_symbols(words, frequent)
                rare = symbols >= len(frequent)
                known_logs = np.append(logs, np.zeros(CLASSES))[symbols]
                rare_bounds = np.concatenate([[0], np.cumsum(rare)])[bounds].astype(np.int32)
                data = symbols.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(np.diff(bounds)),
                     pa.array(np.add.reduceat(known_logs, bounds[:-1])),
                     pa.array([data[2 * a:2 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]),
                     pa.ListArray.from_arrays(rare_bounds, pa.array(words[rare]))],
                    ["doc_id", "held_out", "n_tokens", "base", "symbols", "rare"])

    return encode


def _sequences(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = part.column("symbols").to_pylist()
    return (np.frombuffer(b"".join(texts), np.uint16).astype(np.int64),
            np.concatenate([[0], np.cumsum([len(t) // 2 for t in texts])]).astype(np.int64))


def _expect(shared):
    """One partition's expected counts: a row a symbol; starts and moves follow the symbols."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = shared.value, None
        for batch in batches:
            for part in text_slices(batch, "symbols", max_bytes=1 << 20):
                symbols, bounds = _sequences(part)
                # Cut long texts into windows.
                pieces = -(-np.diff(bounds) // WINDOW)
                begins = np.zeros(pieces.sum(), bool)
                begins[np.cumsum(pieces) - pieces] = True
                inside = np.arange(len(begins)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                cuts = np.append(np.repeat(bounds[:-1], pieces) + inside * WINDOW, bounds[-1])
                start, moves, emitted = expected_counts(model, symbols, cuts, begins)
                found = np.concatenate([emitted, start[None], moves])
                total = found if total is None else total + found
        if total is not None:
            seen = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen), *(pa.array(total[seen, s].astype(np.float32)) for s in range(total.shape[1]))],
                ["row", *(f"s{s}" for s in range(total.shape[1]))])

    return expect


def _count_by_group(frequent_words: np.ndarray, usual: np.ndarray):
    """One partition's symbols by group of texts.  A text belongs to the frequent word that it holds
    most often for how ``usual`` the word is, which tells languages and kinds of text apart."""
    symbols_in_all = len(usual)
    group_of = np.full(symbols_in_all, -1)
    group_of[frequent_words] = np.arange(len(frequent_words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GROUPS * symbols_in_all, np.int64)
        for batch in batches:
            for part in text_slices(batch, "symbols", max_bytes=4 << 20):
                symbols, bounds = _sequences(part)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                told = np.flatnonzero(group_of[symbols] >= 0)
                held = np.bincount(text[told] * GROUPS + group_of[symbols[told]], 1 / usual[symbols[told]],
                                   (len(bounds) - 1) * GROUPS).reshape(-1, GROUPS)
                total += np.bincount(held.argmax(axis=1)[text] * symbols_in_all + symbols, minlength=len(total))
        total = total.reshape(GROUPS, symbols_in_all)
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(row[seen]) for row in total)],
                                         ["row", *(f"g{g}" for g in range(GROUPS))])

    return count


def _first_model(counts: np.ndarray, unigram: np.ndarray, states: int) -> Model:
    """States that each lean towards the words of one group of texts, chosen far from one another.

    ``counts`` has a row of symbol counts for each group."""
    likes = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    np.sqrt(likes, out=likes)
    chosen = [int(np.argmax((counts > 0).sum(axis=1)))]
    while len(chosen) < min(states, len(likes)):
        # Large groups say more about their kind.
        near = (likes @ likes[chosen].T).max(axis=1) - 0.02 * np.log1p((counts > 0).sum(axis=1))
        near[chosen] = np.inf
        chosen.append(int(np.argmin(near)))
    emit = np.tile(unigram, (states, 1))
    for s, group in enumerate(chosen):
        # Groups like the chosen one join in, so that a state starts from more than a few words.
        weight = (likes @ likes[group]) ** 4
        blend = weight @ counts
        emit[s] = 0.3 * unigram + 0.7 * blend / max(blend.sum(), 1e-9)
    emit /= emit.sum(axis=1, keepdims=True)
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    even = np.full(states, 1 / states)
    return Model(even, move, np.ascontiguousarray(emit.T), even)


def _train(spark: SparkSession, encoded: DataFrame, unigram: np.ndarray, end: int, states: int,
           rounds: int) -> Model:
    """A model of the texts that aren't held out; ``end`` is the symbol that ends a text."""
    training = encoded.where(~F.col("held_out")).select("symbols")
    n = len(unigram)
    words = np.argsort(-unigram[:n - CLASSES], kind="stable")
    words = words[words != end][:GROUPS]
    groups = [f"g{g}" for g in range(GROUPS)]
    summed = (training.mapInArrow(_count_by_group(words, unigram), "row bigint, " + ", ".join(f"{g} bigint" for g in groups))
              .groupBy("row").agg(*(F.sum(g).alias(g) for g in groups))).toArrow()
    counts = np.zeros((GROUPS, n), np.float32)
    counts[:, summed.column("row").to_numpy()] = np.stack([summed.column(g).to_numpy() for g in groups])
    model = _first_model(counts[counts.any(axis=1)] if counts.any() else counts[:1], unigram, states)
    columns = [f"s{s}" for s in range(states)]
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)
        sums = (training.mapInArrow(_expect(shared), "row bigint, " + ", ".join(f"{c} float" for c in columns))
                .groupBy("row").agg(*(F.sum(c).alias(c) for c in columns))).toArrow()
        total = np.zeros((n + 1 + states, states))
        total[sums.column("row").to_numpy()] = np.stack([sums.column(c).to_numpy() for c in columns], axis=1)
        emitted, start, moves = total[:n], total[n] + 0.1, total[n + 1:] + 0.1
        # A state's own counts, smoothed by the corpus's word frequencies.
        emit = (emitted + 500 * unigram[:, None]) / (emitted.sum(axis=0) + 500)
        share = emitted.sum(axis=0) + 0.1
        model = Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emit, share / share.sum())
        shared.unpersist()
    return model


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "symbols", max_bytes=8 << 20):
                logs = log_probabilities(shared.value, *_sequences(part)) / np.log(10)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("row", "doc_id", "held_out", "n_tokens", "base")), pa.array(logs)],
                    ["row", "doc_id", "held_out", "n_tokens", "base", "score"])

    return score


def score_texts(spark: SparkSession, docs: DataFrame, held_out: Column, states: int = STATES,
                rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    The model learns from rows where ``held_out`` isn't true.  Tokens are words, ASCII capitals
    read as small letters, and one end a text; a null text has only its end.  ``n_known``
    tokens occur in training texts, which have ``train_tokens`` in all.  ``base_score`` is the
    text's log10-probability by smoothed word frequencies alone, ``score`` by the model.
    Repeated rows are scored each time; without training rows every word is equally unknown.
    """
    staging = Staging(spark, "language-model")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = staging.table(texts.where(~F.col("held_out")).select("text")
                           .mapInArrow(_count_words, "word bigint, n bigint")
                           .groupBy("word").agg(F.sum("n").alias("n")), "counts")
    classes = counts.groupBy(F.col("word").bitwiseAND(CLASSES - 1).alias("class")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).collect()
    tokens, distinct = sum(r.n for r in classes), sum(r.distinct for r in classes)
    norm = tokens + 0.5 * (distinct + 1)

    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    words, known = top.column("word").to_numpy(), top.column("n").to_numpy().astype(float)
    if END not in words:  # no training rows
        words, known = np.append(words, END), np.append(known, 0.0)
    order = np.argsort(words)
    frequent, known = words[order], known[order]
    # What is left in each class once its frequent words are symbols of their own.
    rest, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in classes:
        rest[r["class"]], kinds[r["class"]] = r.n, r.distinct
    real = known > 0
    np.subtract.at(rest, frequent[real] & (CLASSES - 1), known[real])
    np.subtract.at(kinds, frequent[real] & (CLASSES - 1), 1)
    class_norm = rest + 0.5 * (kinds + 1)

    encoded = staging.table(
        texts.mapInArrow(_encode(frequent, np.log10((known + 0.5) / norm)),
                         "doc_id bigint, held_out boolean, n_tokens bigint, base double, symbols binary, "
                         "rare array<bigint>").withColumn("row", F.monotonically_increasing_id()), "encoded")
    unigram = np.concatenate([known + 0.5, class_norm])
    model = _train(spark, encoded, unigram / unigram.sum(), int(np.searchsorted(frequent, END)), states, rounds)

    scored = encoded.drop("rare").mapInArrow(
        _score(spark.sparkContext.broadcast(model)),
        "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, base double, score double")
    class_logs = F.array(*(F.lit(float(x)) for x in np.log10(class_norm)))
    c = F.coalesce("n", F.lit(0))
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(
                F.sum(F.log10(c + 0.5)).alias("logs"), F.count(F.lit(1)).alias("n_rare"),
                F.count_if(c == 0).alias("n_unknown"),
                F.sum(F.get(class_logs, F.col("word").bitwiseAND(CLASSES - 1).cast("int"))).alias("class_logs")))
    zero = lambda name: F.coalesce(name, F.lit(0))
    unseen_end = 0 if tokens else 1
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_tokens") - zero("n_unknown") - unseen_end).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + zero("logs") - zero("n_rare") * float(np.log10(norm))).alias("base_score"),
        (F.col("score") + zero("logs") - zero("class_logs")).alias("score"))
