"""Likelihood of texts under a hidden Markov language model.

Latent states follow each other and emit classes of words; within its class a word
is as likely as its count in the training texts says.  The classes are numbered by
the ends of the words, so the states learn languages and styles while the number of
their weights stays fixed.  Baum-Welch training starts on a bounded sample and then
goes over all training texts, whose expected counts are summed over the partitions.
Both go on until the texts become no likelier.
The scaled forward recursion gives the exact likelihood of each whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from .tables import fold, read, saved, text_or_empty

STATES, CLASSES = 8, 4096
#: Bytes at the end of a word that decide its class.
ENDING = 3
HELD_OUT_FOLD = 1
#: Bytes of text that are numbered together and share one list of words.
CHUNK_BYTES = 12 << 20
#: Training cuts texts into stretches of so many tokens; scoring does not.
STRETCH = 256
#: Stretches of the sample that training starts on, about.
SAMPLE_STRETCHES = 2000
#: Training ends when a pass raises the log-likelihood by no more than this share of it.
LEAST_GAIN = 1e-6
END = b"\n"
LN10 = np.log(10)

CHUNKS = T.StructType([
    T.StructField("chunk", T.LongType()), T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("held_out", T.ArrayType(T.BooleanType())), T.StructField("lengths", T.ArrayType(T.IntegerType())),
    T.StructField("tokens", T.BinaryType()), T.StructField("words", T.BinaryType()),
    T.StructField("classes", T.BinaryType()), T.StructField("counts", T.BinaryType())])


def word_class(word: bytes) -> int:
    """The class of a word; 0 is the end of a text."""
    return 0 if word == END else 1 + zlib.crc32(word[-ENDING:]) % (CLASSES - 1)


def numbered(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of texts as numbers of words in the chunk's own list, with each word's hash, class and training count.

    A-Z are lower-cased, words are runs without ASCII white space, and every text
    ends with one more token.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = TaskContext.get().partitionId() << 32
        size, rows, own = 0, [], {END: 0}

        def done() -> pd.DataFrame:
            held = np.array([h for _, h, _ in rows])
            lengths = np.array([len(t) for *_, t in rows], np.int32)
            tokens = np.concatenate([t for *_, t in rows])
            counts = np.bincount(tokens[~np.repeat(held, lengths)], minlength=len(own)).astype(np.int32)
            words = np.fromiter(map(xxh64_intdigest, own), np.uint64)
            classes = np.fromiter(map(word_class, own), np.uint16)
            return pd.DataFrame({"chunk": [chunk], "doc_ids": [[i for i, *_ in rows]], "held_out": [held],
                                 "lengths": [lengths], "tokens": [tokens.tobytes()], "words": [words.tobytes()],
                                 "classes": [classes.tobytes()], "counts": [counts.tobytes()]})

        for x in batches:
            for doc_id, held, text in zip(x["doc_id"].astype("Int64"), x["held_out"], x["text"], strict=True):
                tokens = [own.setdefault(w, len(own)) for w in text.lower().split()]
                tokens.append(0)
                rows.append((None if pd.isna(doc_id) else int(doc_id), bool(held), np.array(tokens, np.int32)))
                size += len(text)
                if size >= chunk_bytes:
                    yield done()
                    chunk, size, rows, own = chunk + 1, 0, [], {END: 0}
        if rows:
            yield done()
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.coalesce(fold(F.col("doc_id")) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
                        text_or_empty().cast("binary").alias("text"))
            .mapInPandas(run, CHUNKS))


@dataclass
class HiddenMarkovModel:
    """Probabilities of the first state, of state after state, and of word classes by state."""

    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def initial(cls, shares: np.ndarray, states: int = STATES, seed: int = 7) -> HiddenMarkovModel:
        """States that mostly stay as they are and differ at random from the overall shares of the classes."""
        emit = shares * np.random.default_rng(seed).gamma(2.0, size=(states, len(shares)))
        move = np.full((states, states), 0.1 / max(1, states - 1))
        np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(1, keepdims=True))

    @classmethod
    def from_counts(cls, first: np.ndarray, move: np.ndarray, emit: np.ndarray, shares: np.ndarray) -> HiddenMarkovModel:
        """The likeliest model for the expected counts, with a little weight on what is usual."""
        emit = emit + 5 * shares
        move = move + 0.1
        return cls((first + 0.1) / (first + 0.1).sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))

    def log_prior(self, shares: np.ndarray) -> float:
        """What the weight on the usual adds to the log-likelihood that ``from_counts`` raises."""
        return float(0.1 * np.log(self.first).sum() + 0.1 * np.log(self.move).sum() + 5 * (np.log(self.emit) @ shares).sum())

    def log_likelihoods(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural log-probability of each sequence; ``classes`` holds them one after another."""
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        total, by_class = np.zeros(len(lengths)), np.ascontiguousarray(self.emit.T)
        now = np.broadcast_to(self.first, (len(lengths), len(self.first)))
        for t, n in enumerate(active):
            now = (now[:n] if t == 0 else now[:n] @ self.move) * by_class[classes[starts[:n] + t]]
            scale = now.sum(1)
            now = now / scale[:, None]
            total[:n] += np.log(scale)
        out = np.empty(len(lengths))
        out[order] = total
        return out

    def expected_counts(self, grid: np.ndarray, real: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, ...]:
        """Baum-Welch counts (first, move, emit) over stretches as rows of ``grid``, and their log-likelihood.

        ``real`` marks the tokens among the padding at the ends of rows, ``opening``
        the rows that begin a text.
        """
        n, length = grid.shape
        states, classes = self.emit.shape
        emit, at, on = np.append(self.emit, np.ones((states, 1)), 1), np.where(real, grid, classes).T, real.T
        # states come before rows, so that sums over states run along whole rows
        ahead, scale = np.empty((length, states, n)), np.empty((length, n))
        now = np.where(opening, self.first[:, None], 1 / states)
        for t in range(length):
            now = (now if t == 0 else self.move.T @ now) * emit.take(at[t], 1)
            scale[t] = now.sum(0)
            now = np.divide(now, scale[t], out=ahead[t])
        move, back = np.zeros_like(self.move), np.ones((states, n))
        for t in range(length - 1, -1, -1):
            later = emit.take(at[t], 1) * back / scale[t]
            ahead[t] *= back
            if t:
                move += ahead[t - 1] @ (later * on[t]).T
                back = self.move @ later
        seen = at[on]
        emit = np.stack([np.bincount(seen, ahead[:, k][on], classes) for k in range(states)])
        return ahead[0][:, opening].sum(1), self.move * move, emit, float(np.log(scale).sum())


def _pieces(chunk) -> tuple[np.ndarray, ...]:
    """The classes of the chunk's tokens, and row, number in the text, begin and size of each stretch to train on."""
    classes = np.frombuffer(chunk.classes, np.uint16)[np.frombuffer(chunk.tokens, np.int32)]
    lengths, held = np.asarray(chunk.lengths, np.int64), np.asarray(chunk.held_out, bool)
    starts = np.cumsum(lengths) - lengths
    pieces = np.where(held, 0, -(-lengths // STRETCH))
    row = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return classes, row, number, starts[row] + number * STRETCH, np.minimum(STRETCH, lengths[row] - number * STRETCH)


def _stretches(chunk) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The chunk's training texts as grids of classes, each of up to 1,000 stretches of similar length."""
    classes, _, number, begin, size = _pieces(chunk)
    order = np.argsort(size, kind="stable")
    for k in range(0, len(order), 1000):
        own = order[k:k + 1000]
        step = np.arange(size[own].max())
        real = step < size[own][:, None]
        yield classes[np.where(real, begin[own][:, None] + step, 0)], real, number[own] == 0


def _full_pass(chunks: DataFrame, model: HiddenMarkovModel, shares: np.ndarray) -> tuple[HiddenMarkovModel, float]:
    """One Baum-Welch step over all training texts, and the log-likelihood before it."""
    states, classes = model.emit.shape
    ends = np.cumsum([states, states * states, states * classes])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ends[-1] + 1)
        for x in batches:
            for chunk in x.itertuples():
                for grid, real, opening in _stretches(chunk):
                    total += np.concatenate([np.ravel(c) for c in model.expected_counts(grid, real, opening)])
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "n": total[at]})
    rows = (chunks.select("held_out", "lengths", "tokens", "classes").mapInPandas(count, "at bigint, n double")
            .groupBy("at").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(ends[-1] + 1)
    total[rows["at"]] = rows["n"]
    first, move, emit, likelihood = np.split(total, ends)
    return (HiddenMarkovModel.from_counts(first, move.reshape(states, -1), emit.reshape(states, -1), shares),
            float(likelihood[0]) + model.log_prior(shares))


def _sample(chunks: DataFrame, size: int = SAMPLE_STRETCHES) -> pd.DataFrame:
    """About ``size`` stretches (key, row, opening) of all training texts, or all if there are fewer.

    A hash of the document, the place in it and the words decides, so the sample is
    the same however the texts are dealt to partitions.  Repeated rows count once.
    """
    n = (chunks.selectExpr("inline(arrays_zip(lengths, held_out))").where("not held_out")
         .agg(F.sum(F.ceil(F.col("lengths") / STRETCH))).first()[0])
    below = min(1.0, size / max(1, n or 0)) * 2.0 ** 64

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            for chunk in x.itertuples():
                classes, row, number, begin, length = _pieces(chunk)
                out = []
                for r, k, a, n in zip(row.tolist(), number.tolist(), begin.tolist(), length.tolist(), strict=True):
                    doc_id = chunk.doc_ids[r]
                    name = f"{'' if pd.isna(doc_id) else int(doc_id)} {k} ".encode()
                    key = xxh64_intdigest(name + classes[a:a + n].tobytes())
                    if key < below:
                        out.append((key - 2 ** 63, classes[a:a + n].astype(np.int32), k == 0))
                yield pd.DataFrame(out, columns=["key", "row", "opening"])
    return (chunks.select("doc_ids", "held_out", "lengths", "tokens", "classes")
            .mapInPandas(pick, "key bigint, row array<int>, opening boolean")
            .dropDuplicates(["key"]).toPandas().sort_values("key", ignore_index=True))


def _settled(model: HiddenMarkovModel, step: Callable[[HiddenMarkovModel], tuple[HiddenMarkovModel, float]]) -> HiddenMarkovModel:
    """The model after as many steps as raise the likelihood; a step also returns the one before it."""
    before = -np.inf
    while True:
        model, likelihood = step(model)
        if likelihood - before <= LEAST_GAIN * abs(likelihood):
            return model
        before = likelihood


def _first_model(chunks: DataFrame, shares: np.ndarray, states: int) -> HiddenMarkovModel:
    """A model trained on a bounded sample."""
    rows = _sample(chunks)
    model = HiddenMarkovModel.initial(shares, states)
    if rows.empty:
        return model
    size, opening = rows["row"].map(len).to_numpy(), rows["opening"].to_numpy(bool)
    real = np.arange(size.max()) < size[:, None]
    grid = np.zeros(real.shape, np.int64)
    grid[real] = np.concatenate(rows["row"].tolist())

    def step(now: HiddenMarkovModel) -> tuple[HiddenMarkovModel, float]:
        *counts, likelihood = now.expected_counts(grid, real, opening)
        return HiddenMarkovModel.from_counts(*counts, shares), likelihood + now.log_prior(shares)
    return _settled(model, step)


def text_likelihoods(docs: DataFrame, states: int = STATES, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), one per row of ``docs``.

    Scores are log10 probabilities of whole texts.  ``base_score`` takes each token
    by its training count alone, ``score`` is the model's.  Fold 1 is held out of all
    training.  A null text counts as empty and has only the token for its end.
    """
    chunks = saved(numbered(docs, chunk_bytes), "numbered-texts")

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            for c in x.itertuples():
                words = np.frombuffer(c.words, np.uint64).view(np.int64)
                yield pd.DataFrame({"chunk": c.chunk, "at": np.arange(len(words)), "word": words,
                                    "class": np.frombuffer(c.classes, np.uint16), "n": np.frombuffer(c.counts, np.int32)})
    local = chunks.select("chunk", "words", "classes", "counts").mapInPandas(
        listed, "chunk bigint, at int, word bigint, class int, n bigint")
    # a word has at most one row for each chunk, so its rows fit one window
    counts = saved(local.selectExpr("chunk", "at", "class", "sum(n) over (partition by word) as n",
                                    "row_number() over (partition by word order by chunk) = 1 as first"), "word-counts")
    by_class = (counts.where("first and n > 0").groupBy("class")
                .agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas())
    tokens, distinct = (np.bincount(by_class["class"], by_class[c], CLASSES) for c in ("n", "words"))
    n, v = int(tokens.sum()), int(distinct.sum())
    within = tokens + 0.5 * (distinct + 1)
    shares = within / within.sum()
    model = _settled(_first_model(chunks, shares, states), lambda now: _full_pass(chunks, now, shares))

    def score(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        out = []
        for c in texts.itertuples():
            count = np.zeros(len(c.classes) // 2)
            count[words["at"]] = words["n"]
            own, at = np.frombuffer(c.classes, np.uint16), np.frombuffer(c.tokens, np.int32)
            lengths = np.asarray(c.lengths, np.int64)
            starts = np.cumsum(lengths) - lengths
            base = np.log10((count + 0.5) / (n + 0.5 * (v + 1)))
            inner = np.log10((count + 0.5) / within[own])
            out.append(pd.DataFrame({
                "doc_id": pd.array([None if pd.isna(i) else int(i) for i in c.doc_ids], "Int64"), "held_out": c.held_out,
                "n_tokens": lengths, "n_known": np.add.reduceat((count > 0)[at].astype(np.int64), starts),
                "train_tokens": n, "base_score": np.add.reduceat(base[at], starts),
                "score": np.add.reduceat(inner[at], starts) + model.log_likelihoods(own[at], lengths) / LN10}))
        return pd.concat(out)
    return (chunks.select("chunk", "doc_ids", "held_out", "lengths", "tokens", "classes").groupBy("chunk")
            .cogroup(counts.select("chunk", "at", "n").groupBy("chunk"))
            .applyInPandas(score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                  "train_tokens bigint, base_score double, score double"))


def text_likelihoods_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likelihoods of all documents."""
    return text_likelihoods(read(spark, base_dir, "documents"))
