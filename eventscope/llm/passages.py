"""Removal of passages that occur more than once, found over a difference cover.

A difference cover is a set of places modulo some period such that any two places
come to lie in the set after the same step to the right.  It is therefore enough to
sort the names of strings at the places of the cover: wherever two passages are
equal, they hold equal strings at two such places.  Short strings show where
repeated passages can be, and long ones settle their inner parts.  Only the places
left near their ends are named one by one, together with one copy of each settled
part that can hold the same passages.  Spark sorts the names, and equal neighbours
are repeats.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, saved, text_or_empty

PASSAGE_BYTES = 400
#: Bytes of text that one task names together.
CHUNK_BYTES = 3 << 20
ROUNDS = 4
STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache
def difference_cover(limit: int) -> tuple[int, np.ndarray]:
    """The largest period up to ``limit`` with a perfect difference set, and that set.

    For a prime q, the powers of a generator of the field with q^3 elements whose
    last coordinate is zero form such a set modulo q^2 + q + 1 (Singer's theorem).
    """
    q = max(p for p in range(2, max(3, int(limit ** 0.5) + 1))
            if all(p % k for k in range(2, p)) and (p * p + p + 1 <= limit or p == 2))
    period = q * q + q + 1
    for a, b, c in np.ndindex(q, q, q):
        x, places, seen = (1, 0, 0), [], 0
        while True:
            if x[2] == 0:
                places.append(seen)
            # times t, where t^3 = a t^2 + b t + c
            x = (x[2] * c % q, (x[0] + x[2] * b) % q, (x[1] + x[2] * a) % q)
            seen += 1
            if x == (1, 0, 0) or seen == q ** 3:
                break
        if seen == q ** 3 - 1:
            return period, np.unique(np.array(places) % period)
    raise ValueError("no generator")


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2^64."""
    both = []
    for step in (STEP, STEP_BACK):
        powers = np.full(count, step)
        powers[:1] = 1
        both.append(np.multiply.accumulate(powers, out=powers))
    return both[0], both[1]


def _runs(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places are within ``length`` places from one of the distinct starts on."""
    edge = np.zeros(size, np.int32)
    edge[starts] += 1
    stops = starts + length
    edge[stops[stops < size]] -= 1
    return np.cumsum(edge, out=edge) > 0


class Chunk:
    """Texts laid end to end, with what is known of their repeated passages."""

    def __init__(self, text: bytes, lengths: np.ndarray, passage: int) -> None:
        self.text, self.lengths, self.passage = np.frombuffer(text, np.uint8), lengths, passage
        self.ends = np.repeat(np.cumsum(lengths).astype(np.int32), lengths)
        # rounded up, so that chunks of about the same size share the powers
        ahead, self.back = _powers(-(-len(self.text) // CHUNK_BYTES) * CHUNK_BYTES)
        self.total = np.zeros(len(self.text) + 1, np.uint64)
        np.cumsum(VALUES[self.text] * ahead[:len(self.text)], out=self.total[1:])
        self.room = np.arange(passage, passage + len(self.text), dtype=np.int32) <= self.ends
        self.period, self.cover = difference_cover(passage // 2)

    def _names(self, at: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit name for each string of ``length`` bytes at the places ``at``."""
        name = (self.total[at + length] - self.total[at]) * self.back[at]
        name ^= name >> np.uint64(31)
        return (name * STEP).view(np.int64)

    def _before(self, places: np.ndarray) -> np.ndarray:
        """Which places have one of the given ones less than a period ahead, or are one."""
        return _runs(len(self.text) - 1 - places[::-1], self.period, len(self.text))[::-1]

    def _after(self, places: np.ndarray) -> np.ndarray:
        """Which places have one of the given ones less than a period behind, or are one."""
        return _runs(places, self.period, len(self.text))

    def question(self, known: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The places to name next, the number of each one's name, the distinct names and their weights.

        Names whose weights sum to 2 or more over all chunks are answered.
        """
        size, passage, period = len(self.text), self.passage, self.period
        short, weight = passage - period + 1, None
        if not known:
            at, length = (np.arange(0, size, period)[:, None] + self.cover).ravel(), short
            at = at[at < size]
        elif len(known) == 1:
            at, length = known[0], passage + period - 1
        else:
            unsettled = self._before(known[0]) & ~self._after(known[1]) & self.room
            if len(known) == 2:
                at, length = known[0], short
                weight = 2 * self._after(np.flatnonzero(unsettled))[at]
            else:
                at, length = np.flatnonzero(unsettled | self._after(self.first_long) & self._before(known[2])), passage
        fits = at + length <= self.ends[at]
        names, number = np.unique(self._names(at[fits], length), return_inverse=True)
        weights = np.bincount(number, None if weight is None else weight[fits], len(names))
        return at[fits], number, names, np.minimum(weights, 2).astype(np.int64)

    def replay(self, answers: pd.DataFrame, rounds: int) -> list[np.ndarray]:
        """The places that each earlier round answered, from the numbers of their names."""
        known: list[np.ndarray] = []
        for k in range(rounds):
            at, number, names, _ = self.question(known)
            own = answers[answers["round"] == k]
            hit, first = np.zeros(len(names), bool), np.zeros(len(names), bool)
            hit[own["number"]] = True
            known.append(at[hit[number]])
            if k == 1:
                first[own["number"][own["first"]]] = True
                self.first_long = np.sort(at[np.unique(number, return_index=True)[1][first]])
        return known

    def repeated(self, known: list[np.ndarray]) -> np.ndarray:
        """Which bytes lie in a repeated passage."""
        starts = self._after(known[1])
        starts[known[3]] = True
        return _runs(np.flatnonzero(starts), self.passage, len(self.text))


def _chunked(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Texts gathered in chunks, kept as a table bucketed by chunk so that it is not shuffled again."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def done() -> pd.DataFrame:
            return pd.DataFrame({"chunk": [chunk], "doc_ids": [ids], "lengths": [[len(t) for t in texts]],
                                 "text": [b"".join(texts)]})
        for x in batches:
            for doc_id, text in zip(x["doc_id"].astype("Int64"), x["text"], strict=True):
                if texts and size + len(text) > chunk_bytes:
                    yield done()
                    chunk, ids, texts, size = chunk + 1, [], [], 0
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(text)
                size += len(text)
        if texts:
            yield done()
    spark = docs.sparkSession
    name = f"text_chunks_{uuid.uuid4().hex}"
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().cast("binary").alias("text"))
     .mapInPandas(gather, "chunk bigint, doc_ids array<bigint>, lengths array<bigint>, text binary")
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "chunk").format("parquet").saveAsTable(name))
    return spark.table(name)


def without_repeats(docs: DataFrame, passage: int = PASSAGE_BYTES, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows (doc_id, n_bytes, n_removed, n_spans, kept), one per row of ``docs``.

    Texts are UTF-8 bytes, and a null text is empty.  Every byte within a string of
    ``passage`` bytes that starts anywhere else too is removed, all occurrences
    alike; ``kept`` is what is left.  Strings do not cross texts.  Overlapping
    occurrences count, and a repeated row is a repeat like any other.
    """
    if passage < 14:
        raise ValueError("passages must have 14 bytes or more")
    chunks = _chunked(docs, chunk_bytes)
    answers = chunks.sparkSession.createDataFrame([], "chunk bigint, number int, first boolean, round int")

    def asked(chunk: Chunk, at: int, answers: pd.DataFrame, rounds: int) -> pd.DataFrame:
        *_, names, weights = chunk.question(chunk.replay(answers, rounds))
        return pd.DataFrame({"chunk": at, "number": np.arange(len(names)), "name": names, "n": weights})

    def opened(r) -> Chunk:
        return Chunk(r.text, np.asarray(r.lengths, np.int64), passage)

    def ask(rounds: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        return lambda texts, known: pd.concat(
            [asked(opened(r), r.chunk, known, rounds) for r in texts.itertuples()]
            or [pd.DataFrame({"chunk": [], "number": [], "name": [], "n": []}, dtype="int64")])

    for k in range(ROUNDS):
        names = (chunks.select("chunk", "lengths", "text").groupBy("chunk").cogroup(answers.groupBy("chunk"))
                 .applyInPandas(ask(k), "chunk bigint, number int, name bigint, n int"))
        # each chunk has one row for a name, however often the name occurs in it
        new = saved(names.selectExpr("chunk", "number", "sum(n) over (partition by name) as n",
                                     "chunk = min(chunk) over (partition by name) as first").where("n > 1")
                    .select("chunk", "number", "first", F.lit(k).alias("round")), "repeated-names")
        answers = answers.union(new) if k else new

    def finish(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in texts.itertuples():
            chunk = opened(r)
            gone = chunk.repeated(chunk.replay(known, ROUNDS))
            for doc_id, end, n in zip(r.doc_ids, np.cumsum(chunk.lengths), chunk.lengths, strict=True):
                own = gone[end - n:end]
                out.append((None if pd.isna(doc_id) else int(doc_id), n, own.sum(),
                            (np.diff(own.astype(np.int8), prepend=0) == 1).sum(), chunk.text[end - n:end][~own].tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})
    return (chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInPandas(finish, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def without_repeats_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of all documents without their repeated passages of 400 bytes."""
    return without_repeats(read(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
