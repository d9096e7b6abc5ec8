"""Quality of texts by a generalised additive model with pairwise interactions.

Each feature's values fall into bins, and every bin has a weight.  Boosting goes
round the features, one shallow tree at a time, and adds each tree to its feature's
table of weights; then it does the same for the pairs of features that explain
most of what is left.  A score is a sum of table entries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import fold, labelled_sample, read, saved, text_or_empty

#: Labelled rows to fit the model on, at most.
MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3
FEATURES = ("bytes", "words", "word_length", "unique_words", "common_word", "upper", "lower", "digits", "inner_marks",
            "sentence_marks", "symbols", "beyond_ascii", "white", "lines", "unique_lines", "marked_words")


def _bytes(chars: str) -> np.ndarray:
    return np.frombuffer(chars.encode(), np.uint8)


SENTENCE_MARKS, INNER_MARKS = _bytes(".!?"), _bytes(",;:'\"()-")
SYMBOLS = np.array([c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".!?,;:'\"()-"])


def features(text: bytes) -> list[float]:
    """The text's figures in the order of FEATURES; shares are of its bytes, words or lines."""
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = Counter(text.split()), [x for x in text.split(b"\n") if x]
    n, w = max(1, len(text)), max(1, words.total())
    marked = sum(k for x, k in words.items() if not (x[-1:].isalnum() or x[-1] > 127 or x[-1:] in b".,"))
    return [np.log1p(len(text)), np.log1p(words.total()), sum(len(x) * k for x, k in words.items()) / w,
            len(words) / w, max(words.values(), default=0) / w, count[65:91].sum() / n, count[97:123].sum() / n,
            count[48:58].sum() / n, count[INNER_MARKS].sum() / n, count[SENTENCE_MARKS].sum() / n,
            count[SYMBOLS].sum() / n, count[128:].sum() / n, (count[32] + count[9:14].sum()) / n,
            np.log1p(len(lines)), len(set(lines)) / max(1, len(lines)), marked / w]


def text_features(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, features array<double>), one per row of ``docs``; a null text is empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            yield pd.DataFrame({"doc_id": x["doc_id"], "features": [features(t) for t in x["text"]]})
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().cast("binary").alias("text"))
            .mapInPandas(run, "doc_id bigint, features array<double>"))


@dataclass
class AdditiveModel:
    """Weights by bin for single features and for pairs of them."""

    intercept: float
    edges: list[np.ndarray]
    single: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for k, (edges, table) in enumerate(zip(self.edges, self.single, strict=True)):
            total += table[np.searchsorted(edges, x[:, k], "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i], "right"),
                           np.searchsorted(self.coarse[j], x[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _leaf(g: np.ndarray | float, h: np.ndarray | float) -> np.ndarray | float:
    return g / (h + 1.0)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _split(g: np.ndarray, h: np.ndarray) -> int:
    """The cut of a feature's bins that explains most, 0 if there is none."""
    if len(g) < 2:
        return 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    return int(np.argmax(_gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h))) + 1


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A value for each bin from a tree of ``depth`` levels of cuts."""
    cut = _split(g, h) if depth else 0
    if not cut:
        return np.full(len(g), _leaf(g.sum(), h.sum()))
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Values for each pair of bins: a cut of the first feature, then one of the second on either side."""
    cut, out, gain = _split(g.sum(1), h.sum(1)), np.zeros_like(g), 0.0
    for rows in (slice(0, cut), slice(cut, None)):
        gs, hs = g[rows].sum(0), h[rows].sum(0)
        across = _split(gs, hs)
        for cols in (slice(0, across), slice(across, None)):
            out[rows, cols] = _leaf(gs[cols].sum(), hs[cols].sum())
            gain += float(_gain(gs[cols].sum(), hs[cols].sum()))
    return out, gain


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 300, pair_rounds: int = 100, pairs: int = 6,
        rate: float = 0.1, bins: int = 32, pair_bins: int = 8) -> AdditiveModel:
    """Fit the tables to features ``x`` and labels ``y``; with no or one kind of label the score is constant."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    width = x.shape[1]
    if len(np.unique(y)) < 2:
        return AdditiveModel(base, [np.zeros(0)] * width, [np.zeros(1)] * width, [], {})
    edges, coarse = ([_edges(x[:, k], b) for k in range(width)] for b in (bins, pair_bins))
    at = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(edges)]
    single = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(y), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k in range(width):
            g, h = (np.bincount(at[k], v, len(single[k])) for v in slopes())
            step = rate * _tree(g, h)
            single[k] += step
            total += step[at[k]]
    low = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(coarse)]

    def pair_step(i: int, j: int) -> tuple[np.ndarray, float]:
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        return _pair_tree(*(np.bincount(low[i] * shape[1] + low[j], v, shape[0] * shape[1]).reshape(shape)
                            for v in slopes()))

    best = sorted(combinations(range(width), 2), key=lambda ij: -pair_step(*ij)[1])[:pairs]
    tables = {(i, j): np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1)) for i, j in best}
    for _ in range(pair_rounds):
        for i, j in best:
            step = rate * pair_step(i, j)[0]
            tables[i, j] += step
            total += step[low[i], low[j]]
    return AdditiveModel(base, edges, single, coarse, tables)


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = THRESHOLD,
                   max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Rows (doc_id, held_out, score, predicted), one per row of ``docs``.

    The model learns from at most ``max_training_rows`` labelled rows outside of
    fold 0 and sees nothing but the texts.  Null and empty texts are scored like
    any others.  Without labels every score is 0.5.
    """
    known = saved(text_features(docs), "text-features")
    rows = (known.join(F.broadcast(labelled_sample(labels, label, max_training_rows)), "doc_id")
            .select("features", "label").toPandas())
    x = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    model = fit(x, rows["label"].to_numpy(float))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": model.predict(np.array(b["features"].tolist(), float))
                                if len(b) else np.zeros(0)})
    return known.mapInPandas(run, "doc_id bigint, score double").select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
