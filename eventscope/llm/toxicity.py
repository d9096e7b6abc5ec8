"""Toxic texts by a support vector machine with a subsequence string kernel.

Two stretches of text are alike if they share sequences of four characters, in
order but not always side by side; a shared sequence counts less the more gaps it
has, so an insult with characters put in between still resembles itself.  Landmark
words taken from labelled texts give each stretch its coordinates (Nyström's
method).  As the kernel is a sum over character sequences, the trained machine
folds into one table of weights by sequence, and a text is scored by table
lookups.  A text is as toxic as its two most toxic stretches are on average.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import fold, labelled_sample, read, text_or_empty

#: Labelled rows of each label to fit on, at most, and the bytes of text after which no more are taken.
MAX_TRAINING_ROWS, MAX_TRAINING_BYTES = 3000, 16 << 20
THRESHOLD = 0.5
#: Highest log-odds of a text that the model can say nothing about; such texts are never rejected.
UNSURE = -1.0
GAP_WEIGHT, SPAN = 0.5, 6
#: Characters in a stretch that is judged as a whole.
STRETCH = 12
LANDMARKS = 300
BLOCK = 1 << 19
#: Places of a sequence's characters after its first one, and the weight of its gaps.
PATTERNS = [((0, *rest), GAP_WEIGHT ** (rest[-1] - 3)) for rest in combinations(range(1, SPAN), 3)]
#: Characters by number below 32: letters whatever their case, then digits, marks and spaces.
CODES = np.array([c & 31 if chr(c).isalpha() else 28 if chr(c).isdigit() else 0 if chr(c).isspace() else 29
                  for c in range(256)], np.int32)


def codes(text: str) -> np.ndarray:
    c = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(c < 256, CODES[np.minimum(c, 255)], (c & 31).astype(np.int32))


def sequences(c: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each pattern of gaps: the number of the sequence that starts at each place, and its weight."""
    n = len(c) - SPAN + 1
    pairs = [None] + [(c[:-d] << 5) | c[d:] for d in range(1, SPAN)]
    for (_, a, b, last), weight in PATTERNS:
        yield (pairs[a][:n] << 10) | pairs[last - b][b:b + n], weight


def _spaced(word: str) -> np.ndarray:
    return codes(f" {word}".ljust(STRETCH + SPAN - 1))[:STRETCH + SPAN - 1]


def _sparse(c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stretch's sequences and their weights, scaled to length 1."""
    found = list(sequences(c))
    ids, at = np.unique(np.concatenate([s for s, _ in found]), return_inverse=True)
    weights = np.bincount(at, np.repeat([w for _, w in found], [len(s) for s, _ in found]))
    return ids, weights / np.linalg.norm(weights)


def _svm(x: np.ndarray, y: np.ndarray, penalty: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss, by Newton's method. y: -1 or 1."""
    x = np.hstack([x, np.ones((len(x), 1))])
    cost = penalty * np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * 100
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        on = y * (x @ w) < 1
        a = x[on] * cost[on, None]
        new = np.linalg.solve(ridge + a.T @ x[on], a.T @ y[on])
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return w[:-1], float(w[-1])


@dataclass
class ToxicityModel:
    """Weights of character sequences, and the slope and shift that turn margins into scores."""

    table: np.ndarray
    slope: float = 0.0
    shift: float = 0.0

    def margins(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Of each text the margins of its two most toxic stretches, and where the first starts."""
        best, where = np.zeros((len(texts), 2)), np.zeros(len(texts), np.int64)
        start = 0
        while start < len(texts):
            own, ends, size = [], [], 0
            while start + len(own) < len(texts) and (not own or size < BLOCK):
                own.append(codes(f" {texts[start + len(own)]}{' ' * (STRETCH + SPAN)}"))
                size += len(own[-1])
                ends.append(size)
            c = np.concatenate(own)
            worth = np.zeros(len(c) - SPAN + 1, np.float32)
            for ids, weight in sequences(c):
                worth += np.float32(weight) * self.table[ids]
            total = np.concatenate([[0], np.cumsum(worth, dtype=np.float64)])
            stretch = total[STRETCH:] - total[:-STRETCH]
            for k, (a, b) in enumerate(zip([0, *ends], ends, strict=False)):
                part = stretch[a:b - STRETCH - SPAN + 1]
                at = int(part.argmax())
                first = part[at]
                part[max(0, at - 2 * STRETCH):at + 2 * STRETCH] = -np.inf
                second = part.max()
                best[start + k], where[start + k] = (first, second if second > -np.inf else 0), at
            start += len(own)
        return best, where

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts)[0].mean(1) + self.shift, -50, 50)))


def _telling_words(texts: list[str], toxic: np.ndarray) -> tuple[list[str], list[str]]:
    """Words that mark toxic texts, most telling first, and the most usual words of the others."""
    seen = (Counter(), Counter())
    for text, y in zip(texts, toxic, strict=True):
        seen[int(y)].update({w.strip(".,!?;:") for w in text.lower().split()} - {""})
    n = max(1, (toxic == 0).sum()), max(1, (toxic == 1).sum())
    worth = {w: (k / n[1]) * np.log((k + 0.5) / n[1] / ((seen[0][w] + 0.5) / n[0])) for w, k in seen[1].items()
             if k >= 3 and k / n[1] > 10 * seen[0][w] / n[0]}
    return sorted(worth, key=lambda w: (-worth[w], w)), [w for w, _ in seen[0].most_common(LANDMARKS)]


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 5) -> ToxicityModel:
    """Learn from whole texts labelled 0 or 1.

    The first toxic examples are the telling words of toxic texts, the first clean
    ones usual words.  Each round adds the most toxic stretch of every clean text,
    and of every toxic text the stretch that stands out, then trains again.
    """
    model = ToxicityModel(np.zeros(1 << 20, np.float32))
    telling, usual = _telling_words(texts, toxic)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    model.shift = min(UNSURE, float(np.log(share / (1 - share))))
    if not telling or not usual:
        return model
    landmarks = [_sparse(_spaced(w)) for w in telling[:LANDMARKS // 2] + usual[:LANDMARKS // 2]]
    ids = np.unique(np.concatenate([i for i, _ in landmarks]))
    phi = np.zeros((len(ids), len(landmarks)))
    for k, (i, w) in enumerate(landmarks):
        phi[np.searchsorted(ids, i), k] = w
    values, vectors = np.linalg.eigh(phi.T @ phi)
    keep = values > 1e-6 * values[-1]
    to_space = phi @ (vectors[:, keep] / np.sqrt(values[keep]))
    row = np.full(1 << 20, len(ids))
    row[ids] = np.arange(len(ids))
    to_space = np.vstack([to_space, np.zeros(to_space.shape[1])])

    def place(c: np.ndarray) -> np.ndarray:
        found = [(row[s], w) for s, w in sequences(c)]
        return sum(w * to_space[s].sum(0) for s, w in found)

    x = [place(_spaced(w)) for w in telling[:2000] + usual]
    y = [1.0] * len(telling[:2000]) + [-1.0] * len(usual)
    for _ in range(rounds):
        weights, bias = _svm(np.array(x), np.array(y))
        model.table[:] = 0
        model.table[ids] = (to_space[:-1] @ weights).astype(np.float32)
        margin, where = model.margins(texts)
        for text, y1, m, at in zip(texts, toxic, margin[:, 0] + bias, where, strict=True):
            if y1 == 0 and m > -1 or y1 == 1 and m > 0:
                x.append(place(codes(f" {text}{' ' * (STRETCH + SPAN)}")[at:at + STRETCH + SPAN - 1]))
                y.append(2.0 * y1 - 1)
    margin = model.margins(texts)[0].mean(1)
    a = np.column_stack([margin, np.ones(len(margin))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2), a.T @ (toxic - p) - 1e-2 * w)
    if w[0] > 0:
        model.slope, model.shift = float(w[0]), float(w[1])
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_training_rows: int = MAX_TRAINING_ROWS,
          max_training_bytes: int = MAX_TRAINING_BYTES) -> ToxicityModel:
    """Fit on a sample of whole texts; fold 0 is held out.

    For each label at most ``max_training_rows`` texts are taken, in the order of a hash of
    their ids, until they hold ``max_training_bytes`` together.  The last one may go beyond
    that, so that a text of any length can be learned from.
    """
    sample = F.broadcast(labelled_sample(labels, label, max_training_rows, per_label=True))
    before = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
    chosen = (texts.select("doc_id", F.octet_length("text").alias("size")).join(sample, "doc_id")
              .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .where(F.col("before") < max_training_bytes).select("doc_id", "label").distinct())
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "label").toPandas()
    return fit(rows["text"].tolist(), rows["label"].to_numpy(int))


def toxicity(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function that gives a text's toxicity from 0 to 1; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))
    return lambda text: score(F.coalesce(text.cast("string"), F.lit("")))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Rows (doc_id, held_out, score, predicted), one per row of ``docs``.

    Whole texts are scored.  A model that learned nothing, for want of labelled texts of
    both kinds, gives every text the same score below 0.5, so it rejects none.
    """
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), toxicity(model)(F.col("text")).alias("score"))
            .select("doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose texts score below the threshold, with all their columns."""
    return docs.where(toxicity(model)(F.col("text")) < threshold)


def toxicity_scores_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    docs = read(spark, base_dir, "documents")
    return toxicity_scores(docs, train(docs, read(spark, base_dir, "labels")))
