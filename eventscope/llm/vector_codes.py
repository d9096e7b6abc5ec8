"""Short codes for vectors: one codebook for each part of a vector, searched with pivots.

Vectors become integers and are cut into equal parts.  Each part position has a small
codebook, refined in rounds: every part goes to its nearest entry, and each entry moves
to the mean of its parts.  The distances from every part to a few fixed pivots are
computed once and saved.  By the triangle inequality, the distance between a pivot and
an entry then bounds how near the entry can be to a part, so entries are tried nearest
bound first and most are never compared.  All comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, saved

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: A component x becomes the integer floor(SCALE * x).
SCALE = 4096
#: Fixed points of each part position whose distances to all parts are kept.
PIVOTS = 4


@dataclass
class Codebooks:
    """``entries`` has the shape (parts, entries, components of a part); ``pivots`` likewise."""

    entries: np.ndarray
    pivots: np.ndarray

    def sha256(self) -> str:
        """Digest of all entries' components in order, as decimals joined by commas."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def integer_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors as integers, cut into parts; components are kept so small that squared distances fit 64 bits."""
    v = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, parts))
    if v.shape[1] % parts or len(vectors) and pc.min_max(pc.list_value_length(vectors))["min"].as_py() != v.shape[1]:
        raise ValueError(f"all vectors must have the same number of components, a multiple of {parts}")
    most = np.floor(np.sqrt(2.0 ** 61 / v.shape[1]) / 2)
    return np.clip(np.floor(v * SCALE), -most, most).astype(np.int64).reshape(len(v), parts, v.shape[1] // parts)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the rows of ``a`` and those of ``b``, rounded."""
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(2).astype(float))


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the points, each as far as possible from those before it."""
    chosen = [0]
    while len(chosen) < min(count, len(points)):
        chosen.append(int(distances(points, points[chosen]).min(1).argmax()))
    return points[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part its nearest entry, the first of equals, and the squared distance to it."""
    entry_to_pivots = distances(entries, pivots)
    # a little less than the exact bound, so that rounding never rules out an entry
    bound = np.max(np.abs(to_pivots[:, None] - entry_to_pivots) - 1e-12 * (to_pivots[:, None] + entry_to_pivots), 2)
    bound = np.maximum(0, bound) ** 2
    order = np.argsort(bound, 1)
    best, at = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    left = np.arange(len(parts))
    for turn in range(len(entries)):
        entry = order[left, turn]
        possible = bound[left, entry] <= best[left]
        left, entry = left[possible], entry[possible]
        if not len(left):
            break
        far = ((parts[left] - entries[entry]) ** 2).sum(1)
        better = (far < best[left]) | (far == best[left]) & (entry < at[left])
        best[left[better]], at[left[better]] = far[better], entry[better]
    return at, best


def _assigned(rows: pa.RecordBatch, books: Codebooks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of a batch, the entry of each and its squared distance; part positions are columns."""
    count, _, width = books.entries.shape
    parts = np.frombuffer(b"".join(rows["parts"].to_pylist()), np.int64).reshape(-1, count, width)
    to_pivots = np.frombuffer(b"".join(rows["to_pivots"].to_pylist())).reshape(-1, count, books.pivots.shape[1])
    found = [nearest(parts[:, p], to_pivots[:, p], books.entries[p], books.pivots[p]) for p in range(count)]
    return parts, np.stack([at for at, _ in found], 1), np.stack([far for _, far in found], 1)


def _refined(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry moved to the floored mean of the parts nearest to it; entries without parts stay."""
    count, entries, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last place of each entry's row is the number of its parts
        total = np.zeros((count * entries, width + 1), np.int64)
        for x in batches:
            parts, at, _ = _assigned(x, books)
            entry = (at + np.arange(count) * entries).ravel()
            np.add.at(total, entry, np.concatenate([parts, np.ones((*at.shape, 1), np.int64)], 2).reshape(-1, width + 1))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": place, "n": total.ravel()[place]})
    sums = (rows.select("parts", "to_pivots").mapInArrow(add_up, "place bigint, n bigint")
            .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(count * entries * (width + 1), np.int64)
    total[sums["place"]] = sums["n"]
    total = total.reshape(count, entries, width + 1)
    parts, used = total[..., :-1], total[..., -1:]
    return Codebooks(np.where(used > 0, parts // np.maximum(1, used), books.entries), books.pivots)


def encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
           keep: tuple[str, ...] = ()) -> tuple[DataFrame, Codebooks]:
    """Rows (vec_id, *keep, code, error) and the codebooks that the codes refer to.

    ``vectors`` has the columns vec_id and embedding, and those named in ``keep``.
    ``code`` holds one byte for each part: the number of its entry.  ``error`` is the
    squared distance between the integer vector and its entries.  Rows whose vector is
    null or empty, or holds a null or non-finite component, are left out; repeated rows
    each count.  The codebooks start from the vectors with the smallest ids, rows
    without an id last; fewer rows than ``entries`` give smaller codebooks.  All vectors
    must have the same length, a multiple of ``parts``.  Components beyond some
    twenty thousand (for 64 of them) count as that much.
    """
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), *keep,
                             F.col("embedding").cast("array<double>").alias("vector"))
              .where((F.size("vector") > 0) & ~broken))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = integer_parts(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), parts).transpose(1, 0, 2)
    books = Codebooks(start, np.stack([spread_out(p, PIVOTS) for p in start]) if first else start)

    others = usable.drop("vector").columns

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            own = integer_parts(x["vector"], parts)
            far = np.stack([distances(own[:, p], books.pivots[p]) for p in range(parts)], 1)
            yield pa.RecordBatch.from_arrays([*map(x.column, others), [v.tobytes() for v in own], [d.tobytes() for d in far]],
                                             [*others, "parts", "to_pivots"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            _, at, far = _assigned(x, final)
            yield pa.RecordBatch.from_arrays([*map(x.column, others), [c.tobytes() for c in at.astype(np.uint8)], far.sum(1)],
                                             [*others, "code", "error"])
    rows = saved(usable.mapInArrow(measure, usable.drop("vector").schema.add("parts", "binary").add("to_pivots", "binary")),
                 "vector-parts")
    final = books
    for _ in range(rounds if first else 0):
        final = _refined(rows, final)
    return rows.mapInArrow(name, usable.drop("vector").schema.add("code", "binary").add("error", "long")), final


def vector_codes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors and those of all vectors with the same label."""
    coded, books = encode(read(spark, base_dir, "embeddings"), keep=("label",))
    coded = saved(coded, "vector-codes")
    by_label = saved(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(books.sha256()).alias("codebooks_sha256"))
