"""Near-duplicate vectors by an epsilon grid order join.

Vectors of length 1 are projected on a few leading principal axes and sorted by the
grid cells they fall in there, with cells as wide as the largest distance of a link.
Runs of the sorted vectors form stretches.  Every two stretches meet in one task, to
which only those blocks of vectors are sent whose boxes come close enough to the other
stretch; the task skips runs of vectors that are provably too far apart.  A vector is
thus sent once for each stretch, and not once for each block it is compared with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import components
from .tables import read, saved

COSINE = 0.95
AXES = 8
#: Vectors that the axes are fitted on, at most.  They steer which vectors are skipped, not what is linked.
MAX_FITTED = 10_000
BLOCK, LEAF = 2048, 256
#: Vectors of a stretch, at most (a block more at the end); a task holds two.  Small tables still get some stretches, to keep all cores busy.
STRETCH, LEAST_STRETCHES = 65_536, 6
#: Links that a task holds before it merges them into groups.
HELD_LINKS = 1_000_000


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.array(rows.tolist(), float)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: np.ndarray, count: int = AXES) -> np.ndarray:
    """The leading axes of the vectors as columns."""
    values, axes = np.linalg.eigh(np.cov(vectors.T).reshape(vectors.shape[1], -1))
    return axes[:, np.argsort(-values)[:count]]


def near_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, cosine: float, reach: float,
               same: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in ``a``, in ``b``) of the linked vectors, some at a time; each pair once if both are the ``same``.

    Single precision finds the candidates, with room for its rounding, and double precision decides.
    """
    def boxes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, starts = x @ axes, np.arange(0, len(x), LEAF)
        return np.minimum.reduceat(at, starts), np.maximum.reduceat(at, starts)

    (a_lo, a_hi), (b_lo, b_hi) = boxes(a), boxes(b)
    rough_a, rough_b = a.astype(np.float32), b.astype(np.float32)
    room = np.float32(cosine - 2e-7 * (a.shape[1] + 8))
    for i in range(len(a_lo)):
        gap = np.maximum(0, np.maximum(a_lo[i] - b_hi, b_lo - a_hi[i]))
        for k in np.flatnonzero((gap * gap).sum(1) <= reach * reach):
            if same and k < i:
                continue
            s, t = i * LEAF, k * LEAF
            close = rough_a[s:s + LEAF] @ rough_b[t:t + LEAF].T >= room
            if not close.any():
                continue
            x, y = np.nonzero(close)
            if same and k == i:
                x, y = x[x < y], y[x < y]
            x, y = x + s, y + t
            few = len(x) < 4 * LEAF
            linked = (np.einsum("ij,ij->i", a[x], b[y]) if few else (a[s:s + LEAF] @ b[t:t + LEAF].T)[x - s, y - t]) >= cosine
            if linked.any():
                yield x[linked], y[linked]


def merged(group: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Groups after linking ``x`` and ``y``; a group is named by its smallest place."""
    while True:
        a, b = group[x], group[y]
        apart = a != b
        if not apart.any():
            return group
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]


def _blocks(vectors: DataFrame, axes: np.ndarray, reach: float, block: int, kind: str) -> DataFrame:
    """Sort distinct vectors by their cells and gather runs of them into rows."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            at = _unit(_matrix(x["vector"])) @ axes if len(x) else np.empty((0, axes.shape[1]))
            yield x.assign(cells=np.floor(at / reach).astype(np.int32).tolist())

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for x in batches:
            for start in range(0, len(x), block):
                part = x.iloc[start:start + block]
                v = _matrix(part["vector"])
                at = _unit(v) @ axes
                yield pd.DataFrame({
                    "block": [number], "ids": [part["id"].to_numpy()], "sizes": [part["size"].to_numpy()],
                    "vectors": [v.astype(kind).tobytes()], "lo": [at.min(0)], "hi": [at.max(0)]})
                number += 1
    fields = T.StructType([*vectors.schema.fields, T.StructField("cells", T.ArrayType(T.IntegerType()))])
    return (vectors.mapInPandas(place, fields)
            .repartitionByRange("cells", "id").sortWithinPartitions("cells", "id")
            .mapInPandas(gather, "block bigint, ids array<bigint>, sizes array<bigint>, vectors binary, "
                                 "lo array<double>, hi array<double>"))


def _dealt(blocks: DataFrame, stretches: int, rows: int, axes: int, reach: float) -> DataFrame:
    """Blocks with the number of each ``task`` that needs them: one for every two stretches, and for each with itself."""
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # a few numbers for each block; the vectors stay where they are
    start = F.coalesce(F.sum("n").over(before), F.lit(0))
    numbered = (blocks.select("block", "lo", "hi", F.size("ids").alias("n"))
                .withColumn("stretch", F.floor(start * stretches / rows).cast("int")))

    def box(end: Column, name: str) -> Column:
        return F.array(*[(F.min if name == "lo" else F.max)(end[k]) for k in range(axes)]).alias(f"b_{name}")
    others = (numbered.groupBy(F.col("stretch").alias("other"))
              .agg(box(F.col("lo"), "lo"), box(F.col("hi"), "hi")))
    gap = F.aggregate(F.arrays_zip("lo", "hi", "b_lo", "b_hi"), F.lit(0.0), lambda total, x: total + F.pow(F.greatest(
        F.lit(0.0), x["lo"] - x["b_hi"], x["b_lo"] - x["hi"]), F.lit(2.0)))
    least, most = F.least("stretch", "other"), F.greatest("stretch", "other")
    tasks = (numbered.crossJoin(F.broadcast(others)).where(gap <= reach * reach)
             .select("block", (most * (most + 1) / 2 + least).cast("int").alias("task"),
                     (F.col("stretch") > F.col("other")).alias("second"), (F.col("stretch") == F.col("other")).alias("alike")))
    return blocks.select("block", "ids", "sizes", "vectors").join(F.broadcast(tasks), "block")


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK, stretch: int = STRETCH) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept), one per row of ``vectors``.

    ``vectors`` has the columns vec_id and embedding.  Two rows are linked if their
    cosine is ``cosine`` or more, and ``component_id`` is the smallest vec_id that
    links reach.  Vectors that are null, of zero length or not finite, and rows
    without vec_id, link with nothing.  All vectors must have the same number of
    dimensions.  Equal vectors are compared once.
    """
    # single precision stays so until vectors are compared: it takes half the space
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                          F.col("embedding").cast("array<float>" if single else "array<double>").alias("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = F.coalesce(F.col("vec_id").isNotNull() & (norm > 0) & (norm < float("inf")), F.lit(False))
    classes = saved(rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("size")),
                    "distinct-vectors")
    fitted = classes.orderBy(F.xxhash64("id"), "id").limit(MAX_FITTED).select("vector").toPandas()
    alone = F.col("vec_id").alias("component_id")
    if fitted.empty:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), alone, F.lit(True).alias("kept"))
    sample = _unit(_matrix(fitted["vector"]))
    axes = principal_axes(np.vstack([sample, -sample[:1]]), min(AXES, sample.shape[1]))
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9
    kind = "f4" if single else "f8"
    blocks = saved(_blocks(classes.select("id", "size", "vector"), axes, reach, block, kind), "blocks")
    count = classes.count()
    stretches = max(LEAST_STRETCHES, -(-count // stretch))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # a partition holds the blocks of one task
        found = [r for x in batches for r in x.itertuples()]
        sides = [[r for r in found if r.second == second] for second in (False, True)]
        alike = bool(found) and found[0].alike
        if not sides[0] or not (alike or sides[1]):
            return
        ids, sizes, units = [], [], []
        for side in sides[:1] if alike else sides:
            ids.append(np.concatenate([r.ids for r in side]))
            sizes.append(np.concatenate([r.sizes for r in side]))
            units.append(_unit(np.frombuffer(b"".join(r.vectors for r in side), kind).reshape(len(ids[-1]), -1).astype(float)))
        shift = 0 if alike else len(ids[0])
        ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        links, group, held, n = np.zeros(len(ids), np.int64), np.arange(len(ids)), [], 0
        for x, y in near_pairs(units[0], units[-1], axes, cosine, reach, alike):
            y = y + shift
            np.add.at(links, x, sizes[y])
            np.add.at(links, y, sizes[x])
            held.append((x, y))
            n += len(x)
            if n > HELD_LINKS:
                group, held, n = merged(group, *map(np.concatenate, zip(*held, strict=True))), [], 0
        if held:
            group = merged(group, *map(np.concatenate, zip(*held, strict=True)))
        on = links > 0
        yield pd.DataFrame({"id": ids[on], "links": links[on], "root": ids[group[on]]})
    dealt = _dealt(blocks, stretches, count, axes.shape[1], reach)
    found = saved(dealt.repartitionById(stretches * (stretches + 1) // 2, "task")
                  .mapInPandas(join, "id bigint, links bigint, root bigint"), "vector-links")
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    placed = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(roots, F.col("id") == roots["node"], "left")
              .select("vector", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                      F.coalesce("component", "id").alias("component")))
    key = F.when(usable, F.col("vector"))
    return (rows.select("vec_id", key.alias("vector")).join(placed, "vector", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def linked_vectors_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return linked_vectors(read(spark, base_dir, "embeddings"))
