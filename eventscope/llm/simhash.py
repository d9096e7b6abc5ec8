"""Near-duplicate detection by SimHash fingerprints.

Every text gets one 64-bit fingerprint.  Two fingerprints that differ in at most
``max_bits`` bits agree on at least ``blocks - max_bits`` whole blocks when the
64 bits are cut into ``blocks`` blocks, so each choice of that many blocks is a
join key and close pairs always meet under one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import components
from .tables import read, saved, text_or_empty

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 6
#: Fingerprints under one key that are compared in one task, at most twice this.
CHUNK = 1024
SLICE = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """The SimHash of one UTF-8 text, as a signed 64-bit integer.

    A-Z are lower-cased and words are runs without ASCII white space.  A bit is
    set if more than half of the shingle hashes have it.  A text of fewer words
    has one shingle, a text without words the fingerprint 0.
    """
    w = text.lower().split()
    if not w:
        return 0
    n = max(1, len(w) - words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SLICE):
        part = w[start:min(n, start + SLICE) + words - 1]
        shingles = (map(b" ".join, zip(*(part[k:] for k in range(words)), strict=False))
                    if len(w) >= words else [b" ".join(part)])
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, fp bigint), one per row of ``docs``; a null text is empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            yield pd.DataFrame({"doc_id": x["doc_id"],
                                "fp": [fingerprint(t, words) for t in x["text"]]})
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        text_or_empty().cast("binary").alias("text"))
            .mapInPandas(run, "doc_id bigint, fp bigint"))


def _masks(blocks: int, max_bits: int) -> list[int]:
    """Signed 64-bit masks, one per choice of blocks that a close pair can share."""
    edges = [round(k * 64 / blocks) for k in range(blocks + 1)]
    whole = [((1 << edges[k + 1]) - (1 << edges[k])) for k in range(blocks)]
    sums = [sum(c) for c in combinations(whole, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in sums]


def _spanning_links(group: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever close pairs in ``group`` connect, at most one per member."""
    bits = group.view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits
    root = np.arange(len(group))
    while True:
        new = np.where(near, root[None, :], len(group)).min(axis=1)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return [(int(group[i]), int(group[r])) for i, r in enumerate(root) if i != r]


def close_links(fps: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS,
                chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs within ``max_bits`` do.

    ``fps`` holds distinct fingerprints in column ``fp``.  A key with many
    fingerprints is dealt into chunks, and every pair of its chunks is a row of
    its own, so that no task holds more than two chunks and no pair is missed.
    Of the close pairs in a row only a spanning forest is returned.
    """
    keys = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("part"))
                     for k, m in enumerate(_masks(blocks, max_bits))])
    keyed = fps.select("fp", F.explode(keys).alias("key")).select("fp", "key.mask", "key.part")
    shared = keyed.groupBy("mask", "part").count().where("count > 1")
    dealt = (keyed.join(shared, ["mask", "part"])
             .withColumn("chunks", F.ceil(F.col("count") / chunk).cast("int"))
             .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .groupBy("mask", "part", F.least("own", "other").alias("lo"),
                      F.greatest("own", "other").alias("hi"))
             .agg(F.collect_list("fp").alias("group")).where(F.size("group") > 1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            found = [link for g in x["group"] for link in _spanning_links(np.asarray(g, np.int64), max_bits)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return dealt.select("group").mapInPandas(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    blocks: int = BLOCKS) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one per row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links between
    fingerprints at ``max_bits`` or fewer differing bits, the row's own included.
    Texts without words share the fingerprint 0 and link like any others.  A
    null doc_id gets a component like any other but never names one, unless the
    component has no other id.  Other columns are ignored.
    """
    marked = saved(fingerprints(docs, words), "fingerprints")
    distinct = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(close_links(distinct.select("fp"), max_bits, blocks))
    placed = (distinct.join(roots, distinct["fp"] == roots["node"], "left")
              .select("fp", "first_id", F.coalesce("component", "fp").alias("root")))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (marked.join(placed.join(named, "root").select("fp", "component_id"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def near_duplicates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read(spark, base_dir, "documents"))
