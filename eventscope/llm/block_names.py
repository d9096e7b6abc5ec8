"""Exact duplicates by naming blocks of text.

Each text is cut into blocks of a fixed number of bytes.  The distinct blocks are
sorted and get their positions as names, then adjacent pairs of names are sorted
and named in turn, until one name stands for the whole text.  Equal names mean
equal texts: hashes only order the blocks and spread them over tasks, and where
two different blocks share a hash, the blocks themselves decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, saved, text_or_empty

BLOCK_BYTES = 4096


def _block_hash(block: Column) -> Column:
    return F.xxhash64(block)


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the key columns by ``name``, the key's number in sorted order."""
    names = saved(rows.select(*keys).distinct().repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("name", F.monotonically_increasing_id()), "names")
    same = [rows[k].eqNullSafe(names[k]) for k in keys]
    on = same[0]
    for s in same[1:]:
        on = on & s
    return rows.join(names, on).select("doc_id", "text_sha256", "pos", "blocks", names["name"])


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES, block_hash=_block_hash) -> DataFrame:
    """Rows (doc_id, text_sha256, level, name); equal (level, name) means equal texts.

    Null texts count as empty.  Rows that repeat both the id and the text are one
    document; null ids are kept.
    """
    raw = F.col("text").cast("binary")
    blocks = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    ).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.greatest(F.ceil(F.octet_length("text") / block_bytes).cast("int"), F.lit(1)).alias("blocks"),
        raw.alias("raw"),
    ).select(
        "doc_id", "text_sha256", "blocks",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                                 lambda k: F.substring(F.col("raw"), k * block_bytes + 1, F.lit(block_bytes))))
        .alias("pos", "block"),
    ).withColumn("hash", block_hash(F.col("block")))
    clashes = saved(blocks.groupBy("hash").agg(F.min("block").alias("lo"), F.max("block").alias("hi"))
                    .where("lo <> hi").select("hash", F.lit(True).alias("clash")), "clashes")
    now = saved(_named(
        blocks.join(clashes, "hash", "left")
        .select("doc_id", "text_sha256", "pos", "blocks", "hash", F.when(F.col("clash"), F.col("block")).alias("block")),
        ["hash", "block"]), "named")
    level, done = 0, []
    while True:
        done.append(now.where("blocks = 1").select("doc_id", "text_sha256", F.lit(level).alias("level"), "name"))
        rest = now.where("blocks > 1")
        if rest.isEmpty():
            break
        pairs = (rest.groupBy("doc_id", "text_sha256", F.expr("pos div 2").cast("int").alias("pos"),
                              F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"))
                 .agg(F.max(F.expr("if(pos % 2 = 0, name, null)")).alias("left"),
                      F.max(F.expr("if(pos % 2 = 1, name, null)")).alias("right")))
        now = saved(_named(pairs, ["left", "right"]), "named")
        level += 1
    out = done[0]
    for d in done[1:]:
        out = out.union(d)
    return out.distinct()


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: which row of its equal texts stays, and how many there are.

    Columns: doc_id, keep_id (the largest doc_id of the group), group_size, kept,
    text_sha256.  A null text equals an empty one.  Rows repeating both id and text
    count once.  Texts are compared as they are, without any normalisation.
    """
    names = saved(text_names(docs, block_bytes), "text-names")
    groups = names.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return names.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicate groups of all documents."""
    return exact_duplicates(read(spark, base_dir, "documents"))
