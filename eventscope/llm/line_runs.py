"""Removal of lines that many documents share, with an index of line hashes in levels.

The index holds sorted runs of line hashes, each with the number of documents that have
the line and the one that keeps it.  Documents come in batches, those with the largest
ids first.  A batch first drops, by a merge join against the runs, the lines that enough
documents are known to have: their fate is settled.  It adds the rest as a run of its own.
When a level holds several runs, they are merged into one run of the next level, so a
line's hash is rewritten only a few times however many batches come.  Runs are stored in
buckets by hash, so that neither the joins nor later batches move them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, saved, text_or_empty

#: Lines of at least so many characters, found in at least so many documents, are removed.
MIN_CHARS, MIN_DOCUMENTS = 40, 5
BATCHES = 4
#: So many runs of one level are merged into one of the next.
RUNS_PER_LEVEL = 2
#: Stands for a missing doc_id, so that rows without one count as one document before all others.
NO_ID = -(2 ** 63)
WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() is much faster, but would change other letters too
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, ascii_uppercase, ascii_lowercase))


@dataclass
class LineIndex:
    """Sorted runs of (line, documents, keep_id) in levels, as bucketed tables of this session's catalog."""

    spark: SparkSession
    min_documents: int = MIN_DOCUMENTS
    levels: list[list[str]] = field(default_factory=list)
    buckets: int = field(init=False)

    def __post_init__(self) -> None:
        self.buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def _store(self, rows: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line").saveAsTable(name))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"drop table if exists {name}")

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of (line, doc_id) whose ids are all smaller than those of earlier batches."""
        own = lines.groupBy("line").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keep_id"))
        for run in self.runs():
            settled = run.where(F.col("documents") >= self.min_documents).select("line")
            own = own.join(settled.hint("merge"), "line", "left_anti")
        self._store(own, 0)
        level = 0
        while len(self.levels[level]) == RUNS_PER_LEVEL:
            done, self.levels[level] = self.levels[level], []
            self._store(self._merged([self.spark.table(name) for name in done]), level + 1)
            self._drop(done)
            level += 1

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        """The runs as one, by merge joins in the order in which they are stored."""
        def merge(a: DataFrame, b: DataFrame) -> DataFrame:
            count = F.coalesce(a["documents"], F.lit(0)) + F.coalesce(b["documents"], F.lit(0))
            return a.hint("merge").join(b, "line", "full").select(
                "line", count.alias("documents"), F.greatest(a["keep_id"], b["keep_id"]).alias("keep_id"))
        return reduce(merge, runs)

    def repeated(self) -> DataFrame:
        """Rows (line, keep_id) of the lines that enough documents have."""
        return self._merged(self.runs()).where(F.col("documents") >= self.min_documents).select("line", "keep_id")

    def close(self) -> None:
        """Remove the index's tables."""
        for level in self.levels:
            self._drop(level)
        self.levels = []


def _repeated_lines(lines: DataFrame, min_documents: int, batches: int) -> DataFrame:
    """Rows (line, keep_id), from lines (line, doc_id, ...) taken in batches by falling doc_id."""
    edges = lines.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)])).first()[0] or []
    edges = sorted(set(edges), reverse=True)
    index = LineIndex(lines.sparkSession, min_documents)
    try:
        for above, upto in zip([*edges, None], [None, *edges], strict=True):
            own = lines.select("line", "doc_id")
            own = own if above is None else own.where(F.col("doc_id") > above)
            index.add(own if upto is None else own.where(F.col("doc_id") <= upto))
        return saved(index.repeated(), "repeated-lines")
    finally:
        index.close()


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                           batches: int = BATCHES) -> DataFrame:
    """Rows (doc_id, n_lines, n_dropped, text), one per row of ``docs``; ``text`` has the lines that stay.

    Lines are compared without ASCII white space at their ends and with A-Z in lower
    case.  Those with ``min_chars`` characters or more in ``min_documents`` documents or
    more stay only in the document with the largest doc_id, there as often as they
    come.  Lines end at line feeds.  A null or empty text is one empty line.  Rows with the same
    doc_id are one document, and so are all rows without one, which rank last.  Other
    columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
    own_id = F.coalesce("doc_id", F.lit(NO_ID))
    lines = saved(
        rows.select(own_id.alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                    F.posexplode(F.split("text", "\n")).alias("pos", "raw"))
        .where(F.char_length("raw") >= min_chars)
        .withColumn("key", line_key(F.col("raw"))).where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_hash", "pos", F.unhex(F.md5("key")).alias("line")), "lines")
    dropped = saved(
        lines.join(_repeated_lines(lines, min_documents, batches), "line").where("doc_id <> keep_id")
        .groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"))
        .agg(F.sort_array(F.collect_set("pos")).alias("dropped")), "dropped-lines")
    found = rows.join(dropped, (own_id == F.col("of_id")) & (F.xxhash64("text") == F.col("of_hash")), "left")
    # the lines between one dropped line and the next
    found = found.withColumn("lines", F.split("text", "\n")).withColumn("n_lines", F.size("lines"))
    kept = F.array_join(F.flatten(F.zip_with(
        F.array_insert("dropped", 1, F.lit(-1)), F.array_append("dropped", F.col("n_lines")),
        lambda a, b: F.slice("lines", a + 2, b - a - 1))), "\n")
    return found.select(
        "doc_id", F.col("n_lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"))


def line_digests_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, dropped lines and a digest of what stays of all documents."""
    return without_repeated_lines(read(spark, base_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
