"""Cleaning and packing of a corpus: five stages, each saved before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventscope.llm import block_names, packing, secrets, simhash, toxicity
from eventscope.llm.tables import one_row_each, read, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject.

    Repeated rows are all kept or all dropped; null and empty texts are judged as empty.
    Without labels of both kinds all documents stay.
    """
    model = toxicity.train(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, the one with the largest id, of each group of equal texts.

    Null texts equal empty ones.  Repeated rows count as copies, with an id or without.
    """
    return one_row_each(docs, lambda rows: block_names.exact_duplicates(rows).withColumnRenamed("keep_id", "group"), True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, the one with the smallest id, of each group of near duplicates.

    Texts without words form one group.  Repeated rows count as copies, with an id or without.
    """
    return one_row_each(docs, lambda rows: simhash.near_duplicates(rows).withColumnRenamed("component_id", "group"), False)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows, with the secrets in their texts replaced by a mark; null texts stay null."""
    return secrets.redacted(docs, secrets.find_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences of 2048 tokens; each row is packed, one without text as its end token."""
    return packing.pack(docs, packing.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
