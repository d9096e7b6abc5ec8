"""Packing of tokenised documents into training sequences.

Documents keep their order and form one stream of token ids per input partition.
Dynamic programming chooses where the stream is cut into sequences: at ends of
documents for free, at ends of sentences for a small penalty, elsewhere for a
larger one, so that padding plus penalties are least.  The best earlier cut within
reach is the head of a monotone queue, which makes the work linear in the cuts.
"""

from __future__ import annotations

import base64
import json
import os
from collections import deque
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .tables import read, text_or_empty

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048
END_ID = 1
SENTENCE_PENALTY = 2
INNER_PENALTY = 8
#: Inside a sentence the stream can be cut each time so many tokens have passed.
INNER_STEP = 8
#: Tokens whose cuts are chosen together; what the last sequence holds goes on to the next ones.
WINDOW_TOKENS = 1 << 20
#: How the vocabulary's tokenizer splits text before merging: contractions, letters, numbers, marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Byte-level BPE from a file of ranks, with the added tokens of the vocabulary's JSON file beside it."""

    def __init__(self, path: str) -> None:
        self.vocabulary = os.path.splitext(path)[0] + ".json"
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(self.vocabulary, encoding="utf-8") as vocabulary:
            added = {t["content"]: t["id"] for t in json.load(vocabulary)["added_tokens"]}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.ends = np.zeros(max(*ranks.values(), *added.values()) + 2, bool)
        self.ends[[i for token, i in ranks.items() if token.rstrip(b" ")[-1:] in (b".", b"!", b"?", b"\n")]] = True

    @cached_property
    def patient(self) -> Tokenizer:
        """A slower encoder that gives the same ids and takes texts of any kind."""
        return Tokenizer.from_file(self.vocabulary)

    def ids(self, text: str) -> np.ndarray:
        try:
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4")
        except ValueError:  # white space too long for the splitting pattern's stack
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=1)
def tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per file and Python process."""
    return ByteTokenizer(path)


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions after which the stream may be cut, in order, and the penalty of each."""
    penalty = np.full(len(ids) + 1, -1, np.int16)
    sentences = np.flatnonzero(sentence_ends[np.minimum(ids, len(sentence_ends) - 1)]) + 1
    penalty[sentences] = SENTENCE_PENALTY
    penalty[doc_ends] = 0
    natural = np.concatenate([[0], np.flatnonzero(penalty >= 0), [len(ids)]])
    gaps = np.flatnonzero(np.diff(natural) > INNER_STEP)
    for a, b in zip(natural[gaps], natural[gaps + 1], strict=True):
        penalty[a + INNER_STEP:b:INNER_STEP] = INNER_PENALTY
    at = np.flatnonzero(penalty >= 0)
    at = at[at > 0]
    return at, penalty[at]


def best_cuts(at: np.ndarray, penalty: np.ndarray, size: int) -> list[int]:
    """Cuts that end at the last position with the least padding plus penalties."""
    pos, fee = [0, *at.tolist()], [0, *penalty.tolist()]
    # worth: cost of the best cuts up to here, plus the position
    worth, came = [0] * len(pos), [0] * len(pos)
    queue = deque([0])
    for k in range(1, len(pos)):
        x = pos[k]
        while pos[queue[0]] < x - size:
            queue.popleft()
        came[k] = queue[0]
        w = worth[k] = worth[queue[0]] + size + fee[k]
        while queue and worth[queue[-1]] >= w:
            queue.pop()
        queue.append(k)
    out, k = [], len(pos) - 1
    while k:
        out.append(pos[k])
        k = came[k]
    return out[::-1]


def tail_cuts(length: int, size: int) -> list[int]:
    """Lengths of the sequences for a last, short one: powers of two need no padding."""
    out = []
    while length and size - length > INNER_PENALTY and length & (length - 1):
        out.append(1 << (length.bit_length() - 1))
        length -= out[-1]
    return out + [length] * bool(length)


def _pieces(docs: list[tuple], start: int, cuts: np.ndarray, first_sequence: int, ids: np.ndarray) -> pd.DataFrame:
    """One row for each stretch of a document in a sequence. docs: (doc_id, position of its first id, its tokens)."""
    begins = np.array([d[1] for d in docs])
    edges = np.unique(np.concatenate([[start], cuts, begins[(begins > start) & (begins < cuts[-1])]]))
    lo, hi = edges[:-1], edges[1:]
    doc = np.searchsorted(begins, lo, "right") - 1
    sequence = np.searchsorted(cuts, lo, "right")
    opened = np.concatenate([[start], cuts])[sequence]
    return pd.DataFrame({
        "doc_id": pd.array([docs[d][0] for d in doc], dtype="Int64"), "start": lo - begins[doc], "length": hi - lo,
        "ids": [ids[a:b].tobytes() for a, b in zip(lo, hi, strict=True)],
        "doc_tokens": [docs[d][2] for d in doc], "sequence_id": first_sequence + sequence, "offset": lo - opened})


def pack(docs: DataFrame, path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
         window: int = WINDOW_TOKENS) -> DataFrame:
    """Rows of pieces: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds little-endian unsigned 32-bit ids.  Every document ends with
    ``end_id``, so an empty or null text has one token.  Each id lies in exactly
    one piece; the pieces of a sequence follow each other from offset 0.  Rows
    are packed in the order of the input, partition by partition, without a
    shuffle; repeated rows are packed as often as they come.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = tokenizer(path)
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []  # (doc_id, position of its first id in ids, its tokens)
        parts: list[np.ndarray] = []
        held = begun = 0  # ids in parts; those before begun are packed
        ending = np.array([end_id], "<u4")

        def packed(last: bool) -> pd.DataFrame:
            nonlocal waiting, parts, held, begun, sequence
            ids = np.concatenate(parts)
            ends = np.array([d[1] + d[2] for d in waiting]) - begun
            cuts = np.array(best_cuts(*possible_cuts(ids[begun:], ends, own.ends), size)) + begun
            if last:
                short = int(cuts[-1] - (cuts[-2] if len(cuts) > 1 else begun))
                cuts = np.concatenate([cuts[:-1], cuts[-1] - short + np.cumsum(tail_cuts(short, size))])
            else:
                cuts = cuts[:-2]
            out = _pieces(waiting, begun, cuts, sequence, ids)
            sequence += len(cuts)
            done = int(cuts[-1])
            waiting = [d for d in waiting if d[1] + d[2] > done]
            drop = min([d[1] for d in waiting], default=done)
            waiting = [(d[0], d[1] - drop, d[2]) for d in waiting]
            parts, held, begun = [ids[drop:]], len(ids) - drop, done - drop
            return out

        for x in batches:
            for doc_id, text in zip(x["doc_id"], x["text"], strict=True):
                ids = own.ids(text)
                waiting.append((None if pd.isna(doc_id) else int(doc_id), held, len(ids) + 1))
                parts += [ids, ending]
                held += len(ids) + 1
                if held - begun >= max(window, 4 * size):
                    yield packed(False)
        if held > begun:
            yield packed(True)
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
            .mapInPandas(run, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                              "sequence_id bigint, offset bigint"))


def packed_pieces_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each token of all documents lies in sequences of 2048 tokens."""
    return pack(read(spark, base_dir, "documents"), tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
