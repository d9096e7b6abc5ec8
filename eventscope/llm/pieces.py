"""SentencePiece BPE encoding by a table of last tokens, and decoding.

The merges of BPE leave exactly one possible last token for every prefix of a
text.  An automaton finds the vocabulary entries that end at a position, and the
one that may follow the last token of the shorter prefix before it is the entry
of the table.  Two tokens may stand side by side if merging their joined text
gives the two back.  The ids are read from the table from the end to the start.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, text_or_empty

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: No vocabulary entry goes on from another character into a space, so texts are encoded by such chunks.
CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Chunks whose ids a task remembers, the longest chunk that is remembered, and token pairs that it remembers.
#: When so many are new, the older half is forgotten, so that frequent ones stay.
REMEMBERED, LONGEST, PAIRS = 300_000, 40, 400_000
NO_MERGE = -np.inf
#: Characters whose ids and decoded texts are handed on together, about.
PART = 1 << 20


class PieceCodec:
    """Encoder and decoder for a BPE model without text normalisation, with byte fallback."""

    def __init__(self, model_path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i)
                                                or model.is_unknown(i) or model.is_unused(i))]
        self.names = names
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: model.get_score(i) for i in plain}
        self.raw = [n.replace(SPACE, " ").encode() for n in names]
        for value, i in self.byte_ids.items():
            self.raw[i] = bytes([value])
        for i in range(size):
            if model.is_control(i):
                self.raw[i] = b""
        self.entries = ahocorasick.Automaton()
        for name, i in self.ids.items():
            self.entries.add_word(name, (len(name), i))
        self.entries.make_automaton()
        #: Neighbouring characters of all entries; tokens never reach over any others.
        self.joined = {a + b for name in self.ids for a, b in zip(name, name[1:], strict=False)}
        self.history: dict[int, list[tuple[float, str, str]]] = {}
        self.fits: dict[int, bool] = {}
        self.older_fits: dict[int, bool] = {}
        #: Ids as bytes, which are joined faster and take less memory than lists.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merges(self, text: str) -> list[tuple[float, str, str]]:
        """The first and last piece before each merge of the best-scored pair, the leftmost of equals, with that score.

        The last entry has the score of no merge; its two pieces are the text if all of it merges into one.
        """
        parts, steps = list(text), []
        while True:
            scores = [self.scores.get(a + b, NO_MERGE) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores, default=NO_MERGE)
            steps.append((best, parts[0], parts[-1]))
            if best == NO_MERGE:
                return steps
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _steps(self, token: int) -> list[tuple[float, str, str]]:
        """The merges of a token's own text; none if they don't end in the token."""
        steps = self.history.get(token)
        if steps is None:
            steps = self.merges(self.names[token])
            self.history[token] = steps = steps if steps[-1][1] == self.names[token] else []
        return steps

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens gives the two back.

        Each side merges as it does alone, the better-scored merge of the two first, until
        a merge across the border beats both.
        """
        before, after = self._steps(left), self._steps(right)
        if not before or not after:
            return False
        i = j = 0
        while True:
            (score_before, _, end), (score_after, start, _) = before[i], after[j]
            across = self.scores.get(end + start, NO_MERGE)
            if across > score_before and across >= score_after:
                return False
            if score_before >= score_after:
                if score_before == NO_MERGE:
                    return True
                i += 1
            else:
                j += 1

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens may stand side by side; -1 on the left is the start or an unknown character."""
        key = (left + 1) * len(self.names) + right
        fits = self.fits.get(key)
        if fits is None:
            fits = self.older_fits.get(key)
            if fits is None:
                fits = self._stay_apart(left, right) if left >= 0 else bool(self._steps(right))
            if len(self.fits) >= PAIRS:
                self.fits, self.older_fits = {}, self.fits
            self.fits[key] = fits
        return fits

    def _encode_chunk(self, chunk: str) -> bytes:
        last = [-1] + [-2] * len(chunk)
        fits, size = self.fits.get, len(self.names)
        for end, (length, token) in self.entries.iter(chunk):
            if last[end + 1] == -2:
                left = last[end + 1 - length]
                if left == -2:
                    left = -1
                known = fits((left + 1) * size + token)
                if known or known is None and self._may_follow(left, token):
                    last[end + 1] = token
        ids: list[int] = []
        at = len(chunk)
        while at:
            if last[at] >= 0:
                ids.append(last[at])
                at -= len(self.names[last[at]])
            else:
                ids.extend(self.byte_ids[b] for b in reversed(chunk[at - 1].encode()))
                at -= 1
        return array("i", reversed(ids)).tobytes()

    def _encode_parts(self, chunk: str) -> bytes:
        """Encode a chunk by the parts that no token reaches across; most parts occur in many chunks."""
        cuts = [k for k, pair in enumerate(map(add, chunk, chunk[1:]), 1) if pair not in self.joined]
        if not cuts:
            return self._encode_chunk(chunk)
        parts = [chunk[a:b] for a, b in zip([0, *cuts], [*cuts, len(chunk)], strict=True)]
        return b"".join([self.known.get(part) or self._remember(part, whole=True) for part in parts])

    def _remember(self, chunk: str, whole: bool = False) -> bytes:
        ids = self.older.get(chunk) or (self._encode_chunk(chunk) if whole else self._encode_parts(chunk))
        if len(chunk) <= LONGEST:
            if len(self.known) >= REMEMBERED:
                self.known, self.older = {}, self.known
            self.known[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        chunks = CHUNKS.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join([self.known.get(c) or self._remember(c) for c in chunks]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        raw = b"".join(map(self.raw.__getitem__, ids.tolist()))
        return raw.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=1)
def codec(model_path: str) -> PieceCodec:
    """One codec per model and Python process."""
    return PieceCodec(model_path)


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Rows (doc_id, ids array<int>, decoded string), one per row of ``docs``.

    ``path`` names the model file on every executor.  A null text counts as
    empty and has no ids.  Other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(path)
        for x in batches:
            part = x["text"].str.len().cumsum() // PART
            for _, rows in x.groupby(part, sort=False):
                ids = [own.encode(t) for t in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": ids, "decoded": [own.decode(i) for i in ids]})
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
            .mapInPandas(run, "doc_id bigint, ids array<int>, decoded string"))


def piece_digests_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of all documents."""
    return encode_and_decode(read(spark, base_dir, "documents"), model_path()).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
