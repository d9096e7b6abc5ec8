"""Stretches of text that repeat the same words over and over, found in a grammar of the words.

Words become numbers, and the texts of a batch share one grammar made by Re-Pair: the
pairs of neighbours that occur most often become new symbols, again and again, until
pairs no longer repeat; what is left is paired in order, so that each text is one symbol.
A run that repeats with some period lies in exactly one smallest symbol and crosses the
boundary between its two halves.  So the runs across that boundary are computed once for
each symbol, however often the symbol occurs, and are then carried to all its places.
Parts of longer runs drop out when the intervals are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import text_or_empty

#: A run has at least so many words and so many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Words that share a grammar, about; a longer text has one of its own.
BATCH_WORDS = 1 << 19
#: Pairs are replaced by frequency until a pass shortens the sequence by less than this share.
LEAST_GAIN = 0.02
RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
#: Candidates that are looked at together.
CANDIDATES = 1 << 21


@dataclass
class Grammar:
    """Symbols with two halves each.  Numbers below ``words`` are words and have none.

    ``length`` counts the words of each symbol; ``at`` is one place where the symbol
    stands in the words of the batch.  ``roots`` are the symbols of whole texts.
    """

    words: int
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    at: np.ndarray
    roots: np.ndarray


def _chosen(pair: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which neighbours to join: those of a higher rank than the pairs that overlap them; rank -1 is never joined.

    Where a pair overlaps itself, every second one counts.
    """
    new = np.ones(len(pair), bool)
    new[1:] = pair[1:] != pair[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(pair)), 0))
    rank = np.where((np.arange(len(pair)) - first) % 2, -1, rank)
    edge = np.array([-1])
    return (rank >= 0) & (rank > np.concatenate([edge, rank[:-1]])) & (rank > np.concatenate([rank[1:], edge]))


def grammar(words: np.ndarray, text: np.ndarray, count: int) -> Grammar:
    """The grammar of numbered words; ``text`` is the number of each word's text and never falls."""
    left, right, at = [], [], []
    length = np.ones(count, np.int64)
    seq, start = words.astype(np.int64), np.arange(len(words))
    by_frequency = True
    while True:
        inside = text[1:] == text[:-1]
        if not inside.any():
            break
        pair, pairs = pd.factorize(seq[:-1] * len(length) + seq[1:])
        if by_frequency:
            often = np.bincount(pair[inside], minlength=len(pairs))
            # rank by frequency; equally frequent pairs are told apart by their number
            rank = np.where(inside & (often[pair] > 1), often[pair] * len(pairs) + pair, -1)
            join = _chosen(np.where(inside, pair, -1 - np.arange(len(pair))), rank)
            by_frequency = join.sum() > LEAST_GAIN * len(seq)
        if not by_frequency:
            new = np.concatenate([[True], ~inside])
            first = np.maximum.accumulate(np.where(new, np.arange(len(seq)), 0))
            join = inside & ((np.arange(len(seq)) - first)[:-1] % 2 == 0)
        here = np.flatnonzero(join)
        symbol, own = pd.factorize(pair[here])
        example = here[np.unique(symbol, return_index=True)[1]]
        left.append(seq[example])
        right.append(seq[example + 1])
        at.append(start[example])
        seq[here] = symbol + len(length)
        length = np.concatenate([length, length[left[-1]] + length[right[-1]]])
        rest = np.ones(len(seq), bool)
        rest[here + 1] = False
        seq, start, text = seq[rest], start[rest], text[rest]
    none = np.zeros(0, np.int64)
    return Grammar(count, *(np.concatenate([none, *x]) for x in (left, right)), length, np.concatenate([none, *at]), seq)


def _agreeing(period, min_words: int, min_periods: int):
    """Words that agree with those one period later in the larger part of a run on one side of a place in it."""
    return (np.maximum(min_words, min_periods * period) + 1) // 2 - period


def _candidates(words: np.ndarray, lo: np.ndarray, mid: np.ndarray, hi: np.ndarray,
                min_words: int, min_periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Symbols and periods of possible runs that have at least half their words after ``mid``.

    Places with the same few words as ``mid`` give the periods, and hashes of
    stretches test them.  A false match does no harm.
    """
    gram = int(_agreeing(np.arange(1, min_words + 1), min_words, min_periods).min())
    if len(words) < gram or not len(mid):
        return
    power = np.full(len(words) + 1, 0x9E3779B97F4A7C15, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    values = np.random.default_rng(5).integers(0, 2 ** 63, int(words.max()) + 1, dtype=np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[words] * power[:-1])])
    code = pd.factorize((total[gram:] - total[:-gram]) * power[len(words) - gram::-1])[0]
    own = np.flatnonzero(mid + gram <= hi)
    own = own[np.bincount(code)[code[mid[own]]] > 1]
    wanted = np.zeros(len(words), bool)
    wanted[code[mid[own]]] = True
    place = np.flatnonzero(wanted[code])
    key = np.sort(code[place] * len(words) + place)
    first = code[mid[own]] * len(words) + mid[own]
    longest = np.minimum((hi - lo) // min_periods, 2 * (hi - mid) // min_periods)[own]
    begin = np.searchsorted(key, first, "right")
    number = np.searchsorted(key, np.minimum(first + longest, first - mid[own] + len(words) - 1), "right") - begin
    own, begin, number = own[number > 0], begin[number > 0], number[number > 0]
    ends, done = np.cumsum(number), 0
    while done < len(own):
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + CANDIDATES)))
        n = number[done:upto]
        symbol = np.repeat(own[done:upto], n)
        later = key[np.repeat(begin[done:upto] - np.cumsum(n) + n, n) + np.arange(n.sum())] % len(words)
        period = later - mid[symbol]
        inside = later + _agreeing(period, min_words, min_periods) <= hi[symbol]
        symbol, later, period = symbol[inside], later[inside], period[inside]
        at, size = mid[symbol], _agreeing(period, min_words, min_periods)
        same = (total[at + size] - total[at]) * power[period] == total[later + size] - total[later]
        yield symbol[same], period[same]
        done = upto


def _agreement(words: np.ndarray, at: int, period: int, limit: int) -> int:
    """How many words from ``at`` on agree with those one period later, at most ``limit``."""
    done, size = 0, 32
    while done < limit:
        size = min(4 * size, limit - done)
        differ = words[at + done:at + done + size] != words[at + done + period:at + done + period + size]
        if differ.any():
            return done + int(differ.argmax())
        done += size
    return done


def crossing_runs(words: np.ndarray, g: Grammar, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> pd.DataFrame:
    """Runs (symbol, start, end, period) across the middle of each symbol, counted from the symbol's first word."""
    big = np.flatnonzero(g.length[g.words:] >= min_words)
    lo = g.at[big]
    mid, hi = lo + g.length[g.left[big]], lo + g.length[g.words + big]
    n, back = len(words), words[::-1]
    sides = (_candidates(words, lo, mid, hi, min_words, min_periods),
             _candidates(back, n - hi, n - mid, n - lo, min_words, min_periods))
    found = sorted((k, q, side) for side, some in enumerate(sides) for ks, qs in some
                   for k, q in zip(ks.tolist(), qs.tolist(), strict=True))
    out, now, own = [], -1, []
    for k, q, side in found:
        if k != now:
            now, own, (a, m, b) = k, [], (int(lo[k]), int(mid[k]), int(hi[k]))
        size = int(_agreeing(q, min_words, min_periods)) + q
        # the words that made this a candidate; if they lie in a run whose period fits in twice, that one is the least
        s, e = (m - size, m) if side else (m, m + size)
        if any(p <= q // 2 and x <= s and e <= y for x, y, p in own):
            continue
        s = m - q if side else m
        end = s + _agreement(words, s, q, b - q - s) + q
        start = s - _agreement(back, n - s - q, q, s - a)
        if end - start >= max(min_words, min_periods * q) and start < m < end \
                and not any(x <= start and end <= y for x, y, _ in own):
            own.append((start, end, q))
            out.append((int(big[k]) + g.words, start - a, end - a, q))
    return pd.DataFrame(out, columns=["symbol", "start", "end", "period"], dtype=np.int64)


def runs(words: np.ndarray, text: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> pd.DataFrame:
    """All runs (start, end, period) in numbered words, by start and period; none spans two texts."""
    g = grammar(words, text, int(words.max(initial=-1)) + 1)
    crossing = crossing_runs(words, g, min_words, min_periods)
    symbol, at = g.roots, np.flatnonzero(np.diff(text, prepend=-1))
    places = []
    while len(crossing) and len(symbol):
        large = (g.length[symbol] >= min_words) & (symbol >= g.words)
        symbol, at = symbol[large], at[large]
        places.append(pd.DataFrame({"symbol": symbol, "at": at}))
        left, right = g.left[symbol - g.words], g.right[symbol - g.words]
        symbol, at = np.concatenate([left, right]), np.concatenate([at, at + g.length[left]])
    if not places:
        return crossing[["start", "end", "period"]]
    found = pd.concat(places).merge(crossing, on="symbol")
    found = pd.DataFrame({"start": found["start"] + found["at"], "end": found["end"] + found["at"], "period": found["period"]})
    found = found.sort_values(["period", "start", "end"], ascending=[True, True, False])
    # what a symbol's edge cut short lies within the whole run
    reached = found.groupby("period")["end"].cummax().groupby(found["period"]).shift(fill_value=-1)
    return found[found["end"] > reached].sort_values(["start", "period"], ignore_index=True)


def repeated_stretches(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS,
                       batch_words: int = BATCH_WORDS) -> DataFrame:
    """Rows (doc_id, runs, collapsed), one per row of ``docs``.

    Words are separated by ASCII white space.  A run is a stretch of at least
    ``min_words`` words and ``min_periods`` of its smallest period that cannot be
    extended; ``runs`` lists them as (start, length, period), by start and period, words
    counted from 0.  ``collapsed`` has the words joined by single spaces, without those
    that any run contains after its first period.  A null text counts as empty and has
    no runs; repeated rows and null ids stay as they are.  Other columns are ignored.
    """
    if min_periods < 3 or min_words < 6:
        raise ValueError("runs need at least 3 periods and 6 words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, known, total = [], [], {}, 0

        def done() -> pa.RecordBatch:
            sizes = np.array([len(t) for t in texts])
            words = np.fromiter((known[w] for t in texts for w in t), np.int64, sizes.sum())
            found = runs(words, np.repeat(np.arange(len(texts)), sizes), min_words, min_periods)
            starts = np.cumsum(sizes) - sizes
            drop = np.zeros(len(words) + 1, np.int64)
            np.add.at(drop, found["start"] + found["period"], 1)
            np.add.at(drop, found["end"], -1)
            keep = np.cumsum(drop[:-1]) == 0
            own = np.searchsorted(starts, found["start"], "right") - 1
            listed = [[] for _ in texts]
            for k, start, end, period in zip(own.tolist(), *(found[c].tolist() for c in found), strict=True):
                listed[k].append({"start": start - int(starts[k]), "length": end - start, "period": period})
            collapsed = [b" ".join(compress(t, keep[a:a + len(t)]) if some else t)
                         for t, a, some in zip(texts, starts.tolist(), listed, strict=True)]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(listed, RUNS), pa.array(collapsed, pa.binary())],
                ["doc_id", "runs", "collapsed"])

        for x in batches:
            for doc_id, text in zip(x["doc_id"].to_pylist(), x["text"], strict=True):
                own = text.as_py().split()
                for w in own:
                    known.setdefault(w, len(known))
                ids.append(doc_id)
                texts.append(own)
                total += len(own)
                if total >= batch_words:
                    yield done()
                    ids, texts, known, total = [], [], {}, 0
        if ids:
            yield done()
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().cast("binary").alias("text"))
            .mapInArrow(run, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary")
            .withColumn("collapsed", F.col("collapsed").cast("string")))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and digests of all runs and of the collapsed text.

    Columns: doc_id, n_runs; start, length, period and exponent_milli of that run (the
    first of equals; null without runs); runs_sha256, collapsed_sha256.
    """
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return repeated_stretches(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
