"""Repeated stretches and shared lines against brute force, vector codes against plain integer arithmetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from eventscope.llm import line_runs, repeats, vector_codes

DOCUMENT = "doc_id bigint, text string, line string, runs int"


def brute_runs(words, min_words=24, min_periods=3):
    found = []
    for q in range(1, len(words) // min_periods + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                end = i + q
                if end - start >= max(min_words, min_periods * q) and not any(a <= start and end <= b for a, b, _ in found):
                    found.append((start, end, q))
                start = i + 1
    return sorted((a, b - a, q) for a, b, q in found)


def planted(rnd: random.Random) -> list[str]:
    """Made-up words, with stretches that repeat with random periods."""
    words = [f"w{rnd.randrange(rnd.choice([1, 2, 5, 60]))}" for _ in range(rnd.choice([0, 1, 23, 24, 90, 300]))]
    for _ in range(rnd.randint(0, 3) if len(words) > 9 else 0):
        a, end = rnd.randrange(len(words)), rnd.randint(0, len(words))
        period = rnd.randint(1, max(1, (len(words) - a) // 3))
        words[a:end] = [words[a + (i - a) % period] for i in range(a, end)]
    return words


@pytest.mark.parametrize("batch_words", [1, 400, 1 << 19])
def test_runs_equal_brute_force(spark, batch_words):
    rnd = random.Random(batch_words)
    texts = [planted(rnd) for _ in range(60)]
    texts += texts[:10]
    rows = [(i, rnd.choice([" ", "\n\t", "  "]).join(t), "clash", 1) for i, t in enumerate(texts)]
    rows += [(None, None, None, None), (None, " \n", None, None), (3, "a " * 30, None, None), (3, "a " * 30, None, None)]
    got = repeats.repeated_stretches(spark.createDataFrame(rows, DOCUMENT), batch_words=batch_words).collect()
    assert len(got) == len(rows)
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        own = brute_runs(words)
        drop = {i for start, size, q in own for i in range(start + q, start + size)}
        expected.append((doc_id, own, " ".join(w for i, w in enumerate(words) if i not in drop)))
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, [tuple(x) for x in r.runs], r.collapsed)) for r in got)


def test_long_constant_text_has_one_run():
    found = repeats.runs(np.zeros(50_000, np.int64), np.zeros(50_000, np.int64))
    assert found.values.tolist() == [[0, 50_000, 1]]


def test_digests_without_rows_or_runs(spark):
    docs = spark.createDataFrame([(1, "no repetition")], "doc_id bigint, text string")
    assert repeats.repeat_digests(docs.where("false")).count() == 0
    row = repeats.repeat_digests(docs).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (0, None, None, None, None)


def brute_lines(rows, min_documents):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    rank = {None: -1}
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(rank.get(doc_id, doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < min_documents
                or max(holders[key(x)]) == rank.get(doc_id, doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_lines_equal_brute_force(spark, batches):
    rnd = random.Random(batches)
    pool = [f"{'Ä' * (k % 2)}shared line number {k}" for k in range(12)] + ["short", "", " \t"]

    def line():
        text = rnd.choice(pool)
        return rnd.choice([text, text.upper() if text.isascii() else text, f"  {text}\t"])
    rows = [(i, "\n".join(line() for _ in range(rnd.randint(1, 6)))) for i in range(40)]
    rows += [(None, pool[0]), (None, f"{pool[0]}\nother"), (7, pool[1]), (7, pool[1]), (99, None), (98, "")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], DOCUMENT)
    got = line_runs.without_repeated_lines(docs, min_chars=10, min_documents=4, batches=batches)
    assert sorted(map(repr, brute_lines(rows, 4))) == sorted(repr(tuple(r)) for r in got.collect())
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]
    assert line_runs.without_repeated_lines(docs.where("false")).count() == 0


def brute_codes(rows, parts, entries, rounds):
    kept = [(i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    whole = np.array([[int(np.floor(4096 * x)) for x in v] for _, v in kept]).reshape(len(kept), parts, -1)
    first = sorted(range(len(kept)), key=lambda k: (kept[k][0] is None, kept[k][0] or 0, kept[k][1]))[:entries]
    books = whole[first].transpose(1, 0, 2).copy()

    def assign(p):
        far = ((whole[:, p][:, None] - books[p][None]) ** 2).sum(2)
        return far.argmin(1), far.min(1)
    for _ in range(rounds):
        for p in range(parts):
            at = assign(p)[0]
            for k in set(at.tolist()):
                books[p, k] = whole[at == k, p].sum(0) // (at == k).sum()
    found = [assign(p) for p in range(parts)]
    return books, [(i, bytes(int(at[k]) for at, _ in found), int(sum(far[k] for _, far in found))) for k, (i, _) in enumerate(kept)]


@pytest.mark.parametrize("rows", [300, 5, 0])
def test_vector_codes_equal_brute_force(spark, rows):
    rng = np.random.default_rng(rows)
    # few distinct values, so that many distances are equal
    data = [(int(i), (rng.integers(-3, 4, 8) / 4096).tolist() if i % 2 else rng.normal(size=8).tolist()) for i in rng.permutation(rows)]
    data += [(1000, None), (1001, []), (1002, [None] + [0.0] * 7), (1003, [float("nan")] * 8), (1004, [float("inf")] * 8)]
    data += [(2 ** 60 + 1, [0.5] * 8), (None, [0.25] * 8), (None, [0.25] * 8)] if rows else []
    vectors = spark.createDataFrame([(*r, b"x", 1.5) for r in data], "vec_id bigint, embedding array<double>, code binary, error double")
    coded, books = vector_codes.encode(vectors, parts=4, entries=6, rounds=3)
    got = [(r.vec_id, bytes(r.code), r.error) for r in coded.collect()]
    if not rows:
        assert got == []
        return
    expected_books, expected = brute_codes(data, 4, 6, 3)
    assert (books.entries == expected_books).all()
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
