"""Duplicate operators against brute force over small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventscope.llm import block_names, passages, simhash, vector_join
from eventscope.llm.components import components

TEXT = "doc_id bigint, text string, source string, name string"
#: Made-up rows: nulls, empty and blank texts, repeats, accents, one long text.
ODD = [(1, None), (2, ""), (3, "  \n"), (4, "a b c"), (5, "a b c"), (6, "A b c"), (7, "é" * 30), (8, "x y " * 3000), (9, "x y " * 3000), (10, "one")]


def frame(spark, rows):
    return spark.createDataFrame([(*r, None, "clash") for r in rows], TEXT).repartition(3)


def brute_removed(texts, size):
    seen = {}
    for d, t in enumerate(texts):
        for i in range(len(t) - size + 1):
            seen.setdefault(t[i:i + size], []).append((d, i))
    gone = [np.zeros(len(t), bool) for t in texts]
    for places in seen.values():
        if len(places) > 1:
            for d, i in places:
                gone[d][i:i + size] = True
    return gone


def test_components_of_chains_stars_and_loops(spark):
    links = [(k + 1, k) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 200), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


@pytest.mark.parametrize("clashing", [False, True])
def test_exact_duplicates(spark, clashing, monkeypatch):
    if clashing:  # every block shares one hash, so only the blocks can tell texts apart
        monkeypatch.setattr(block_names.text_names, "__defaults__", (8, lambda block: F.lit(1).cast("bigint")))
        found = block_names.text_names(frame(spark, ODD)).collect()
        groups = {}
        for r in found:
            groups.setdefault((r["level"], r["name"]), set()).add(r["doc_id"])
        assert sorted(map(sorted, groups.values())) == [[1, 2], [3], [4, 5], [6], [7], [8, 9], [10]]
        return
    rows = {r["doc_id"]: r for r in block_names.exact_duplicates(frame(spark, ODD), 8).collect()}
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in rows.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True),
        7: (7, 1, True), 8: (9, 2, False), 9: (9, 2, True), 10: (10, 1, True)}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefghijkl", k=60)) for _ in range(12)]
    rows = [(100 + k, t if k % 3 else t[:-1] + "z") for k, t in enumerate(base * 6)] + ODD
    found = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in found.items()}
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {i: r["component_id"] for i, r in found.items()} == root


def test_chunks_of_a_common_key_miss_no_link(spark):
    rng = random.Random(5)
    fps = sorted({rng.getrandbits(9) for _ in range(300)})
    links = simhash.close_links(spark.createDataFrame([(f << 20,) for f in fps], "fp bigint"), chunk=16)
    assert {r["component"] for r in components(links).collect()} == {min(fps) << 20}


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(1)
    parts = ["".join(rng.choices("ab ", k=rng.randint(10, 90))) for _ in range(12)]
    rows = [(k, "".join(rng.choices(parts, k=rng.randint(0, 5)))) for k in range(60)] + [(i + 100, t) for i, t in ODD if i < 8]
    texts = [(t or "").encode() for _, t in rows]
    found = {r["doc_id"]: r for r in passages.without_repeats(frame(spark, rows), 40, 300).collect()}
    for (doc_id, _), text, gone in zip(rows, texts, brute_removed(texts, 40), strict=True):
        assert bytes(found[doc_id]["kept"]) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert found[doc_id]["n_removed"] == gone.sum()


def test_linked_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(15, 6))
    v = [(k, (centres[k % 15] + rng.normal(size=6) * 0.15).tolist()) for k in range(200)]
    v += [(200, v[0][1]), (201, None), (202, [0.0] * 6), (203, [float("nan")] * 6), (204, [None] + [1.0] * 5)]
    found = {r["vec_id"]: r for r in vector_join.linked_vectors(
        spark.createDataFrame(v, "vec_id bigint, embedding array<double>"), block=16).collect()}
    unit = np.array([x for _, x in v[:201]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    root = np.arange(201)
    for _ in range(201):
        root = np.where(near, root[None, :], 999).min(1)
    assert [found[k]["component_id"] for k in range(205)] == [*root.tolist(), 201, 202, 203, 204]
    assert [found[k]["n_links"] for k in range(205)] == [*(near.sum(1) - 1).tolist(), 0, 0, 0, 0]


def test_blocks_of_vectors_are_sent_once_for_each_stretch(spark):
    rng = np.random.default_rng(3)
    rows = [(k, 1, rng.normal(size=4).tolist()) for k in range(240)]
    blocks = vector_join._blocks(spark.createDataFrame(rows, "id bigint, size bigint, vector array<double>"), np.eye(4), 0.3, 4, "f8").cache()
    assert blocks.count() >= 60
    dealt = vector_join._dealt(blocks, 5, 240, 4, 0.3)
    assert dealt.select("task").distinct().count() <= 15
    assert max(r["count"] for r in dealt.groupBy("block").count().collect()) <= 5


@pytest.mark.parametrize("kind", ["float", "double"])
def test_linked_vectors_across_stretches(spark, kind):
    rng = np.random.default_rng(4)
    v = np.repeat(rng.normal(size=(40, 8)), 10, 0) + rng.normal(size=(400, 8)) * 0.1
    v = v.astype(np.float32 if kind == "float" else float).astype(float)
    found = vector_join.linked_vectors(spark.createDataFrame([(k, x) for k, x in enumerate(v.tolist())],
                                                             f"vec_id bigint, embedding array<{kind}>"), block=8, stretch=24)
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert near.sum() > 800
    assert {r["vec_id"]: r["n_links"] for r in found.collect()} == dict(enumerate((near.sum(1) - 1).tolist()))


def test_empty_tables(spark):
    none = frame(spark, ODD).where("false")
    assert block_names.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert passages.without_repeats(none).count() == 0
    assert vector_join.linked_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
