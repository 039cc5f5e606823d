"""Whitening, hard negatives and repeated bytes against plain computations over small tables."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playerpulse.llm import hard_negatives, repeated_bytes, spectrum, whitening


@pytest.mark.parametrize("size", [1, 5, 40])
def test_count_above_agrees_with_eigenvalues(size):
    half = np.random.default_rng(size).standard_normal((size, size))
    matrix = half + half.T
    values = np.linalg.eigvalsh(matrix)
    for level in np.linspace(-12, 12, 41):
        assert spectrum.count_above(matrix, level) == (values > level).sum()


@pytest.mark.parametrize(
    "matrix",
    [np.eye(30) * 3, np.diag([5.0] * 15 + [4.0] * 10 + [1.0] * 20), np.diag(10.0 ** -np.arange(30.0)), np.cov(np.random.default_rng(0).standard_normal((64, 500)))],
    ids=["equal", "ties", "falling", "near"],
)
def test_largest_eigenpairs_are_exact(matrix):
    values, vectors = spectrum.largest_eigenpairs(matrix, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=0, atol=1e-12 * values[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(16), atol=1e-12)


def whitened(spark, rows, components):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, n string")
    return whitening.whiten(df, components).collect()


def test_whitening_against_plain_eigenvectors(spark):
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.standard_normal((300, 12)) * np.arange(1, 13) * 20).astype(int) + 1_000_000
    vectors[200:] = vectors[:100]
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist())] + [(300, None, "x"), (301, [1, None], "x"), (7, vectors[7].tolist(), None)]
    found = whitened(spark, rows, 4)
    assert len(found) == 301 * 4
    fit = np.unique(vectors, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, directions = (x[..., ::-1][..., :4] for x in np.linalg.eigh(covariance))
    expected = (vectors - fit.mean(axis=0)) @ directions / np.sqrt(values)
    got = np.zeros((300, 4))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        exact = sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(vectors[r.vec_id], fit.sum(axis=0)))
        assert (r.n, int(r.deviation)) == (len(fit), exact)
        assert abs(r.explained - values[r.component - 1] / np.trace(covariance)) < 1e-12
        assert r.identity_error < 1e-9
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)


def test_whitening_of_few_and_flat_vectors(spark):
    assert whitened(spark, [], 3) == []
    assert whitened(spark, [(1, [4, 4], ""), (2, [4, 4], "")], 3) == []
    flat = whitened(spark, [(i, [i, 2 * i, 5], "") for i in range(5)], 3)
    assert {r.component for r in flat} == {1} and abs(flat[0].explained - 1) < 1e-12
    mixed = whitened(spark, [(1, [1], ""), (2, [3], ""), (3, [1, 0], ""), (4, [0, 1], "")], 3)
    assert sorted((r.vec_id, round(abs(r.whitened), 9), r.n) for r in mixed) == [(1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 1, 2)]


def test_large_deviations_stay_exact():
    centre = whitening.Centre(10**9, [5 * 10**9 + 3, 7])
    assert centre.deviation(np.array([[10**6, 0]])).tolist() == [(10**15 - 5 * 10**9 - 3) ** 2 + 49]


def brute_negatives(rows, every):
    out = []
    rows = [(i, label, np.array(v)) for i, label, v in rows]
    for a, label, v in rows:
        if a % every:
            continue
        scored = sorted((-int(v @ w), i, other) for i, other, w in rows)
        for s, p, _ in [x for x in scored if x[2] == label and x[1] != a][:5]:
            fit = [(n, i) for n, i, other in scored if other != label and 80 * -s <= 100 * -n <= 100 * -s][:5]
            out += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_hard_negatives_against_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 40)
    rng = np.random.default_rng(9)
    middle = rng.standard_normal((6, 8))
    rows = [(i, i % 4, np.floor(20 * (middle[i % 6] + spread * rng.standard_normal(8))).astype(int).tolist()) for i in range(900)]
    rows[50:80] = [(i, i % 2, rows[50][2]) for i in range(50, 80)]
    rows[90] = (90, 1, [0] * 8)
    odd = [(None, 1, [1] * 8), (1000, None, [1] * 8), (1010, 1, None), (1020, 1, [None] * 8), rows[5]]
    df = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>")
    found = hard_negatives.hard_negatives(df, F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, 10)


def test_hard_negatives_of_nothing(spark):
    df = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(df, F.lit(True)).collect() == []


def brute_bytes(texts, length):
    places = defaultdict(list)
    for i, text in enumerate(texts):
        for start in range(len(text) - length + 1):
            places[text[start : start + length]].append((i, start))
    gone = [bytearray(len(t)) for t in texts]
    for found in places.values():
        for i, start in found if len(found) > 1 else ():
            gone[i][start : start + length] = b"\1" * length
    return [bytes(c for c, g in zip(t, flags) if not g) for t, flags in zip(texts, gone)]


def test_repeated_bytes_against_all_strings(spark):
    # Made-up words, with passages that start and end anywhere.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéxyz", k=rng.randint(1, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    shared = [prose(12) for _ in range(8)]
    texts = [" ".join(rng.choice([prose(rng.randint(1, 15)), rng.choice(shared), rng.choice(shared)[5:60]]) for _ in range(rng.randint(0, 6))) for _ in range(300)]
    texts += ["a" * 200, "ab" * 60, "", None, texts[3], texts[3], "a" * 39, "a" * 41, "q" * 40]
    rows = [(i % 290, t, 1) for i, t in enumerate(texts)]
    found = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string, kept int"), 40).collect()
    plain = [(t or "").encode() for t in texts]
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == sorted(zip([i for i, _, _ in rows], brute_bytes(plain, 40)))
    assert all(r.n_bytes == len(r.kept) + sum(s.length for s in r.removed) for r in found)


def test_long_texts_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(repeated_bytes, "PART", 500)
    text = bytes(random.Random(1).choices(range(256), k=3000))
    anchors = repeated_bytes.Anchors(40)
    starts = [s for _, first, last in anchors.of(text) for s in range(first, last + 1)]
    assert starts == list(range(3000 - 40 + 1))
    assert all(first <= at <= first + 2 * anchors.choices and at + anchors.reach <= last + 40 + anchors.choices for at, first, last in anchors.of(text))


def test_no_text_long_enough(spark):
    df = spark.createDataFrame([(1, "short"), (None, None)], "doc_id long, text string")
    assert sorted((r.n_bytes, bytes(r.kept), r.removed) for r in repeated_bytes.remove_repeated_bytes(df).collect()) == [(0, b"", []), (5, b"short", [])]
