"""The chain of stages over a small made-up corpus."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    """Made-up sentences."""
    word = lambda: "".join(rng.choice("aeioulnrstd") for _ in range(rng.randint(2, 9)))
    return " ".join(" ".join(word() for _ in range(rng.randint(5, 14))).capitalize() + "." for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    plain = {i: prose(rng, 20) for i in range(30)}
    passage = prose(rng, 8)
    near = plain[3].split(" ")
    near[60] = "changed"
    return plain | {30: plain[1], 31: plain[2].replace(" ", "  "), 32: " ".join(near), 33: f"{plain[4][:90]} {passage} {prose(rng, 9)}", 34: f"{passage} {prose(rng, 12)}"}


def test_stages_keep_one_of_each(spark, texts):
    rows = [(i, t, "en", "x", len(t)) for i, t in texts.items()]
    # Delivered twice, and another text under an id that a dropped copy has.
    rows += [rows[7], (30, texts[5][::-1], "en", "x", len(texts[5]))]
    docs = spark.createDataFrame(rows, SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("exact duplicates", "near duplicates", "repeated passages"):
        docs = corpus_pipeline.stored(stages[name](spark, docs, ""), "test")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    left = {}
    for r in docs.collect():
        left.setdefault(r.doc_id, []).append(r.text)
        assert r.n_chars == len(r.text)
    assert texts[5][::-1] in left[30] and len(left[7]) == 1
    assert sum(t == texts[1] for found in left.values() for t in found) == 1
    assert len({2, 31} & set(left)) == 1 and len({3, 32} & set(left)) == 1
    assert left[33] == [texts[33]] and left[34][0] in texts[34] and len(left[34][0]) < len(texts[34]) - 300
    assert all(left[i] == [texts[i]] for i in range(6, 30))


def test_whole_run_packs_what_is_left(spark, odd):
    packed = corpus_pipeline.run(spark, odd).collect()
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert places
    for found in places.values():
        found.sort()
        assert [o for o, _ in found] == [sum(n for _, n in found[:k]) for k in range(len(found))]
        assert sum(n for _, n in found) <= 2048
