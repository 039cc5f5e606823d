"""Text operators on small made-up rows, odd ones included, against plain
computations of the same results."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import struct
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playerpulse.llm import chunk_recipes, packing, pieces, quality, repeated_lines, shuffling, simhash, token_shards
from playerpulse.llm.encoding import WordEncoder, tokenizer_json
from playerpulse.session import run_dir

SCHEMA = "doc_id long, text string, lang string, digest string, shard int"


def sentence(rng, n):
    return " ".join("".join(rng.choice("aeioulnrstd") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    passage = sentence(rng, 60)
    long = " ".join(sentence(rng, 12) + "." for _ in range(3000))
    shared = [sentence(rng, 30) + "\n" + passage + "\n" + sentence(rng, 8) for _ in range(4)]
    near = shared[0].split(" ")
    near[40] = "changed"
    odd = [None, "", " ", "\n\n", "a", "A  b\tc", "a b c ", "\ttab\x0bstop", "ü€漢 😀 é ﬁ", "one\n two", "<|endoftext|> 's don't", "▁ x", "\x1c a\xa0b"]
    return [*odd, *shared, shared[0], shared[0].replace(" ", "\n\t"), " ".join(near), long, long, long + "!", "tie", "tie", "tie"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids fall as texts go on; the last row has no id; two columns have names
    that operators use for their own."""
    rows = [(100 - i if i < len(texts) - 1 else None, t, "en", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_encoding_equals_whole_texts(texts, name):
    encoder = WordEncoder(tokenizer_json(name), most_words=50)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for text in texts:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_of_marks_capitals_and_white_space(name):
    encoder = WordEncoder(tokenizer_json(name), most_words=500)
    # Made-up scraps that tokenizers treat unlike plain words.
    scraps = [" ", "  ", "\n", "\n\n", "\t", "\x1c", "\0", "\xa0", " the", " The,", " don't", "...", "$", "1", "İ", " Été", "e\u0301", " 中文", " Σς", "<|endoftext|>"]
    dealt = random.Random(1)
    for _ in range(3000):
        text = "".join(dealt.choices(scraps, k=dealt.randint(0, 12)))
        assert encoder.encode(text) == encoder.whole(text), text


def test_token_shards_round_trip(spark, docs, no_docs, texts):
    definition = tokenizer_json("byte_bpe_50k.json")
    encoder = WordEncoder(definition)
    for some in (docs, no_docs):
        path = run_dir(spark, "shards")
        token_shards.write_token_shards(some, definition, path)
        found = sorted(rows(token_shards.read_token_shards(spark, path)), key=lambda r: r["start"])
        start = 0
        by_id = {r["doc_id"]: r["text"] for r in some.collect()}
        assert [r["doc_id"] for r in found] == sorted(by_id, key=lambda i: -1 if i is None else i)
        for r in found:
            ids = encoder.encode(by_id[r["doc_id"]]) + struct.pack("<I", 0)
            assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids) // 4, crc32(ids))
            start += len(ids) // 4


def test_grammar_decodes_any_range():
    rng = np.random.default_rng(3)
    ids = np.concatenate([np.tile(rng.integers(0, 9, 7), 300), np.full(500, 4), rng.integers(0, 50000, 999), [0]]).astype("<u4")
    grammar = token_shards.build_grammar(ids, rounds=8)
    assert len(grammar.symbols) < len(ids) / 2
    assert (token_shards.expand(grammar, grammar.symbols) == ids).all()
    for start, end in ((0, 1), (5, 5), (17, 900), (2099, 2101), (0, len(ids)), (len(ids) - 1, len(ids))):
        assert (token_shards.ids_between(grammar, start, end) == ids[start:end]).all()


def test_long_repeated_passages_become_one_symbol():
    passage = np.random.default_rng(6).permutation(np.arange(1, 1001))
    ids = np.tile(np.append(passage, 0), 40).astype("<u4")
    grammar = token_shards.build_grammar(ids)
    assert grammar.lengths.max() > 500 and len(grammar.symbols) < 200
    assert (token_shards.expand(grammar, grammar.symbols) == ids).all()


def test_pieces_round_trip_and_equal_plain_merging(docs, texts):
    model = pieces.piece_model("piece_bpe_32k.model")
    decoded = {r["doc_id"]: r["text"] for r in pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()}
    for r in docs.collect():
        assert decoded[r["doc_id"]] == (r["text"] or "").replace("▁", " ")
    codec, plain = pieces.PieceCodec(model, most_words=500), SentencePieceProcessor(model_proto=model)
    codec.apart.most_pairs = 500
    assert [codec.pieces[i] for i in codec.segment("▁understanding")] == ["▁understanding"]
    # Made-up scraps that join to words, runs of blanks and characters without a piece.
    scraps = [" ", "  ", " " * 17, "\n", "\t", "the", "inter", "nation", "al", "ization", "un", "s", "ing", "abc", "don't", "漢字", "é", "e\u0301", "😀", "\U00013000", "1", "...", "<0x0A>", "</s>"]
    dealt = random.Random(2)
    made = ["".join(dealt.choices(scraps, k=dealt.randint(1, 12))) for _ in range(3000)]
    for text in [*texts, *made]:
        ids = plain.encode(text or "")
        assert codec.encode(text) == struct.pack(f"<{len(ids)}I", *ids), text


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(docs, no_docs):
    found = {r["doc_id"]: r for r in rows(simhash.near_duplicates(docs))}
    marks = {r["doc_id"]: slow_fingerprint(r["text"]) for r in docs.collect()}
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{m:016x}" for i, m in marks.items()}
    component = {i: i for i in marks if i is not None}
    for _ in component:
        component = {i: min(component[j] for j in component if (marks[i] ^ marks[j]).bit_count() <= 3) for i in component}
    assert {i: found[i]["component_id"] for i in component} == component
    assert rows(simhash.near_duplicates(no_docs)) == []


@pytest.mark.parametrize("limit", [simhash.CELL_LIMIT, 40])
def test_fingerprint_links_connect_what_is_near(spark, monkeypatch, limit):
    """Random flips around a few centres; crowded cells are split as well."""
    monkeypatch.setattr(simhash, "CELL_LIMIT", limit)
    rng = random.Random(limit)
    values = {rng.getrandbits(64) for _ in range(400)}
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(500)}
    values = sorted(values)
    signed = [(v - (v >> 63 << 64), i) for i, v in enumerate(values)]
    edges = simhash.links(spark.createDataFrame(signed, "fingerprint long, node long")).collect()
    assert all((values[e["a"]] ^ values[e["b"]]).bit_count() <= 3 for e in edges)

    def groups(pairs):
        parent = list(range(len(values)))

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in pairs:
            parent[max(root(a), root(b))] = min(root(a), root(b))
        return [root(x) for x in parent]

    near = np.array(values, np.uint64)
    a, b = np.nonzero(np.bitwise_count(near[:, None] ^ near) <= 3)
    assert groups((e["a"], e["b"]) for e in edges) == groups((int(x), int(y)) for x, y in zip(a, b) if x < y)


@pytest.mark.parametrize("chunk_id", [F.xxhash64, lambda c: F.length(c).cast("long")])
def test_exact_duplicates(docs, no_docs, chunk_id):
    """Also with identifiers that clash for chunks of the same length."""
    texts = {r["doc_id"]: re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in docs.collect()}
    for r in rows(chunk_recipes.exact_duplicates(docs, chunk_id=chunk_id)):
        equal = [i for i, t in texts.items() if t == texts[r["doc_id"]]]
        keep = min((i for i in equal if i is not None), default=None)
        sha = hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
        assert r == {"doc_id": r["doc_id"], "keep_id": keep, "group_size": len(equal), "kept": r["doc_id"] == keep, "text_sha256": sha}
    assert rows(chunk_recipes.exact_duplicates(no_docs)) == []


def test_repeated_lines_stay_once(docs, no_docs):
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    after = rows(repeated_lines.remove_repeated_lines(docs))
    assert len(after) == len(before) and set(after[0]) == {*docs.columns, "removed", "n_removed"}
    plain = lambda text: " ".join((text or "").lower().split())
    for r in after:
        text, earlier = before[r["doc_id"]], [t for i, t in before.items() if None not in (i, r["doc_id"]) and i < r["doc_id"]]
        left, end = "", 0
        for offset, length in r["removed"]:
            left, gone, end = left + text[end:offset], plain(text[offset : offset + length]), offset + length
            assert len(gone.split()) >= repeated_lines.MIN_WORDS
            assert any(gone in plain(t) for t in earlier) or plain(text[: offset + length]).count(gone[:200]) > 1
        assert r["text"] == (text if text is None else left + text[end:]) and r["n_removed"] == len(r["removed"])
    assert sum(r["n_removed"] for r in after) > 3
    assert rows(repeated_lines.remove_repeated_lines(no_docs)) == []


def test_passages_inside_lines_against_all_runs(spark):
    # Made-up sentences; passages are pasted between the words of others.
    rng = random.Random(12)
    prose = lambda n: " ".join(sentence(rng, rng.randint(2, 14)).capitalize() + rng.choice([". ", ".\n", "! "]) for _ in range(n)).replace("\n ", "\n").strip()
    shared = [prose(9) for _ in range(6)]
    texts = []
    for _ in range(80):
        words = prose(rng.randint(1, 12)).split(" ")
        for passage in rng.sample(shared, rng.randint(0, 2)):
            words.insert(rng.randint(0, len(words)), passage)
        texts.append(" ".join(words))
    texts[40] = texts[3]
    seen, expected = set(), []
    for text in texts:
        starts, words, _ = repeated_lines.pieces(text)
        gone, mine = [], set()
        for a, b in itertools.combinations(range(len(words) + 1), 2):
            run = " ".join(words[a:b])
            if len(run.split()) >= repeated_lines.RUN_WORDS:
                gone += [{"start": starts[a], "end": starts[b]}] if run in seen else []
                mine.add(run)
        seen |= mine
        expected.append([tuple(c.values()) for c in repeated_lines.chains(text, gone, repeated_lines.MIN_WORDS)])
    df = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, removed int, spans string")
    found = repeated_lines.remove_repeated_lines(df).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r["removed"]] for r in found] == expected
    assert all(sum(" ".join(p.split()) in " ".join(r["text"].split()) for r in found) <= 1 for p in shared)


def test_rows_with_equal_id_and_text_keep_the_same(spark):
    text = " ".join("Made up words number %d stand here for the test." % i for i in range(9))
    df = spark.createDataFrame([(1, text), (1, text), (2, text), (2, "Other."), (None, text)], "doc_id long, text string")
    found = repeated_lines.remove_repeated_lines(df).collect()
    assert sorted(((r["doc_id"] or 0), r["text"]) for r in found) == [(0, text), (1, text), (1, text), (2, ""), (2, "Other.")]


def test_wrapped_passages_stay_once(spark):
    rng = random.Random(8)
    words = sentence(rng, 65).split()
    wrap = lambda n: "\n".join(" ".join(words[i : i + n]) for i in range(0, len(words), n))
    heading = "A heading of five words"
    texts = [
        f"{heading}\n\n{wrap(10)}\n\nFirst end.",
        f"{heading}\n\n{wrap(10)}\n\nSecond end.",
        f"Third start\n{wrap(10)}\nthird end.",
        f"{heading}\n\n{wrap(13)}\n\nFourth end.",
        f"{heading}\n\n{wrap(99)}\n\nFifth end.",
    ]
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["text"] for r in found.orderBy("doc_id").collect()] == [
        texts[0],
        f"{heading}\n\nSecond end.",
        "Third start\nthird end.",
        f"{heading}\n\nFourth end.",
        f"{heading}\n\nFifth end.",
    ]


def test_packing_places_every_piece_once(docs, no_docs):
    definition = tokenizer_json("word_bpe_49k.json")
    encoder = WordEncoder(definition)
    found = sorted(rows(packing.pack(docs, definition, capacity=100)), key=lambda r: (r["sequence_id"], r["offset"]))
    assert all(b["offset"] == (a["offset"] + a["length"] if a["sequence_id"] == b["sequence_id"] else 0) for a, b in zip(found, found[1:]))
    assert max(r["offset"] + r["length"] for r in found) <= 100
    expected = Counter()
    for r in docs.collect():
        ids = encoder.encode(r["text"]) + struct.pack("<I", 0)
        expected.update((r["doc_id"], n, at // 4, len(ids[at : at + 400]) // 4, crc32(ids[at : at + 400])) for n, at in enumerate(range(0, len(ids), 400)))
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found) == expected
    assert rows(packing.pack(no_docs, definition)) == []


def test_plans_need_no_more_sequences_than_best_fit():
    for seed in range(60):
        rng = random.Random(seed)
        capacity = rng.choice([10, 37, 100])
        sizes = [min(capacity, max(1, int(rng.lognormvariate(0, 1.2) * capacity / 3))) for _ in range(rng.choice([1, 7, 300]))]
        plan, room = packing.plan_sequences(Counter(sizes), capacity), []
        for size in sorted(sizes, reverse=True):
            fitting = [i for i, r in enumerate(room) if r >= size]
            if fitting:
                room[min(fitting, key=room.__getitem__)] -= size
            else:
                room.append(capacity - size)
        used = Counter()
        for number, held in plan:
            assert sum(n * k for n, k in held) <= capacity
            used.update({n: k * number for n, k in held})
        assert used == Counter(sizes) and sum(n for n, _ in plan) <= len(room)


def test_shuffle_keeps_rows_and_balances_shards(spark, docs, no_docs):
    path = run_dir(spark, "shuffled")
    shuffling.write_shuffled(docs, path, shards=4, bucket_bytes=20_000)
    found = rows(spark.read.parquet(path))
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert [r["doc_id"] for r in found] != sorted((r["doc_id"] for r in found), key=lambda i: i or 0)
    shuffling.write_shuffled(no_docs, run_dir(spark, "shuffled"))


def test_shuffled_order_is_random(spark):
    """Over many seeds, every row comes to every place about equally often, and
    neighbours do not stay together."""
    df, firsts, together = spark.createDataFrame([(i, "x" * 50, 0) for i in range(24)], "doc_id long, text string, _bucket int"), Counter(), 0
    for seed in range(60):
        path = run_dir(spark, "shuffled")
        shuffling.write_shuffled(df, path, shards=1, seed=seed, bucket_bytes=700)
        order = [r["doc_id"] for r in spark.read.parquet(path).orderBy("slot").collect()]
        assert sorted(order) == list(range(24))
        firsts.update(i // 6 for i in order[:6])
        together += sum(b == a + 1 for a, b in zip(order, order[1:]))
    # 90 of each quarter and 57.5 pairs are expected.
    assert all(50 < firsts[quarter] < 130 for quarter in range(4)) and together < 100


def test_quality_on_held_out_texts(spark):
    """Made-up prose against the same words in capitals or with signs between."""
    rng = random.Random(2)
    good = [sentence(rng, rng.randint(20, 200)) for _ in range(150)]
    bad = [rng.choice([sentence(rng, 60).upper(), sentence(rng, 60).replace(" ", " | ")]) for _ in range(150)]
    texts = spark.createDataFrame([*enumerate(good + bad), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(900, 1), (901, None)], "doc_id long, label int")
    model = quality.train(texts, labels.where("doc_id % 3 != 1"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_documents(texts, model).collect()}
    held_out = [i for i in range(300) if i % 3 == 1]
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 302
    assert np.mean([(scores[i] >= 0.5) == (i < 150) for i in held_out]) > 0.95
    one_sided = quality.train(texts, labels.where("label = 1"))
    assert {r["score"] for r in quality.score_documents(texts, one_sided).collect()} == {0.5}


def test_fit_settles_on_separable_columns():
    """Large, dependent columns that one step of Newton's method overshoots on."""
    rng = np.random.default_rng(4)
    y = np.r_[np.zeros(900), np.ones(100)]
    x = np.c_[np.ones(1000), y * 3 + rng.standard_normal(1000) / 2, rng.standard_normal((1000, 2))]
    x = np.c_[x, x[:, 1:] ** 2, x[:, 1:] ** 3]
    weights = quality._fit(x, y)
    assert np.abs(weights).max() < 1e3 and np.mean((x @ weights > 0) == y) > 0.97
