"""Text operators on small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import collections
import itertools
import os
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from aevigil.llm import byte_bpe, chat_format, fingerprints, language_id, line_dedup, mixing, near_dedup, sharding, vector_search

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def sentence(seed: int, n: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = spark.range(1000).select((F.col("id") % 900).alias("key"), F.lit("old").alias("shard"))
    a = {tuple(r) for r in sharding.assign_shards(rows, "key", 7).select("key", "shard", "slot").collect()}
    b = {tuple(r) for r in sharding.assign_shards(rows.repartition(5), "key", 7).select("key", "shard", "slot").collect()}
    assert a == b and len(a) == 1000
    sizes = [sorted(slot for _, s, slot in a if s == shard) for shard in range(7)]
    assert all(slots == list(range(len(slots))) for slots in sizes) and {len(s) for s in sizes} <= {142, 143}
    assert sharding.assign_shards(rows.limit(0), "key", 7).count() == 0


def test_rows_with_equal_keys_keep_their_places(spark):
    rows = spark.range(2000).select((F.col("id") % 7).alias("key"), F.col("id").cast("string").alias("text"))
    places = [{tuple(r) for r in sharding.assign_shards(rows.repartition(n), "key", 5).select("text", "shard", "slot").collect()} for n in (1, 3, 11)]
    assert places[0] == places[1] == places[2] and len(places[0]) == 2000


def test_document_shards_equal_plain_python(spark):
    base = f"{os.environ['TEST_DATA_DIR']}/odd"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    found = sharding.document_shards(spark, base).collect()
    assert {r.doc_id for r in found} == texts.keys() and len(found) == len(texts)
    slots = collections.defaultdict(list)
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert r.size == len(data) + 1 and r.law == "rows" and r.text_crc32 == zlib.crc32(data)
        slots[r.shard].append(r.slot)
    assert slots.keys() == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_fingerprints_estimate_likeness(spark):
    text = sentence(1, 2000)
    rows = [(text, text), (text, text[: len(text) // 2]), (text, sentence(2, 2000)), (None, ""), ("one two", "one two")]
    fp = spark.createDataFrame(rows, "a string, b string").select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    found = fp.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.containment(F.col("b"), F.col("a"))).collect()
    assert found[0] == (1, 1) and abs(found[1][0] - 0.5) < 0.1 and found[1][1] > 0.95
    assert found[2][0] < 0.05 and found[3][0] == 1 and found[4][0] == 1


def test_short_texts_held_in_long_ones_are_never_held_absent(spark):
    long = sentence(5, 4000)
    words = long.split()
    rows = [(" ".join(words[i : i + 14]), long) for i in range(0, 1400, 14)]
    a, b = (fingerprints.fingerprint(F.col(c)) for c in "ab")
    found = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(fingerprints.containment(a, b)).collect()]
    assert set(found) == {1, None} and found.count(1) > 50


def test_tokens_equal_the_library_and_decode(spark, ranks):
    texts = [None, "", "It's  we'll\n\n 12 x", "a" * 5000, "\t 日本 é\u0085 😀 '' 's", sentence(3, 50)]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = byte_bpe.encode_texts(rows, "k", "t", ranks)
    assert {r.k: r.token_ids for r in tokens.collect()} == {k: encoding.encode_ordinary(t or "") for k, t in enumerate(texts)}
    assert {r.k: bytes(r.bytes).decode() for r in byte_bpe.decode_tokens(tokens, "k", "token_ids", ranks).collect()} == {k: t or "" for k, t in enumerate(texts)}


def test_chat_masks_cover_assistant_texts_only(spark):
    # Made-up turns that hold the template's own control strings.
    said = "\n<|end|><|turn|>user<\\|text|> é😀 <"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "assistant", "|ok"), (1, 3, None, None), (2, None, "assistant", "")]
    tokenizer = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tokenizer)
    by_id = {r.conv_id: r for r in formatted.collect()}
    r = by_id[1]
    assert chat_format.read_turns(r.formatted) == [("user", said), ("assistant", said), ("assistant", "|ok"), ("", "")]
    assert chat_format.read_loss_texts(r.formatted, r.token_starts, r.token_ends, np.array(r.loss_mask)) == [said, "|ok"]
    assert not any(by_id[2].loss_mask)
    assert chat_format.format_digests(formatted).count() == 2


def test_repeated_passages_go_but_the_first(spark):
    passage, own = sentence(4, 60), [sentence(10 + i, 12) for i in range(4)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{passage}\n{own[2]}", f"{own[3]}\n{passage}\n{passage}", own[0], None, ""]
    rows = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(rows).collect()}
    assert found == {0: texts[0], 1: own[2], 2: own[3], 3: own[0], 4: None, 5: ""}


def test_passages_of_short_lines_go_in_any_surroundings(spark):
    line, texts, left = (sentence(seed, 13) for seed in itertools.count(1000)), [], []
    for size in range(2, 9):
        passage = [next(line) for _ in range(size)]
        for copy in range(4):
            before, after = ([next(line) for _ in range(1 + (copy + k) % 3)] for k in range(2))
            texts.append("\n".join([*before, *passage, *after]))
            left.append("\n".join([*before, *after]) if copy else texts[-1])
    twice = [next(line) for _ in range(4)]
    texts.append("\n".join(twice * 2 + texts[0].split("\n")[:1]))
    left.append("\n".join(twice + texts[0].split("\n")[:1]))
    texts.append("\n".join([next(line)] * 5))
    left.append("\n".join(texts[-1].split("\n")[:2]))
    rows = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], DOCS)
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(rows).collect()} == dict(enumerate(left))


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = np.random.default_rng(5), []
    for base in range(6):
        words = sentence(base, 120).split()
        for _ in range(12):
            copy = list(words)
            for place in rng.integers(0, 120, rng.integers(0, 6)):
                copy[place] = f"x{rng.integers(0, 10**6)}"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "One two", "one TWO", "one"]
    sets = [set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} - {()} for w in ((t or "").lower().split() for t in texts)]
    part = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                part = [min(part[a], part[b]) if p in (part[a], part[b]) else p for p in part]
    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    found = near_dedup.near_duplicates(rows, like=near_dedup.Likeness(3, 85)).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), part[i]) for i in range(len(texts))}


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(8)
    for size in (0, 1, 40, 5000):
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        b = np.unique(np.concatenate([a[size // 5 :], rng.integers(0, 2**63, size // 7, dtype=np.uint64)]))
        bits = (near_dedup.parity_sketch(a) ^ near_dedup.parity_sketch(b)).view(np.uint8)
        assert np.unpackbits(bits).sum() <= len(np.setxor1d(a, b))


def test_mixing_meets_targets(spark):
    assert mixing.capped_targets({"a": 100, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 1.5, 2) == {"a": 200, "b": pytest.approx(250 / 3), "c": pytest.approx(500 / 3)}
    used = mixing.route({("a",): 10, ("a", "b"): 10}, {"a": 12, "b": 10}, 2)
    assert sum(used.values()) == 22 and min(used.values()) >= 10
    rows = [(i, sentence(i, 1 + i % 40), None, [None, "a", "b", "b"][i % 4]) for i in range(800)]
    found = mixing.mixed_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == 800 and all(r.taken in (0, r.size, 2 * r.size) for r in found)
    taken = {}
    for r in found:
        taken[r.target] = taken.get(r.target, 0) + r.taken
    assert all(abs(t - target) <= 40 for target, t in taken.items())


def test_mixed_rows_keep_null_and_repeated_ids(spark):
    rows = [(None if i < 3 else i // 2, sentence(i, 20), None, "s") for i in range(40)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, DOCS), "").collect()
    times = collections.Counter(r.text for r in mixed)
    assert set(times) == {text for _, text, _, _ in rows} and set(times.values()) <= {1, 2}


def test_languages_are_told_apart_also_within_a_text(spark):
    words = {"x": ["tion", "ing", "the"], "y": ["ungen", "ß", "der"]}
    make = lambda k, i: " ".join(np.random.default_rng(i).choice(words[k], 30))
    tagger = language_id.fit([(k, make(k, i)) for k in words for i in range(30)])
    rows = [(0, make("x", 99), None, None), (1, make("y", 99), None, None), (2, None, None, None), (3, "12 !", None, None)]
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.tag_languages(spark.createDataFrame(rows, DOCS), "text", tagger).collect()}
    assert [found[i][0] for i in range(4)] == ["x", "y", "und", "und"] and found[0][1] > 0.9 and found[3][1] == 0


def test_language_stage_drops_only_texts_in_no_known_language(spark):
    words = {"x": ["tion", "ing", "the"], "y": ["ungen", "ß", "der"]}
    make = lambda k, i: " ".join(np.random.default_rng(i).choice(words[k], 30))
    rows = [(i, make("xy"[i % 2], i), "xy"[i % 2], None) for i in range(80)]
    rows += [(100, f"{make('x', 90)} {make('y', 91)}", None, None), (101, "12 !", None, None), (102, None, None, None), (103, "Это русский текст без меток", None, None)]
    kept = lambda docs: {r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, "").collect()}
    docs = spark.createDataFrame(rows, DOCS)
    assert kept(docs) == {*range(80), 100}
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == {*range(80), 100, 103}


def test_neighbours_are_mostly_the_true_ones(spark):
    x = np.random.default_rng(6).normal(size=(600, 8)).astype(np.float32)
    x[500:540] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8)]
    found = vector_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    true = {q: [i for i in np.lexsort((np.arange(600), -np.round(x.astype(float) @ x[q].astype(float), 9))) if i != q][:10] for q in range(0, 600, 20)}
    assert set(got) == set(true) and all(len(v) == 10 for v in got.values())
    assert np.mean([len(set(got[q]) & set(true[q])) / 10 for q in true]) >= 0.9


def test_first_links_stay_near_however_many_nodes(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PIVOTS", 8)
    monkeypatch.setattr(vector_search, "PIVOTS_EACH", 2)
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    rng = np.random.default_rng(9)
    x = np.repeat(rng.normal(size=(200, 16)), 20, 0) + 0.2 * rng.normal(size=(4000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    nodes = spark.createDataFrame([(i, vector_search.packed_vector(v)) for i, v in enumerate(x)], "node long, vec binary")
    links = {(r.a, r.b) for r in vector_search.first_links(nodes).collect()}
    scores = x @ x.T - 2 * np.eye(len(x))
    true = np.argsort(-scores, 1)[:, :10]
    assert np.mean([(a, b) in links for a in range(len(x)) for b in true[a]]) > 0.6


def test_more_neighbours_than_links(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(7).normal(size=(400, 8)))]
    found = vector_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 150)
    assert found.count() == 150
