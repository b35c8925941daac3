"""Encoding, near-duplicates, repeated passages, quality, sharding and packing on small made-up texts."""

import json
import os
import random
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import pack_sequences
from marketlens.llm import jobs, simhash
from marketlens.llm.bpe import BytePairCodec, BytePairVocabulary
from marketlens.llm.packing import bucket_lengths, packed
from marketlens.llm.passages import remove_repeated_passages
from marketlens.llm.quality import quality_score, train_quality_model
from marketlens.llm.sharding import with_shards
from marketlens.llm.simhash import fingerprint_of, linked_fingerprints, near_duplicates
from marketlens.llm.tables import numbered

DOCS = "doc_id long, text string, source string"
ODD = [None, "", "   ", "one", "two words", "\n\ttab  and\r\nlines ", "中文 \U0001f600", "<|endoftext|> spelled out"]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_tokenizers_library(vocabulary_path):
    from tokenizers import Tokenizer

    with open(vocabulary_path, encoding="utf-8") as file:
        ours = BytePairVocabulary(file.read())
    theirs, draw = Tokenizer.from_file(vocabulary_path), random.Random(5)
    parts = ["a", "the", " ", "  ", "\n", "'s", "é", "1", "!!", "<|endoftext|>", "中", "\U0001f600", "\x1c", "Ᲊ", "ing", ".", "\xa0"]
    texts = ODD[1:] + ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)]
    texts += ["".join(draw.choices("aehinrst", k=draw.randint(1, 60))) for _ in range(2000)] + ["a" * 5000]
    for text, together in zip(texts, ours.encode_all(pa.array(texts)), strict=True):
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert list(array("i", ours.encode(text))) == ids, text
        assert together == ours.encode(text), text
        assert ours.decode(np.array(ids, np.int32)) == theirs.decode(ids, skip_special_tokens=False)


def test_encoded_columns_round_trip(spark, vocabulary_path):
    codec = BytePairCodec(spark, vocabulary_path)
    rows = _docs(spark, ODD).withColumn("ids", codec.encode(F.col("text"))).withColumn("back", codec.decode(F.col("ids"))).collect()
    assert {r.doc_id: r.back for r in rows} == {i: t or "" for i, t in enumerate(ODD)}
    assert all(r.ids == [] for r in rows if not r.text)


def _brute_components(prints, max_bits):
    least = dict(enumerate(range(len(prints))))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin((a ^ b) & (1 << 64) - 1).count("1") <= max_bits and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_near_duplicates_equal_brute_force(spark):
    draw, words = random.Random(2), [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        base = draw.choices(words, k=250)
        texts.append(" ".join(base))
        for _ in range(3):
            base[draw.randrange(250)] = draw.choice(words)
            texts.append(" ".join(base).upper())
    texts += [*ODD, *ODD, texts[0], texts[0]]
    found = near_duplicates(_docs(spark, texts), shingle_words=3, max_bits=3).collect()
    expected = _brute_components([fingerprint_of(t, 3) for t in texts], 3)
    assert len(found) == len(texts) and {r.doc_id: r.component for r in found} == expected
    assert len(set(expected.values())) < len(texts) - 30


def test_index_of_fingerprints_needs_no_driver_memory(spark):
    plan = linked_fingerprints(spark.range(100).toDF("print"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprints_are_indexed_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PRINTS_PER_TASK", 10)
    found = linked_fingerprints(spark.range(95).toDF("print"))
    assert ", 10), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    expected = [(a, b) for b in range(95) for a in range(b) if (a ^ b).bit_count() <= 3]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    from xxhash import xxh64_intdigest

    hashes = [xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"c d a")]
    bits = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) >= 2)
    assert fingerprint_of("A b\tC  d\na", 3) & (1 << 64) - 1 == bits
    assert fingerprint_of("x Y", 3) & (1 << 64) - 1 == xxh64_intdigest(b"x y", 42)
    assert fingerprint_of(" \n", 3) == fingerprint_of(None, 3) == 0


def _brute_cut(texts, window):
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(d[i : i + window]) for d in words for i in range(len(d) - window + 1))
    out = []
    for d in words:
        gone = set()
        for i in range(len(d) - window + 1):
            if seen[tuple(d[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(d), len(gone), [w for i, w in enumerate(d) if i not in gone]))
    return out


@pytest.mark.parametrize("window, seed", [(35, 8), (6, 2), (3, 3)])
def test_repeated_passages_equal_brute_force(spark, window, seed):
    draw, words = random.Random(window), [f"w{i}" for i in range(40)]
    passages = [draw.choices(words, k=draw.randint(window - 1, 3 * window)) for _ in range(4)]
    texts = [*ODD, "x " * 200, "x y " * 60]
    for _ in range(60):
        text = draw.choices(words, k=draw.randint(0, 40)) + draw.choice(passages) + draw.choices(words, k=draw.randint(0, 20))
        texts.append("\n".join(text[: draw.randint(1, len(text))]))
    texts += [texts[-1], texts[-1]]
    docs = _docs(spark, texts).withColumn("n_words", F.lit("clashes"))
    found = {r.doc_id: r for r in remove_repeated_passages(docs, window=window, seed=seed).collect()}
    assert len(found) == len(texts)
    for i, (n, removed, kept) in enumerate(_brute_cut(texts, window)):
        assert (found[i].n_words, found[i].n_removed, (found[i].text or "").split()) == (n, removed, kept)
        if not removed:
            assert found[i].text == texts[i]


def test_quality_classifier_on_held_out_texts(spark):
    draw, good = random.Random(1), [f"word{i}" for i in range(200)]
    rows = [(i, " ".join(draw.choices(good, k=40)) if i % 3 else "#$ ".join(draw.choices(good, k=40)), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 200] * 2 + [(900, None), (5, 0)], "doc_id long, quality int")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(F.col("text"), train_quality_model(docs, labels)).alias("s")).collect()}
    assert len(scores) == 302 and scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == bool(q) for i, _, q in rows if i >= 200)
    none = train_quality_model(docs, labels.filter("false"))
    assert none.score("anything") == 0.5


def test_an_added_shard_only_takes_rows(spark):
    rows = spark.range(20_000).withColumn("shard", F.lit("clashes"))
    rows = with_shards(with_shards(rows, "id", [1, 1, 2]), "id", [1, 1, 2, 1], into="grown")
    counts = {(r.shard, r.grown): r["count"] for r in rows.groupBy("shard", "grown").count().collect()}
    assert all(a == b or b == 3 for a, b in counts)
    shares = [sum(n for (a, _), n in counts.items() if a == s) / 20_000 for s in range(3)]
    assert np.allclose(shares, [0.25, 0.25, 0.5], atol=0.02)
    with pytest.raises(ValueError):
        with_shards(rows, "id", [])


def test_rows_are_numbered_without_gaps_in_every_group(spark):
    rows = spark.range(5000, numPartitions=7).withColumn("g", F.when(F.col("id") % 3 > 0, F.col("id") % 2))
    found = numbered(rows.union(rows), "g", "n").toPandas()
    assert len(found) == 10_000
    for _, group in found.groupby("g", dropna=False):
        assert sorted(group.n) == list(range(len(group)))
    assert numbered(rows.limit(0), "g", "n").count() == 0


def test_bucket_lengths_are_optimal():
    from itertools import combinations

    draw = np.random.default_rng(3)
    for _ in range(20):
        lengths, counts = np.sort(draw.choice(50, 8, replace=False)) + 1, draw.integers(1, 20, 8)
        waste = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))
        best = min(waste([*some, lengths[-1]]) for some in combinations(lengths[:-1], 2))
        assert waste(bucket_lengths(lengths, counts, 3)) == best


def test_packing_keeps_every_token_within_the_budget(spark):
    lengths = [None, 0, 1, 16, 17, 64, 65, 128, 1000, *range(1, 60), *[7] * 100]
    docs = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long").withColumn("batch", F.lit("clashes"))
    found = packed(docs, F.col("length"), max_length=64, buckets=3, batch_tokens=256, multiple=16).toPandas()
    assert found.groupby("doc_id").n_tokens.sum().to_dict() == {i: n or 0 for i, n in enumerate(lengths)}
    full = found[found.n_tokens > 0]
    assert (full.n_tokens <= full.bucket_tokens).all() and full.bucket_tokens.nunique() <= 3 and found[found.n_tokens == 0].batch.isna().all()
    assert not full.duplicated(["bucket_tokens", "batch", "place"]).any()
    assert (full.groupby(["bucket_tokens", "batch"]).bucket_tokens.sum() <= 256).all()


def test_packed_sequences_hold_the_whole_text(spark):
    texts = [*ODD, "x" * 8192, "x" * 8193, "a" + "é\U0001f600" * 9000]
    docs = _docs(spark, texts).withColumn("batch", F.lit("clashes"))
    docs = docs.union(docs.filter("doc_id = 10").withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.union(docs.filter("doc_id = 9"))  # ids may be missing or repeat
    found = pack_sequences(spark, docs, "").toPandas()
    assert all(n == len(t or b"") for n, t in zip(found.n_tokens, found.text)) and found.n_tokens.max() == 8192
    assert sorted(found[found.doc_id == 9].sequence) == [0, 0, 1, 1]
    for i, text in [*enumerate(texts), (None, texts[10])]:
        own = found[found.doc_id.isna() if i is None else found.doc_id == i].drop_duplicates("sequence").sort_values("sequence")
        assert (own.text.iloc[0] is None) if text is None else b"".join(own.text) == text.encode()
    full = found[found.n_tokens > 0]
    assert not full.duplicated(["bucket_tokens", "batch", "place"]).any()


def test_documents_are_packed_by_their_tokens(spark, scratch, vocabulary_path):
    from tokenizers import Tokenizer

    texts = [*ODD, "the house " * 5000]
    _docs(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    found = jobs.pack_documents(spark, scratch, vocabulary_path).toPandas()
    theirs = Tokenizer.from_file(vocabulary_path)
    assert found.groupby("doc_id").n_tokens.sum().to_dict() == {i: len(theirs.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_a_spelled_out_separator_counts_as_text(spark, scratch, vocabulary_path):
    from tokenizers import Tokenizer

    texts = [*ODD, "<|endoftext|>", "a<|endoftext|><|endoftext|> b  c", "plain again"]
    _docs(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.n_tokens for r in jobs.count_document_tokens(spark, scratch, vocabulary_path).collect()}
    with open(vocabulary_path, encoding="utf-8") as file:
        theirs = Tokenizer.from_str(json.dumps(json.load(file) | {"added_tokens": []}))
    assert found == {i: len(theirs.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_empty_tables(spark):
    empty = _docs(spark, ["x"]).limit(0)
    assert near_duplicates(empty).count() == remove_repeated_passages(empty).count() == 0
    assert packed(empty, F.length("text")).count() == pack_sequences(spark, empty, "").count() == 0
