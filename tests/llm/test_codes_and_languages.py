"""Rearranged texts, vector codes and language prediction on small made-up tables."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import infilling, jobs
from marketlens.llm.infilling import UnitList, fill_in_middle, restored
from marketlens.llm.languages import predicted_language, train_language_model
from marketlens.llm.vector_codes import compressed_vectors, hilbert_places, nearest_entries, shortlist

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "one", " two words ", "\n\ttab  and\r\nlines", "中文 \U0001f600 é", "a <S> marker", "<<P", "\x1c\x85 \xa0", *["w " * n for n in range(1, 60)], "long " * 5000]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("characters", [7, 1 << 20])
def test_unit_lists_add_up_to_every_rank(monkeypatch, characters):
    monkeypatch.setattr(infilling, "SLICE", characters)
    for text in TEXTS[1:]:
        units, ends = UNITS.findall(text), UnitList(text)
        assert len(ends) == len(units)
        places = np.cumsum([0, *map(len, units)])
        for rank in {0, len(units) // 3, len(units) // 2, max(0, len(units) - 1), len(units)}:
            assert ends.characters_before(rank) == places[rank]


def _rearranged(key, text):
    text = text or ""
    units, digest = UNITS.findall(text), hashlib.sha256(f"42:{key}".encode()).hexdigest()
    drawn = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or drawn[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(d % (len(units) + 1) for d in drawn[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if drawn[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_a_plain_version_and_come_back(spark):
    docs = spark.createDataFrame([(i, text, "clashes") for i, text in enumerate(TEXTS * 3)], "doc_id long, text string, form string").repartition(3)
    rows = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == 3 * len(TEXTS) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == _rearranged(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_the_job_reports_digests_of_rearranged_texts(spark, scratch):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in jobs.rearrange_documents(spark, scratch).collect()}
    for i, text in enumerate(TEXTS):
        *numbers, output = _rearranged(i, text)
        assert rows[i] == (*numbers, _sha(output), _sha(text or ""))
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbouring_cells(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
    places = hilbert_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("size", [50, 1 << 25])
def test_shortlists_hold_the_nearest_entry(size):
    draw = np.random.default_rng(size)
    book = draw.integers(-size, size, (40, 4))
    book[7] = book[3]
    for _ in range(50):
        points = draw.integers(-size, size, 4) + draw.integers(-size // 9, size // 9, (20, 4))
        listed = shortlist(book, points.min(0), points.max(0))
        distances = ((points[:, None] - book[None]) ** 2).sum(2)
        entry, error = nearest_entries(points, book, listed)
        assert (entry == distances.argmin(1)).all() and (error == distances.min(1)).all()


def _plain_codes(vectors, labels, entries, rounds):
    parts = np.floor(vectors * 1024).astype(np.int64).reshape(len(vectors), 4, -1)
    books = parts[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distances = ((parts[:, :, None] - books[None]) ** 2).sum(3)
        nearest = distances.argmin(2)
        if last:
            break
        for p in range(4):
            for e in set(nearest[:, p]):
                own = parts[nearest[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own)
    errors = distances.min(2).sum(1)
    return ["".join(f"{e:02x}" for e in row) for row in nearest], errors, books


@pytest.mark.parametrize("rows, entries", [(700, 256), (90, 12), (5, 256)])
def test_codes_equal_a_plain_version(spark, rows, entries):
    draw = np.random.default_rng(rows)
    vectors = draw.standard_normal((rows, 8)).astype(np.float32).astype(np.float64)
    vectors[rows // 2 :: 3] = vectors[rows // 2]
    vectors[-1] = 0
    labels = [None if i % 7 == 0 else i % 3 for i in range(rows)]
    unusable = [None, [1.0, None, *[0.0] * 6], [float("nan")] * 8, [float("-inf")] * 8]
    table = [(i, v.tolist(), label, "clashes") for i, (v, label) in enumerate(zip(vectors, labels))] + [(-1 - i, v, 0, "") for i, v in enumerate(unusable)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    found = {r.vec_id: r for r in compressed_vectors(df, entries=entries, block_rows=16, task_blocks=4).collect()}
    codes, errors, books = _plain_codes(vectors, labels, entries, 4)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert sorted(found) == list(range(rows))
    for i in range(rows):
        total = sum(int(e) for e, label in zip(errors, labels) if label == labels[i])
        assert (found[i].code, found[i].error, found[i].label_error, found[i].codebooks_sha256) == (codes[i], errors[i], total, digest)


def test_no_and_uneven_vectors_have_codes(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0], None), (2, [], 1), (3, [1e30] * 5, 1), (3, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    assert {(r.vec_id, r.error) for r in compressed_vectors(df).collect()} == {(1, 0), (2, 0), (3, 0)}
    assert compressed_vectors(df.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    # Made-up languages, each with endings of its own.
    draw, endings = random.Random(3), {"aa": ["tion", "ing", "the"], "bb": ["ción", "los", "que"], "cc": ["ung", "über", "sch"]}
    words = lambda name, n: " ".join("".join(draw.choices("abdeinorst", k=3)) + draw.choice(endings[name]) for _ in range(n))
    rows = [(i, words(name, draw.choice([4, 40, 400])), name) for i, name in enumerate(draw.choices(list(endings), k=400))]
    known = spark.createDataFrame([(i, t, n if i % 9 else None) for i, t, n in rows[:300]] + [(900, None, "aa"), (901, "123", "dd")], "doc_id long, text string, lang string")
    model = train_language_model(known)
    assert model.languages == ["aa", "bb", "cc"]
    odd = [None, "", " \n", "12 + 3 = 15"]
    texts = spark.createDataFrame([(t,) for _, t, _ in rows[300:]] + [(t,) for t in odd], "text string").coalesce(1)
    found = [r.p for r in texts.select(predicted_language(F.col("text"), model).alias("p")).collect()]
    assert np.mean([p.language == name for p, (_, _, name) in zip(found, rows[300:])]) >= 0.97
    assert all((p.language, p.score) == ("und", 0.0) for p in found[100:]) and all(0 <= p.score <= 1 for p in found)
    assert train_language_model(known.limit(0)).network is None
    assert texts.select(predicted_language(F.col("text"), train_language_model(known.limit(0))).alias("p")).first().p.language == "und"
