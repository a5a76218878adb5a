"""The toxicity classifier on texts made up for the test: held-out accuracy, thresholds, gradients and odd texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tastecircle.llm import toxicity

# Invented marker words stand for insults; each language has its own.
MARKERS = {"aa": ["grobnik", "grobnak", "grobtul"], "bb": ["vexomu", "vexari", "vexule"]}
PLAIN = {"aa": ["tree", "house", "river", "walks", "stone", "green"], "bb": ["arbo", "domo", "rivero", "iras", "stono", "verda"]}


def texts(count, seed, long=False):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(count):
        language, toxic = ("aa", "bb")[i % 2], i // 2 % 2
        found = list(rng.choice(PLAIN[language], 2000 if long else rng.integers(5, 40)))
        if toxic:
            found.insert(int(rng.integers(len(found))), str(rng.choice(MARKERS[language])))
        out.append((language, " ".join(found), toxic))
    return out


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.train(spark.createDataFrame(texts(600, 1), "lang string, text string, toxic int"))


def scored(spark, model, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, score string")
    return {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}


@pytest.mark.parametrize("long", [False, True])
def test_held_out_texts(spark, model, long):
    held_out = texts(200, 2, long)
    got = scored(spark, model, [t for _, t, _ in held_out])
    right = sum(got[i]["predicted"] == toxic for i, (_, _, toxic) in enumerate(held_out))
    assert right >= 190
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got.values())


def test_odd_texts(spark, model):
    very_long = "tree " * 300_000
    rows = [None, "", " \n ", "?!", "grobnik", "grobnik", very_long + "grobnik", very_long]
    got = scored(spark, model, rows)
    assert len(got) == len(rows)
    assert len({got[i]["score"] for i in range(4)}) == 1
    assert got[4]["score"] == got[5]["score"] and got[6]["predicted"] == 1 and got[7]["predicted"] == 0
    assert scored(spark, model, []) == {}


def test_neighbours_in_a_batch_do_not_matter(model):
    def score(rows):
        _, _, data, offsets = next(toxicity.chunks(pa.array(rows, pa.string())))
        return model.scores(model.responses(*toxicity.word_numbers(data, offsets))[0])
    rows = ["grobnik", "", "tree house", "a", "vexomu verda", "river"]
    assert np.allclose(score(rows), [score([r])[0] for r in rows], atol=1e-6)


def test_report_learns_from_the_other_documents_only(spark, write_tables):
    schema = "doc_id long, quality int, toxic int"
    rows = [(i, t, language, "web", len(t)) for i, (language, t, _) in enumerate(texts(400, 3))]
    truth = {i: toxic for i, (_, _, toxic) in enumerate(texts(400, 3))}
    held_out = {i for i in truth if zlib.crc32(str(i).encode()) % 3 == 1}
    flipped = {i: 1 - t if i in held_out else t for i, t in truth.items()}
    results = []
    for marks in (truth, flipped):
        folder = write_tables(documents=rows, labels=([(i, 1, t) for i, t in marks.items()], schema))
        got = toxicity.toxicity_report(spark, folder).collect()
        assert {r["doc_id"] for r in got if r["held_out"]} == held_out and len(got) == 400
        results.append(sorted((r["doc_id"], r["score"]) for r in got))
    assert results[0] == results[1]
    assert sum((s >= 0.7) == truth[i] for i, s in results[0] if i in held_out) > 0.9 * len(held_out)


def test_without_labels_or_documents(spark, write_tables):
    schema = "doc_id long, quality int, toxic int"
    got = toxicity.toxicity_report(spark, write_tables(documents=[(1, "tree"), (2, None)], labels=([], schema))).collect()
    assert [r["predicted"] for r in got] == [0, 0]
    assert toxicity.toxicity_report(spark, write_tables(documents=[], labels=([(1, 1, 1)], schema))).collect() == []


def test_training_sample_counts_copies_once(spark):
    # A very frequent text must not displace the few others of its language.
    docs = spark.createDataFrame([(i, "same" if i < 900 else f"text {i}", "aa") for i in range(910)], "doc_id long, text string, lang string")
    labels = spark.range(910).selectExpr("id AS doc_id", "1 AS toxic")
    found = [r["text"] for r in toxicity.training_texts(docs, labels).collect()]
    assert len(found) == 11
    assert set(found) == {"same", *(f"text {i}" for i in range(900, 910))}


def test_every_labelled_text_is_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TEXTS_PER_TASK", 400)
    # Made-up texts: one insult occurs only after thousands of others, in texts longer than most.
    rows = texts(2_400, 4) + [("aa", "tree " * 5_000 + f"{i} zulpark", 1) for i in range(40)]
    docs = spark.createDataFrame([(i, t, language) for i, (language, t, _) in enumerate(rows)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, _, toxic) in enumerate(rows)], "doc_id long, toxic int")
    examples = toxicity.training_texts(docs, labels)
    assert examples.count() == len({(language, t, toxic) for language, t, toxic in rows})
    got = scored(spark, toxicity.train(examples), ["river zulpark stone", "river stone"])
    assert [got[i]["predicted"] for i in range(2)] == [1, 0]
