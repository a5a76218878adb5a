import random
import zlib

import numpy as np

from tastecircle.llm import language
from tastecircle.llm.tables import documents

SYLLABLES = {"aa": ["the", "ing", "er", "on", "sh"], "bb": ["ción", "os", "que", "ar", "ñ"], "cc": ["日本", "語", "の", "は"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def rows(rng, n=300):
    out = [(i, prose(rng, lang := rng.choice([*SYLLABLES]), rng.randrange(3, 80)), lang, "web", 0) for i in range(n)]
    return out + [(900, None, "aa", "web", 0), (901, "", "aa", "web", 0), (902, "123 !?", None, "web", 0), (903, "🎉", "bb", "web", 0),
                  (904, prose(rng, "bb", 30_000), None, "web", 0), (905, "THE 12 SHING", None, None, None)]


def test_held_out_accuracy_and_odd_texts(spark, write_tables):
    table = rows(random.Random(7))
    got = {r.doc_id: r for r in language.language_report(spark, write_tables(table)).collect()}
    assert len(got) == len(table)
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= got[i].score <= 1 for i in got)
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und"] * 4
    assert got[904].lang_pred == "bb" and got[905].lang_pred == "aa"
    held_out = [got[i].lang_pred == lang for i, _, lang, *_ in table[:300] if got[i].held_out]
    assert np.mean(held_out) > 0.97


def test_a_switch_of_language_gives_two_segments(spark, write_tables):
    rng = random.Random(8)
    model = language.train([(lang, text) for _, text, lang, *_ in rows(rng)[:300]])
    docs = documents(spark, write_tables([(1, prose(rng, "aa", 90) + " " + prose(rng, "cc", 50))])).selectExpr("*", "1 AS score")
    [row] = language.label_languages(docs, model).collect()
    assert [(s.lang, s.first_word, s.n_words) for s in row.segments] == [("aa", 0, 90), ("cc", 90, 50)]


def test_forward_backward_equals_enumeration():
    from itertools import product
    rng = np.random.default_rng(1)
    scores, transitions = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
    model = language.ChainModel(["a", "b"], np.zeros((1, 2)), transitions)
    got, _ = model.probabilities(scores, np.array([3, 2]))
    for start, n in ((0, 3), (3, 2)):
        paths = list(product(range(2), repeat=n))
        weight = np.exp([sum(scores[start + i, s] for i, s in enumerate(p)) + sum(transitions[a, b] for a, b in zip(p, p[1:])) for p in paths])
        want = np.array([[weight[[p[i] == s for p in paths]].sum() for s in range(2)] for i in range(n)]) / weight.sum()
        assert np.allclose(got[start:start + n], want)


def test_no_labels_and_no_documents(spark, write_tables):
    assert [r.lang_pred for r in language.language_report(spark, write_tables([(1, "a b", None, "web", 3)])).collect()] == ["und"]
    assert language.language_report(spark, write_tables([])).count() == 0


def test_a_language_of_few_but_frequent_texts_is_learned(spark):
    # Made up for the test: 3000 rows with six texts in one language, 300 different ones in the other.
    docs = spark.createDataFrame([("de", f"text {i % 6}") for i in range(3000)] + [("en", f"other {i}") for i in range(300)], "lang string, text string")
    sample = language.training_sample(docs)
    assert sum(lang == "de" for lang, _ in sample) == 6 and sum(lang == "en" for lang, _ in sample) == language.TRAINING_DOCUMENTS
