import random

import numpy as np
import pyarrow as pa

from tastecircle.llm import near_duplicates
from tastecircle.llm.tables import documents


def shingle_set(text, size=5):
    w = (text or "").lower().split()
    return {tuple(w[i:i + size]) for i in range(max(len(w) - size, 0) + 1)} if w else set()


def jaccard(a, b):
    a, b = shingle_set(a), shingle_set(b)
    return len(a & b) / len(a | b) if a | b else 0.0


def prose(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(rng):
    texts = [prose(rng, rng.randrange(120, 300)) for _ in range(150)]
    texts += [edited(rng, t, rng.randrange(1, 4)) for t in texts[:60] for _ in range(rng.randrange(4))]
    shared = prose(rng, 100)
    texts += [shared + " " + prose(rng, 60) for _ in range(80)]
    texts += texts[:20] + [t.upper() for t in texts[20:25]]
    texts += ["a b", "a  B\n", "a c", None, None, "", "", " \n"]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def brute_classes(texts):
    label = {i: i for i in texts}
    find = lambda i: i if label[i] == i else find(label[i])
    for i in texts:
        for j in range(i):
            if jaccard(texts[i], texts[j]) >= 0.8:
                a, b = sorted((find(i), find(j)))
                label[b] = a
    return {i: find(i) for i in texts}


def test_classes_equal_brute_force(spark, write_tables):
    texts = corpus(random.Random(11))
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_report(spark, write_tables(list(texts.items()))).collect()}
    assert got == brute_classes(texts)


def test_an_original_and_its_edited_copies_are_one_class(spark, write_tables):
    rng = random.Random(6)
    original = prose(rng, 200).split()
    texts = {500: " ".join(original)}
    for i in [*range(500), *range(501, 1001)]:
        copy = list(original)
        for place in rng.sample(range(10, 190), 4):
            copy[place] = f"new{rng.randrange(10**6)}"
        texts[i] = " ".join(copy)
    near = {i for i in texts if jaccard(texts[i], texts[500]) >= 0.8}
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_report(spark, write_tables(list(texts.items()))).collect()}
    assert len(near) > 900 and len({got[i] for i in near}) == 1


def test_members_that_resemble_no_leader_are_linked(spark, write_tables):
    rng = random.Random(7)
    frame = prose(rng, 200).split()
    texts = {}
    for i in range(0, 600, 2):
        page = list(frame)
        for place in rng.sample(range(10, 190), 6):
            page[place] = f"new{rng.randrange(10**6)}"
        texts[i], page[100] = " ".join(page), f"last{i}"
        texts[i + 1] = " ".join(page)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_report(spark, write_tables(list(texts.items()))).collect()}
    assert got == brute_classes(texts)


def test_one_document_of_each_class_stays(spark, write_tables):
    texts = {1: "a b c", 2: "A b  c", 3: "x", 4: None, 5: None}
    docs = documents(spark, write_tables(list(texts.items()))).selectExpr("*", "1 AS class_id", "2 AS keys", "3 AS a")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]


def test_signatures_estimate_the_probability_jaccard_similarity():
    rng = np.random.default_rng(2)
    shingle = rng.integers(0, 2**63, 300).astype(np.uint64)
    a, b = np.concatenate((shingle[:200], np.repeat(shingle[:50], 5))), shingle[100:]
    signs, _ = near_duplicates.signatures(np.repeat([0, 1], [len(a), len(b)]), np.concatenate((a, b)), 2, 4000)
    weight = lambda x: np.array([1 + np.log(n) if (n := (x == s).sum()) else 0 for s in shingle])
    x, y = weight(a), weight(b)
    want = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(x * y))
    assert abs((signs[0] == signs[1]).mean() - want) < 0.03


def test_similarity_of_long_and_empty_texts():
    long = "word " * 300_000
    assert near_duplicates.similarities(pa.array([long, "", "a b c d e f"]), pa.array([long + "x", "", "a b c d e g"])).round(2).tolist() == [0.5, 0, 0.33]


def test_no_documents(spark, write_tables):
    assert near_duplicates.near_duplicate_report(spark, write_tables([])).count() == 0
