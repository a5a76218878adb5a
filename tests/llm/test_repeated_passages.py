import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tastecircle.llm import repeated_passages


def brute(rows, size=50):
    """The report's rows. ``rows`` may repeat ids."""
    seen, out = {}, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        windows = [data[i:i + size] for i in range(len(data) - size + 1)]
        for i, w in enumerate(windows):
            if seen.get(w, doc_id) < doc_id:
                gone[i:i + size] = [True] * size
        for w in windows:
            seen.setdefault(w, doc_id)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    return sorted(out)


def corpus(rng):
    prose = lambda n: "".join(rng.choice(["the ", "é", "on ", "shing", "日", ". ", "a"]) for _ in range(n))
    passages = [prose(rng.randrange(5, 60)) for _ in range(12)]
    texts = [prose(rng.randrange(60)) + rng.choice(passages) + prose(rng.randrange(30)) + rng.choice(passages)[rng.randrange(9):] for _ in range(150)]
    texts += texts[:15] + ["x" * n for n in (49, 50, 51, 200, 5000)] + ["ab" * 300, "b" + "ab" * 200, None, "", None, "é" * 25, "é" * 26]
    texts += [passages[0] * 9, "".join(passages), "y" + "z" * 49 + "y", "z" * 49, "z" * 49 + "q"]
    rng.shuffle(texts)
    return {i * 3 + 10**10 * (i % 5 == 0): t for i, t in enumerate(texts)}


def test_report_equals_brute_force(spark, write_tables):
    texts = corpus(random.Random(9))
    folder = write_tables(list(texts.items()))
    assert sorted(map(tuple, repeated_passages.repeated_passage_report(spark, folder).collect())) == brute(texts.items())


def test_rows_that_repeat_an_id_keep_their_own_spans(spark, write_tables):
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    a, b, c = prose(120), prose(200), prose(90)
    rows = [(1, a), (2, a), (2, b), (3, c + b[:80]), (3, b[100:] + c), (3, c + b[:80]), (4, prose(30) + a[:70] + b), (2, None), (4, a)]
    rows += [(rng.randrange(100, 130), text) for text in corpus(rng).values()]
    assert sorted(map(tuple, repeated_passages.repeated_passage_report(spark, write_tables(rows)).collect())) == brute(rows)


def test_a_frequent_passage_does_not_gather_in_one_part():
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    passage = prose(400)
    texts = pa.array([prose(100) + passage + prose(100) for _ in range(400)])
    frequent = repeated_passages.frequent_strings(texts)
    [(_, _, data, offsets)] = repeated_passages.chunks(texts)
    _, row, key, _ = repeated_passages.window_anchors(data, offsets, frequent)
    anchors = [np.unique(key[row == i]).view(np.int64).tolist() for i in range(400)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(400)), pa.array(range(400)), texts, pa.array(anchors)], ["doc_id", "text_hash", "text", "anchors"])
    [out] = repeated_passages._suffixes(1000, frequent, repeated_passages.splitters(texts, frequent, 1000))(iter([batch]))
    compared = Counter(r["part"] for r in out.to_pylist() if r["text"] is not None)
    assert max(compared.values()) < 100


def test_splitters_cut_suffixes_into_even_ranges():
    rng = random.Random(6)
    prose = lambda: pa.array([" ".join(rng.choices(["the", "then", "there", "of", "zebra", "a", "été"], k=400)) for _ in range(300)])
    sample, nothing = prose(), np.zeros(0, np.uint64)
    cuts = repeated_passages.splitters(sample, nothing, 50)
    [(_, _, data, offsets)] = repeated_passages.chunks(prose())
    *_, key, anchor = repeated_passages.window_anchors(data, offsets, nothing)
    _, one = np.unique(key, return_index=True)
    leading = repeated_passages._strings(data, anchor[one])
    counts = np.bincount(repeated_passages.range_of(leading, key[one], cuts, 50))
    assert len(counts) == 50 and counts.max() < 2 * counts.mean()
    order = np.argsort(leading)
    assert (np.diff(np.searchsorted(cuts, leading[order], "right")) >= 0).all()


def test_no_documents(spark, write_tables):
    assert repeated_passages.repeated_passage_report(spark, write_tables([])).count() == 0
