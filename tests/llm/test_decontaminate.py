import hashlib
import random
import re

from tastecircle.llm import decontaminate
from tastecircle.llm.tables import benchmark, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, window=10):
    out = {}
    for doc_id, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for item_id, item in items:
            w = plain_words(item)
            size = min(window, len(w))
            for i in range(len(w) - size + 1) if w else ():
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == w[i:i + size]:
                        hit.update(range(j, j + size))
                        found.add(item_id)
        ids = ",".join(sorted(str(i) for i in found if i is not None))
        out[doc_id] = (len(words), len(hit), len(found - {None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))
    return out


def made_up_tables():
    rng = random.Random(5)
    vocabulary = ["the", "Of", "naïve", "x1", "日本", "to", "be"]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, line(rng.choice([3, 9, 10, 11, 25]))) for i in range(12)] + [(12, None), (13, ""), (14, "?!"), (None, line(12))]
    items += [(15, items[0][1]), (2, "zebra")]
    docs = [(i, line(rng.randrange(0, 60))) for i in range(60)]
    docs += [(100 + i, line(5) + ",\n" + (t or "").upper() + "-" + line(4)) for i, (_, t) in enumerate(items)]
    return docs + [(200, None), (201, ""), (202, "..."), (203, "word " * 30_000 + items[4][1])], items


def test_report_equals_brute_force(spark, write_tables):
    docs, items = made_up_tables()
    folder = write_tables(docs, benchmark=(items, "item_id long, text string"))
    got = {r[0]: tuple(r[1:6]) for r in decontaminate.contamination_report(spark, folder).collect()}
    assert got == brute(docs, items)


def test_blocks_of_items_give_the_same_matches(spark, write_tables, monkeypatch):
    docs, items = made_up_tables()
    folder = write_tables(docs, benchmark=(items, "item_id long, text string"))
    whole = {r[0]: tuple(r[1:]) for r in decontaminate.contamination_report(spark, folder).collect()}
    monkeypatch.setattr(decontaminate.item_blocks, "__defaults__", (100,))
    assert {r[0]: tuple(r[1:]) for r in decontaminate.contamination_report(spark, folder).collect()} == whole


def test_blocks_keep_documents_with_missing_and_repeated_ids_apart(spark, write_tables, monkeypatch):
    docs, items = made_up_tables()
    docs = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, t) for i, t in docs]
    folder = write_tables(docs, benchmark=(items, "item_id long, text string"))
    report = lambda: sorted(map(repr, decontaminate.contamination_report(spark, folder).collect()))
    whole = report()
    monkeypatch.setattr(decontaminate.item_blocks, "__defaults__", (100,))
    assert len(whole) == len(docs) and report() == whole


def test_longest_match_and_place(spark, write_tables):
    item = " ".join(f"w{i}" for i in range(15))
    text = "Ünrelated start. " + item.upper() + " end"
    folder = write_tables([(1, text)], benchmark=([(7, item)], "item_id long, text string"))
    [row] = decontaminate.find_matches(documents(spark, folder), benchmark(spark, folder)).collect()
    [match] = row.matches
    assert (match.item_id, match.first_word, match.n_words) == ("7", 2, 15)
    assert text.encode()[match.start_byte:match.end_byte].decode() == item.upper()


def test_contaminated_documents_go_and_extra_columns_stay(spark, write_tables):
    docs, items = made_up_tables()
    folder = write_tables(docs, benchmark=(items, "item_id long, text string"))
    wide = documents(spark, folder).selectExpr("*", "doc_id AS item_id", "'x' AS matches")
    kept = decontaminate.drop_contaminated(wide, benchmark(spark, folder))
    assert kept.columns == wide.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, row in brute(docs, items).items() if not row[4])


def test_empty_tables(spark, write_tables):
    folder = write_tables([], benchmark=([], "item_id long, text string"))
    assert decontaminate.contamination_report(spark, folder).count() == 0
