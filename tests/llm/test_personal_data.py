"""All personal data in these tests is made up."""

import hashlib
import random
import re
import time

from tastecircle.llm import personal_data

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def brute(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in KINDS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_pattern_spans_equal_brute_force(spark, write_tables):
    rng = random.Random(4)
    parts = ["a@b.co", "é", "x.y+z@mail", "@", ".", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111111111111112", "-", " ", " ",
             "+1 (212) 555-0100", "+44 20", "𝒳", "7", "word", "\n", "a@b.co%c@d.ef", "0001.02.3.4"]
    texts = dict(enumerate([None, "", *("".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(300)),
                            "9" * 50_000, "1 2 " * 20_000, "a" * 100_000, "1." * 5000, "x" * 40_000 + "@a" + ".b" * 9000]))
    got = personal_data.personal_data_report(spark, write_tables(list(texts.items()))).collect()
    assert len(got) == len(texts)
    for r in got:
        want = brute(texts[r.doc_id])
        assert [s for s in r.spans.split(",") if s and not s.startswith("learned")] == want, texts[r.doc_id][:200]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in KINDS]


def test_identifiers_are_learned_from_context(spark, write_tables):
    rows = [(i, f"please write to user{1000 + i}@mail.example.com today") for i in range(9)]
    rows += [(20, "please write to account-77123 today"), (21, "in the year of 20155 things"), (22, "was here account-77123 once")]
    rows += [(30 + i, f"was here part{5000 + i} once") for i in range(9)]
    got = {r.doc_id: r for r in personal_data.personal_data_report(spark, write_tables(rows)).collect()}
    assert got[20].spans == "learned:16:29"
    assert sum(r.n_learned for r in got.values()) == 1


def test_addresses_without_digits_teach_and_lists_share_their_context(spark, write_tables):
    names = ["ann", "bob", "cleo", "dan", "eve"]
    rows = [(i, f"you can reach {n}@mail.example.com today") for i, n in enumerate(names)]
    rows += [(10, "you can reach red_fox today"), (11, "Can reach 5 of them"), (12, "about 5 days"), (13, "in all 5 cases"), (14, "nearly 5")]
    rows += [(20 + i, f"for account numbers +1 212 555 01{i}0 only") for i in range(5)]
    rows += [(30, "account numbers 77123, 88231 and 99412."), (30, "a repeated id 77"), (31, None)]
    rows += [(40 + i, f"write {n}@mail.example.com") for i, n in enumerate(names)] + [(50, "write x_1")]
    got = personal_data.personal_data_report(spark, write_tables(rows)).collect()
    assert len(got) == len(rows)
    learned = sorted((r.doc_id, s) for r in got for s in r.spans.split(",") if s.startswith("learned"))
    assert learned == [(10, "learned:14:21"), (30, "learned:16:21"), (30, "learned:23:28"), (30, "learned:33:38"), (50, "learned:6:9")]


def test_what_is_learned_supports_further_patterns(spark, write_tables):
    ids = [f"k{i}-7{i}1" for i in range(4)]
    rows = [(i, f"please write to u{i}@mail.example.com") for i in range(9)] + [(10 + i, f"please write to {k}") for i, k in enumerate(ids)]
    rows += [(20 + i, f"the member named {k}") for i, k in enumerate(ids)] + [(30, "the member named zz-900")]
    got = {r.doc_id: r.n_learned for r in personal_data.personal_data_report(spark, write_tables(rows)).collect()}
    assert {d for d, n in got.items() if n} == {*range(10, 14), *range(20, 24), 30}


def test_many_identifiers_in_one_text(spark, write_tables):
    text = " ".join(f"mail a{i}@b.co now please" for i in range(60_000))
    start = time.monotonic()
    [row] = personal_data.personal_data_report(spark, write_tables([(1, text)])).collect()
    assert row.n_email == 60_000 and row.base_sha256 == hashlib.sha256(",".join(brute(text)).encode()).hexdigest()
    assert time.monotonic() - start < 60


def test_no_documents(spark, write_tables):
    assert personal_data.personal_data_report(spark, write_tables([])).count() == 0
