"""The credential in this test is made up."""

import random

import corpus_pipeline
from tastecircle.llm import subwords


def test_decisions_of_all_stages_take_effect(spark, write_tables):
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(3, 8))) for _ in range(n))
    item, clean = prose(20), {i: prose(120) for i in range(30)}
    texts = clean | {100: clean[4] + " more", 101: prose(60) + " " + item + " " + prose(60), 102: "too short", 103: None,
                     104: (secret := prose(70)) + ' password = "made-up-value-1" ' + prose(70)}
    folder = write_tables(list(texts.items()), benchmark=([(1, item)], "item_id long, text string"))
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == {*clean, 104}
    pieces = subwords.Pieces.load(subwords.read_model())
    assert subwords.decode(rows[7].token_ids, pieces) == clean[7]
    assert subwords.decode(rows[104].token_ids, pieces).startswith(secret + ' [SECRET]" ')


def test_no_documents(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([], benchmark=([], "item_id long, text string"))).count() == 0
