import random

import pytest
import sentencepiece

from tastecircle.llm import subwords
from tastecircle.llm.tables import documents

ODD = ["", " ", "  a  b   ", "\t\n\r\n tab", "日本語 🎉 naïve", "a▁b ▁", "\x00\x01 �", "!" * 500, "ab" * 700, "word " * 5000, "==== ---- 00000001 \n\n\n  x"]


@pytest.fixture(scope="module")
def model():
    return subwords.read_model()


def test_ids_equal_the_library(model):
    rng = random.Random(6)
    texts = [t for t in ODD if "▁" not in t]
    texts += ["".join(rng.choices("etaoinshrdlu  .,ETAQ0123456789\n-='\"()éßñ", k=rng.randrange(1, 150))) for _ in range(1500)]
    reader, encoder = sentencepiece.SentencePieceProcessor(model_proto=model), subwords.Encoder(subwords.Pieces.load(model))
    for part in (texts[:700], texts[700:], texts[:50]):
        ids, before = encoder.encode(part)
        assert [ids[a:b].tolist() for a, b in zip(before, before[1:])] == reader.encode(part)


def test_documents_decode_to_their_text(spark, write_tables):
    texts = dict(enumerate([None, *ODD, *ODD]))
    got = {r.doc_id: r for r in subwords.encoded_documents(spark, write_tables(list(texts.items()))).collect()}
    pieces = subwords.Pieces.load(subwords.read_model())
    assert got[0].token_ids is None and got[0].n_tokens == 0
    assert all(r.decodes for r in got.values())
    assert {i: subwords.decode(r.token_ids, pieces) for i, r in got.items() if i} == {i: t for i, t in texts.items() if i}


def test_other_columns_stay_and_no_documents(spark, write_tables, model):
    docs = documents(spark, write_tables([(1, "a b")])).selectExpr("*", "'old' AS token_ids")
    assert [r.lang for r in subwords.encode_documents(docs, model).collect()] == ["en"]
    assert subwords.encoded_documents(spark, write_tables([])).count() == 0
