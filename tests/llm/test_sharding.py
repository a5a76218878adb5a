import zlib

from pyspark.sql import functions as F

from tastecircle.llm import sharding


def check(rows, texts, shards=8):
    rows = sorted(rows, key=lambda r: (r.shard, r.slot))
    total = sum(r.size for r in rows)
    start = 0
    for r in rows:
        assert r.shard * total <= start * shards < (r.shard + 1) * total
        start += r.size
    for s in {r.shard for r in rows}:
        assert [r.slot for r in rows if r.shard == s] == list(range(sum(r.shard == s for r in rows)))
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))


def test_shards_are_contiguous_and_balanced(spark, write_tables):
    texts = {i * 7 % 501: ("é" * (i * i % 90) if i % 11 else None) for i in range(501)} | {900: "", 901: "long " * 3000}
    rows = sharding.byte_balanced_shards(spark, write_tables(list(texts.items()))).collect()
    check(rows, texts)


def test_fewer_documents_than_shards_and_none(spark, write_tables):
    check(sharding.byte_balanced_shards(spark, write_tables([(5, "abc"), (2, None)])).collect(), {5: "abc", 2: None})
    assert sharding.byte_balanced_shards(spark, write_tables([])).count() == 0


def test_repeated_and_null_ids_keep_all_rows(spark):
    rows = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (1, "c")], "doc_id long, text string").withColumn("shard", F.lit("clash"))
    got = sharding.contiguous_shards(sharding.document_sizes(rows), 2).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (1, 0), (1, 1)]
