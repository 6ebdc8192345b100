import pytest
from pyspark.sql import functions as F

from tillcast.llm import mixing


def test_targets_by_hand(spark):
    # 100 words shared 5:2:1:5; "a" may have 30 at most, so 70 are shared 2:1:5, where "c" stops at 3
    sizes = spark.createDataFrame([("a", 10), ("b", 49), ("c", 1), (None, 40)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 67 * 2 / 7, "c": 3.0, None: 67 * 5 / 7})


def test_mix_meets_targets_with_whole_copies(spark):
    words = lambda n: "w " * n
    docs = spark.createDataFrame([(i, words(1 + i * 7 % 50), "abc"[i % 3] if i % 4 else "a") for i in range(3000)], "doc_id long, text string, source string")
    rows = mixing.mix(docs).collect()
    assert len(rows) == 3000 and all(0 <= r.copies <= 3 for r in rows)
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, abs=3)
    again = mixing.mix(docs.repartition(7)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in rows}


def test_long_documents_leave_no_gap(spark):
    # in each source one document holds a third of the words
    docs = spark.createDataFrame([(i, "w " * (1000 if i % 201 == 0 else 10), f"s{i // 201}") for i in range(24 * 201)], "doc_id long, text string, source string")
    mixed = mixing.mix(docs).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("words"), F.first("target").alias("target")).collect()
    assert len(mixed) == 24 and all(abs(r.words - r.target) <= 10 for r in mixed)


def test_mix_of_odd_rows(odd_docs):
    mixed = mixing.mix(odd_docs)
    assert sorted(mixed.columns) == sorted({*odd_docs.columns, "source_size", "copies"})
    rows = mixed.collect()
    assert len(rows) == odd_docs.count() and all(r["size"] == len((r["text"] or "").split()) or "\xa0" in r["text"] or "\x1c" in r["text"] for r in rows)
    assert mixing.mix(odd_docs.limit(0)).count() == 0
