import corpus_pipeline
from pyspark.sql import functions as F


def test_one_of_each_group_of_copies_stays(spark):
    other = " ".join(f"word{i}" for i in range(60))
    rows = [(2, "one two three four"), (1, "one two three four"), (1, "one two three four"), (None, other), (3, None), (1, "something else is here")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[1], *rows[3:]], key=str)


def test_documents_stay_if_no_language_is_known(spark):
    rows = [(1, "A clean document.", None), (2, "Чистый текст", None), (3, None, None), (4, "12 + 3", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(1, "A clean document.", "und"), (2, "Чистый текст", "und")]


def test_each_sequence_holds_the_texts_of_one_language(spark):
    english, german = "the weather was nice and they went there with the others", "das Wetter war schön und sie gingen nicht mit der Familie"
    rows = [(i, f"{german if i % 2 else english} {'abcdefghijklmnopqrst'[i] * 3}", "de" if i % 2 else "en", f"s{i % 3}") for i in range(20)]
    rows[4] = (*rows[4][:2], "de", "s1")  # a wrong label, made up for the test
    rows[7] = (*rows[7][:2], None, "s1")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert {r.doc_id: r.lang for r in found.collect()} == {i: "de" if i % 2 else "en" for i in range(20)}
    packed = corpus_pipeline.pack_sequences(spark, found, "").collect()
    assert len(packed) == 20 and len({r.sequence_id for r in packed}) == 2
    assert {(r.sequence_id, r.doc_id % 2) for r in packed} == {(r.sequence_id, r.lang == "de") for r in packed} and len({(r.sequence_id, r.lang) for r in packed}) == 2


def test_odd_rows_go_through_all_stages(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    full = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert full and all(r.used == r.end <= corpus_pipeline.SEQUENCE_TOKENS for r in full)


def test_an_empty_table_stays_empty(spark, odd_docs, tmp_path):
    odd_docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
