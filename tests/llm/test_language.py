import json
import os
from math import log2

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillcast.llm import language


def test_code_length_follows_escapes_by_hand():
    tree = language.ContextTree({"ab": 1})
    # every context was followed by one byte once, so half is set aside for escapes
    assert tree.cost(b" ab") == tree.cost(b" a") == 1.0
    # unseen after " a" and "a" (a bit each); without context three bytes were seen once each
    assert tree.cost(b" aa") == pytest.approx(2 + log2(6))
    assert tree.cost(b" az") == 2 + 1 + 8


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 2
    found = language.predicted_language(F.col("text"), language.learn_words(docs.where(~held_out)))
    rows = docs.where(held_out).select("lang", found.alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in rows) / len(rows) > 0.98
    assert all(0 <= r.found.score <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(spark, odd_docs):
    rows = odd_docs.select("text", language.predicted_language(F.col("text"), language.learn_words(odd_docs)).alias("found")).collect()
    assert all((r.found.lang == "und") == (not any(map(str.isalpha, r.text or ""))) for r in rows)
    assert json.loads(language.learn_words(odd_docs.limit(0))) == {}
    nothing = odd_docs.select(language.predicted_language(F.col("text"), "{}").alias("found")).distinct().collect()
    assert [tuple(r.found) for r in nothing] == [("und", 0.0)]


def test_long_texts_are_scored_in_stretches(monkeypatch):
    scorer = language.LanguageScorer(json.dumps({"en": {"the": 5, "house": 1}, "de": {"das": 5, "haus": 1}}))
    texts = ["the house", "", "Das Haus, das Haus!", "7", "the haus"]
    whole = scorer.predict(texts)
    monkeypatch.setattr(language, "STRETCH", 3)
    assert [lang for lang, _ in whole[:4]] == ["en", "und", "de", "und"]
    assert [x for x, _ in scorer.predict(texts)] == [x for x, _ in whole]
    assert [x for _, x in scorer.predict(texts)] == pytest.approx([x for _, x in whole])
