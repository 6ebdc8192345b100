"""From raw documents to packed training sequences, in five Spark stages.

    run(spark, "/data/corpus").write.parquet("/data/sequences")

Each stage gets what the one before it kept, reread from Parquet in the folder
that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import line_dedup, mixing, packing
from tillcast.llm.language import learn_words, predicted_language
from tillcast.llm.near_duplicates import near_duplicate_groups
from tillcast.llm.queries import SEQUENCE_TOKENS, tokenizer
from tillcast.llm.scratch import shared_folder, show_library, written


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and set ``lang`` to the language that the text is in.

    Given values are what is learned from. They can be missing or wrong in
    single documents. If no document has one, all are ``und``.
    """
    show_library(spark)
    found = predicted_language(F.col("text"), learn_words(docs))
    return (docs.withColumn("_found", found["lang"]).where(F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.col("_found")).select(*docs.columns))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one occurrence of every line that repeats across documents."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near copies.

    Rows that share a doc_id, or have none, stay as long as their texts differ.
    """
    show_library(spark)
    groups = near_duplicate_groups(docs, shingle_words=3, max_bits=3)
    first = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi").dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every document as often as its source's weight asks, up to three times."""
    return (mixing.mix(docs).where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their places in training sequences, each of which holds one language."""
    show_library(spark)
    return packing.pack(packing.token_pieces(docs, tokenizer("byte_bpe_50k.json"), 2, SEQUENCE_TOKENS, "lang"), SEQUENCE_TOKENS, "lang")


STAGES = [
    ("language", identify_language),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder`` and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = shared_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, folder), "pipeline", f"{out}/{number}")
    return docs
