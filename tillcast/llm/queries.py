"""Corpus jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import line_dedup, mixing, packing, perspectives, token_files
from tillcast.llm.hamming import nearest_codes, sign_code
from tillcast.llm.language import learn_words, predicted_language
from tillcast.llm.near_duplicates import near_duplicate_groups
from tillcast.llm.nearest import nearest_vectors, usable_vectors
from tillcast.llm.pieces import read_tokenizer
from tillcast.llm.scratch import show_library
from tillcast.llm.sharding import shuffled_into_shards
from tillcast.llm.token_alignment import aligned_tokens, with_link_counts
from tillcast.llm.token_prefixes import token_prefixes

TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
SHARDS = 8


def tokenizer(name: str) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return show_library(spark).read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context limit."""
    docs = table(spark, folder, "documents")
    prefixes = token_prefixes(F.col("text"), tokenizer("byte_bpe_50k.json"))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), prefixes.alias("prefixes"))
            .select("doc_id", "n_bytes", "prefixes.n_tokens", (F.col("prefixes.n_tokens") > TOKEN_LIMIT).alias("over_limit")))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read the files and give each document's place and checksum."""
    return (token_files.token_files(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), end_id=1)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return (mixing.mix(table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences; where each piece went, with a checksum of its ids."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), end_id=2, capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training example for each of its speakers."""
    return perspectives.rotate_perspectives(table(spark, folder, "conversations"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    found = predicted_language(F.col("text"), learn_words(docs.where(~F.col("held_out"))))
    return (docs.select("doc_id", "held_out", found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that each document repeats from elsewhere in the corpus."""
    return line_dedup.repeated_lines(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def nearest_sign_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest sign codes of every hundredth vector, exactly."""
    codes = usable_vectors(table(spark, folder, "embeddings")).select("vec_id", sign_code(F.col("vector")).alias("code"))
    return nearest_codes(codes, F.col("vec_id") % 100 == 0, k=10)


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie in every document, and how usual their links are."""
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    aligned = aligned_tokens(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return (with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into shards of equal row counts; where each went, with a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return (shuffled_into_shards(table(spark, folder, "documents"), SHARDS)
            .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                    F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))
