"""Jobs over a folder of tables: ``job(spark, folder) -> DataFrame``, each over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import (
    chat_format,
    exact_search,
    lexical_search,
    line_dedup,
    near_search,
    packing,
    phrases,
    piece_tokenizer,
    quality,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from tideline.llm.common import written
from tideline.sources.tables import read_table

# Host, path and verdict of the crawl's URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
SHARDS = 24


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages of three lines or sentences or more that stood earlier."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth vector."""
    return near_search.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def largest_quantized_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, with components in 256ths rounded down."""
    vectors = read_table(spark, folder, "embeddings").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return exact_search.largest_products(vectors.withColumn("embedding", quantized), F.col("vec_id") % 50 == 0, 5)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenized document lies in the training sequences."""
    packed = packing.pack(packing.token_pieces(read_table(spark, folder, "documents")), ["doc_id", "start"])
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its training text."""
    return chat_format.chat_digests(chat_format.format_turns(conversations), "conv_id", ["turn", "role", "text"])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a random order over equally many rows per shard."""
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    size = (F.octet_length(text) + 8).cast("bigint")
    return sharding.shuffle_into_shards(read_table(spark, folder, "documents"), SHARDS, size).select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_tokenizer.encode_documents(read_table(spark, folder, "documents"), model)
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "restored")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of a fifth of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def collocations_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words stand together most often beyond chance."""
    best = phrases.best_phrases(phrases.collocations(read_table(spark, folder, "documents")), 2000)
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def best_documents_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share the most telling words with each benchmark item."""
    return lexical_search.best_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 20)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that has not seen the labels of a fifth of them.

    Only a document that is probably poor (a score under 0.3) is predicted to be."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    measured = written(quality.with_statistics(read_table(spark, folder, "documents").select("doc_id", "text")),
                       "document-statistics")
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    model = quality.fit(measured.join(labels, "doc_id"))
    return quality.score_statistics(measured, model, least=0.3).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
