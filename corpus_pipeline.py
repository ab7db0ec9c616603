"""From raw documents to packed training sequences, in four stages.

Each stage gets the documents that the one before it kept, as a stored table:
toxic documents go, passages that stood earlier are cut out, one document of each
group of near-duplicates stays, and what is left is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import line_dedup, packing, simhash, toxicity
from tideline.llm.common import written
from tideline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that do not read as toxic; the labels in ``folder`` teach the model."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.score_documents(docs, model).where("predicted = 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of three lines or sentences or more that stood earlier."""
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Groups without any id keep the document whose text has the smallest hash. Of
    rows equal in id and text one stays."""
    text_hash = F.xxhash64("text")
    groups = simhash.near_duplicates(docs.withColumn("_text", text_hash), keep=("_text",))
    first = groups.groupBy(F.coalesce("component_id", "fingerprint"), F.col("component_id").isNull()).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_text")).alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first._text").alias("_text"))
    kept = docs.join(first, docs["doc_id"].eqNullSafe(F.col("_id")) & (text_hash == F.col("_text")), "left_semi")
    return kept.withColumn("_text", text_hash).dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of the documents with its token ids and its place in a training sequence."""
    return packing.pack(packing.token_pieces(docs), ["doc_id", "start"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents`` in ``sf_dir``, storing what each one returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
