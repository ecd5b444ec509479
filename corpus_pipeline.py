"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and is written as Parquet before the next
one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet.llm import near_text, packing, quality, secrets, toxicity
from matchsheet.llm.vocabulary import tokenizer_file
from matchsheet.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't count as toxic, by a model trained on the labelled ones.

    Without labels of both classes nothing can be learned, and every document is kept.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~toxicity.held_out())
    model = toxicity.fit(toxicity.training_sample(docs, labels, "toxic"))
    if not model.any():
        return docs
    return toxicity.score(docs, model).where(F.col("score") < toxicity.TOXIC).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cascade."""
    return quality.judge(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, whether ids are missing or shared by different texts."""
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    kept = near_text.near_duplicates(rows, "_row", least=80).where("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; texts without one stay as they are."""
    found = secrets.find_secrets(docs, keep_text=True)
    masked = F.when(F.size("secrets") > 0, secrets.redact(F.col("text"), F.col("secrets"))).otherwise(F.col("text"))
    return found.withColumn("text", masked).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in pieces placed in sequences of at most 2048 tokens."""
    return packing.pack(packing.tokenize(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
