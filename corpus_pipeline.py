"""Prepare ``documents`` for training: filter, deduplicate, redact and pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes
each stage's result as Parquet and hands it to the next.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kabusieve.llm import packing
from kabusieve.llm.language import UNDETERMINED, fit_languages
from kabusieve.llm.quality import fit_quality, labelled_texts
from kabusieve.llm.secrets import redact_secrets
from kabusieve.llm.simhash import drop_near_duplicates
from kabusieve.llm.storage import materialize
from kabusieve.llm.tokens import default_tokenizer
from kabusieve.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without any letter.

    Where no language could be learned, all documents with letters stay.
    """
    profiles = fit_languages(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(profiles.predict(F.col("text")).getField("language") != UNDETERMINED)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds bad."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_quality(labelled_texts(docs.select("doc_id", "text"), labels))
    return docs.where(model.predict(F.col("text")) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count their characters anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, cut and placed into training sequences."""
    return packing.pack_pieces(packing.token_pieces(docs, default_tokenizer()))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline/{name}")
    return docs
