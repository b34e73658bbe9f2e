"""Jobs over a folder of Parquet tables: ``documents``, ``labels`` and ``embeddings``.

Each takes a session and the folder, reads whole tables and returns a lazy or
materialised DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kabusieve.llm import bpe, language, licenses, packing, quality, repeats, secrets, sharding, simhash, vectors
from kabusieve.llm.tokens import default_tokenizer
from kabusieve.tables import read_table

#: Shards of the training set.
SHARDS = [f"shard-{n:04d}" for n in range(256)]


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from; one without id doesn't."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences of 1024 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), default_tokenizer(), with_ids=False)
    return packing.pack_pieces(pieces.withColumnRenamed("crc32", "ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    classes = simhash.near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                          F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language.fit_languages(docs.where(~held_out(4, 2)))
    return docs.select("doc_id", held_out(4, 2).alias("held_out"), profiles.predict(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labelled documents."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    known = labels.select("doc_id", "quality").where(~held_out(3, 1))
    model = quality.fit_quality(quality.labelled_texts(docs.select("doc_id", "text"), known))
    return docs.select("doc_id", held_out(3, 1).alias("held_out"), model.predict(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near duplicates with the same label, and the smallest id of its class."""
    linked = vectors.link_near_vectors(read_table(spark, data_dir, "embeddings"))
    return linked.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                         F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of the training set that each document belongs to."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents").select("doc_id"), F.col("doc_id"), SHARDS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate for a secret in the documents, without its text, and whether it is one."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "place", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("sha256"),
                        "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's license notices: exact base notices, and labels that also count misspelt and further ones."""
    base = F.filter("notices", lambda n: n.getField("base"))
    joined = lambda notices: F.array_join(F.array_sort(F.array_distinct(notices.getField("label"))), ",")
    likeness = F.transform("notices", lambda n: 1 - n.getField("edits") / n.getField("size"))
    return licenses.find_notices(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base.getField("first_word")).alias("first_word"), F.array_max(base.getField("first_word")).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"), "notices")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages that came earlier, and a digest of the others."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", F.aggregate(
        "removed", F.lit(0).cast("long"), lambda n, part: n + part["length"]).alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"))
