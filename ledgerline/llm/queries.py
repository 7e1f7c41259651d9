"""Jobs over a folder of tables, each applying one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_pairs import decode_tokens, encode_text
from ledgerline.llm.centroids import cluster_vectors
from ledgerline.llm.decontamination import contamination
from ledgerline.llm.language_id import learn_prototypes, predict_language
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.sharding import shard_of, with_slots
from ledgerline.llm.suffix_tree_lm import score_texts
from ledgerline.llm.toxicity import toxicity, train_toxicity
from ledgerline.llm.vector_search import nearest_vectors
from ledgerline.llm.warc import read_archives, write_archives
from ledgerline.sources.store import new_run_folder

SHARDS = 24
# Texts this likely to be toxic are reported as such.
TOXIC_FROM = 0.7
# Embeddings have so many components, which are clustered in steps of 1/64.
EMBEDDING_SIZE, STEPS = 64, 64


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def part_of(key: str, parts: int) -> Column:
    """A fixed share of the rows by key, for keeping some out of training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    documents = read(spark, location, "documents").select("doc_id", "text")
    encoded = documents.select("doc_id", encode_text(spark, F.col("text"), vocabulary()).alias("token_ids"))
    decoded = encoded.withColumn("decoded", decode_tokens(spark, F.col("token_ids"), vocabulary()))
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how much of them, and of which items."""
    documents = read(spark, location, "documents").select("doc_id", "text")
    found = contamination(documents, read(spark, location, "benchmark"))
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        "n_hit",
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of them."""
    documents = read(spark, location, "documents").select("doc_id", "text", "lang")
    held_out = part_of("doc_id", 3) == 1
    prototypes = learn_prototypes(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def sharded_documents(spark: SparkSession, location: str) -> DataFrame:
    """The shard of every document, its place there, and the shard it would have with one more."""
    documents = read(spark, location, "documents")
    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    numbered = with_slots(placed, "shard", "doc_id")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Every page as it reads back from the WARC archives that this job writes to the shared folder."""
    folder = new_run_folder(spark, "warc")
    write_archives(read(spark, location, "pages"), folder)
    records = read_archives(spark, folder)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "verified",
    )


def document_classes(spark: SparkSession, location: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(read(spark, location, "documents").select("doc_id", "text"))


def scored_documents(spark: SparkSession, location: str) -> DataFrame:
    """The log probability of every document under a language model learnt from four fifths of them."""
    documents = read(spark, location, "documents").select("doc_id", "text")
    held_out = part_of("doc_id", 5) == 1
    scored = score_texts(documents.withColumn("held_out", held_out), ~held_out)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_vectors(read(spark, location, "embeddings"), F.col("vec_id") % 50 == 0)


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labels of two thirds of them."""
    documents = read(spark, location, "documents").select("doc_id", "text")
    held_out = part_of("doc_id", 3) == 1
    weights = train_toxicity(documents, read(spark, location, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def vector_clusters(spark: SparkSession, location: str) -> DataFrame:
    """The cluster of every embedding, its distance to the centroid, and a digest of the centroid."""
    clustered = cluster_vectors(read(spark, location, "embeddings"), EMBEDDING_SIZE, STEPS)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
