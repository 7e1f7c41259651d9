"""Turn a folder of raw documents into training data, stage by stage.

Every stage takes the documents that the one before it kept, and its result is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.byte_pairs import encode_text
from ledgerline.llm.decontamination import contamination
from ledgerline.llm.language_id import UNKNOWN, learn_prototypes, predict_language
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.queries import read, vocabulary
from ledgerline.sources.store import new_run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters; any other is kept, also in a language that the corpus has no label for."""
    language = predict_language(F.col("text"), learn_prototypes(docs))["language"]
    return docs.where(~language.eqNullSafe(F.lit(UNKNOWN)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near-duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    return contamination(docs, read(spark, sf_dir, "benchmark")).where("not contaminated").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, four bytes each."""
    encoded = docs.select("doc_id", encode_text(spark, F.col("text"), vocabulary()).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder; each stage's table stays in the session's shared folder."""
    folder = new_run_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
