"""From raw documents to token ids, in five stages.

``STAGES`` lists them in order; ``run`` applies them to the documents of a
folder and keeps each stage's result as Parquet under ``spark.checkpoint.dir``.
A stage takes ``(spark, docs, folder)``.  All but the last return rows of
``docs`` with all of their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm.benchmark_leaks import without_leaks
from edgeflow.llm.bpe import encode_texts
from edgeflow.llm.compression_quality import with_quality
from edgeflow.llm.near_duplicates import without_near_duplicates
from edgeflow.llm.personal_data import masked_documents, trained_tagger
from edgeflow.llm.queries import default_tokenizer, fitted_quality
from edgeflow.session import fresh_folder
from edgeflow.sources.tables import read_table

# Below even odds, so that good documents stay when the classifier is in doubt.
LEAST_QUALITY = 0.2
# Percent of their shingles that two documents share at least to count as near copies.
NEAR_COPY_PERCENT = 80


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    scored = with_quality(docs.select(F.struct("*").alias("row"), "text"), fitted_quality(spark, folder, docs), score_col="quality")
    return scored.where(F.col("quality") >= LEAST_QUALITY).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; of rows that repeat id and text one stays."""
    return without_near_duplicates(docs, percent=NEAR_COPY_PERCENT)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked in the text."""
    return masked_documents(docs, trained_tagger())


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return encode_texts(docs, default_tokenizer()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_of_benchmark),
    ("personal data", without_personal_data),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        out = fresh_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
