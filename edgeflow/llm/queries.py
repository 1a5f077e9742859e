"""Each text operator applied to the tables of a folder.

Every function takes ``(spark, folder)``.  Long results, such as the kept text
or the token ids, are given by their digests.  Functions that tokenize read the
tokenizer file from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm import benchmark_leaks as leaks
from edgeflow.llm.bpe import encode_texts, read_tokenizer, with_decoded
from edgeflow.llm.compression_quality import CompressionClassifier, fit_quality, with_quality
from edgeflow.llm.hard_negatives import hard_negatives
from edgeflow.llm.id_files import read_id_files, write_id_files
from edgeflow.llm.license_notices import license_notices
from edgeflow.llm.near_duplicates import near_duplicates
from edgeflow.llm.nearest_vectors import nearest_vectors
from edgeflow.llm.personal_data import KINDS, personal_data, trained_tagger
from edgeflow.llm.quality_rules import COUNTS, fit_rules, with_verdict
from edgeflow.llm.repeated_windows import remove_repeated_windows
from edgeflow.llm.target_sampling import target_sample
from edgeflow.session import fresh_folder
from edgeflow.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def default_tokenizer() -> str:
    """The text of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "utf-8"), 256)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document, how many belong to a 20-word passage that occurred before, and the digest of the rest."""
    kept = remove_repeated_windows(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every document."""
    found = personal_data(read_table(spark, folder, "documents"), trained_tagger(), masked=False)
    exact = F.filter("spans", lambda s: s.found_by == "pattern")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter(exact, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), _sha256(joined(exact)).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = default_tokenizer()
    decoded = with_decoded(encode_texts(read_table(spark, folder, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in the corpus's files of token ids, read back from these files."""
    out = fresh_folder(spark, "token-ids")
    write_id_files(read_table(spark, folder, "documents"), out, default_tokenizer(), END_ID)
    return read_id_files(spark, out, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def fitted_quality(spark: SparkSession, folder: str, docs: DataFrame) -> CompressionClassifier:
    """The quality model of the folder's labels that aren't held out."""
    labels = read_table(spark, folder, "labels")
    return fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_quality(docs, fitted_quality(spark, folder, docs))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License mentions and notices, also misspelt ones, of every document."""
    found = license_notices(read_table(spark, folder, "documents"))
    labels = lambda *places: F.array_join(F.array_sort(F.array_distinct(F.concat(*places))), ",")
    certain = F.when(F.size("mentions") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        labels(F.col("mentions.label")).alias("base_labels"),
        labels(F.col("mentions.label"), F.col("notices.label")).alias("labels"),
        certain.alias("score"),
        "notices",
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the benchmark, and how much of it."""
    found = leaks.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "containment")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the learned quality rules, with the statistics behind the fixed ones."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    rules = fit_rules(docs, labels.where(~held_out(F.col("doc_id"))))
    return with_verdict(docs, rules).select("doc_id", *COUNTS, "base_failed", "kept")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh vector carries the next label, a stand-in for label noise."""
    vectors = read_table(spark, folder, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 50 == 0)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark."""
    return target_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
