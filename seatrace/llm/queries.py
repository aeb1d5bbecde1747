"""Corpus jobs: each reads the tables of one folder and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatrace.llm import (hamming_search, html_text, jaccard_join, language_model, licenses, mixing, packing, phrases,
                          quality, repeats, toxicity, url_trust)
from seatrace.sources.tables import read_table

#: Host rules of the page filter: host and path prefix, and what they decide.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def fold(parts: int) -> F.Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the fifth held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(fold(5) != 0)
    scores = toxicity.score(docs, toxicity.fit(docs, labels))
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict of every document."""
    rows = quality.ledger(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality.passes("base")).alias("base_failed"), quality.passes().alias("kept"),
                       "n_lines", "n_stutter_words", "failed_rules")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by host rules and by trust along links."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_trust.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document, with its source's size and target."""
    plan = mixing.plan_mix(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return jaccard_join.link_components(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that occur more than once in the corpus."""
    return repeats.repeat_report(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, by a model that never saw the seventh held out."""
    docs = read_table(spark, tables_dir, "documents")
    trie, counts = language_model.train_model(docs.filter(fold(7) != 2))
    return (language_model.score_texts(docs, trie, counts)
            .select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
                    F.lit(trie.total).cast("long").alias("train_tokens"), "base_score", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every fiftieth one, by the distance of their sign codes."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return hamming_search.nearest_codes(vectors, vectors.filter("vec_id % 50 = 0"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words keep company most above chance."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.license_labels(licenses.find_notices(read_table(spark, tables_dir, "documents")))
