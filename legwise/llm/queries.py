"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.llm import (compression_classifier, language_model, line_dedup, mixing, packing,
                         passage_dedup, phrases, quality_rules, secret_scan, similar_documents, vector_search,
                         web_archive)
from legwise.llm.texts import read_corpus_table
from legwise.session import new_output_dir

# A text counts as good from this score on.
GOOD_SCORE = 0.3

# Every so manyth vector is looked up in the similarity search.
QUERY_EVERY = 20


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_corpus_table(spark, data_dir, "documents"))


def group_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word sequences."""
    return similar_documents.find_similar(read_corpus_table(spark, data_dir, "documents"), n=3, percent=90)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth one."""
    return vector_search.top_k(read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def _spans(findings: Column) -> Column:
    """kind:start:end of all findings, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the basic kinds, and the spans of all kinds."""
    found = secret_scan.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    basic = ["assign", "access", "hex"]

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, basic),
                        F.sha2(_spans(F.filter("findings", lambda f: f["kind"].isin(basic))), 256).alias("base_sha256"),
                        _spans(F.col("findings")).alias("spans"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learnt quality score of every document."""
    scored = compression_classifier.score_documents(read_corpus_table(spark, data_dir, "documents"),
                                                    read_corpus_table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    return mixing.mix_sources(read_corpus_table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    judged = quality_rules.judge_documents(read_corpus_table(spark, data_dir, "documents"),
                                           read_corpus_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, exactly or but for one word."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like the corpus."""
    return language_model.score_texts(read_corpus_table(spark, data_dir, "documents"))


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has too."""
    return passage_dedup.summarise_repeats(read_corpus_table(spark, data_dir, "documents"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 tightest phrases of each language."""
    return phrases.find_collocations(read_corpus_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as WARC records, then looked up by their URLs and read back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = web_archive.write_archive(pages, new_output_dir(spark, "web-archive"))
    return web_archive.read_captures(archive, pages.select("url").distinct()).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
