"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept and returns those it
keeps itself, with the same columns; the last one returns where every piece of
a document lies in the training sequences. Stages are stored before the next
one starts, so a failure never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.llm.line_dedup import without_repeated_lines
from legwise.llm.mixing import mixed_documents
from legwise.llm.packing import pack_documents
from legwise.llm.quality_rules import keep_good_documents
from legwise.llm.similar_documents import one_of_each_group
from legwise.llm.texts import fresh_name, read_corpus_table, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs learnt from the labelled ones."""
    return keep_good_documents(docs, read_corpus_table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier line repeats; those with nothing left are dropped."""
    before, removed = fresh_name(docs, "n_lines"), fresh_name(docs, "n_removed")
    cleaned = without_repeated_lines(docs, before, removed)
    left = cleaned.filter((F.col(removed) == 0) | (F.trim("text") != "")).select(*[f"`{c}`" for c in docs.columns])
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths or more of its five-word sequences."""
    return one_of_each_group(docs, n=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of a document lies in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("similar documents", drop_similar_documents),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
