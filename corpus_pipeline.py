"""From raw documents to packed training sequences.

Stages run in order; each takes ``(spark, docs, data_dir)``, works on all its predecessor kept and
returns the next documents. The last returns the place of every piece in a training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixgrid.llm import decontaminate, lines, packing, simhash, toxicity
from mixgrid.llm.queries import fold
from mixgrid.llm.storage import read_corpus, stored


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with ``n_chars`` brought in line with the text if it is among them."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.3; the model learns from the labelled ones among them."""
    model = toxicity.fit(docs, read_corpus(spark, data_dir, "labels"), learn=fold("doc_id", 4) != 2)
    return toxicity.score(docs, model, result="_toxicity").where("_toxicity < 0.3").drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines of 40 characters or more that five documents hold stay in one of them. A document that loses all goes."""
    done = lines.drop_repeated_lines(docs, min_chars=40, min_docs=5, result="_lines")
    kept = done.where("_lines.n_dropped < _lines.n_lines").withColumn(
        "text", F.when(F.col("_lines.n_dropped") > 0, F.col("_lines.text")).otherwise(F.col("text")))
    return _with_text(kept, docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of SimHash near copies: the one with the smallest id, or one without id if none has any."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without 10-word benchmark passages; those that are mostly benchmark text go."""
    clean = decontaminate.remove_passages(docs, read_corpus(spark, data_dir, "benchmark"), window=10, max_share=0.5)
    return _with_text(clean, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 1,024 tokens."""
    return packing.pack(docs, capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``; each stage's result is written before the next reads it."""
    docs = read_corpus(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
