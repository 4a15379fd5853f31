"""Corpus jobs over the tables of one folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixgrid.llm import bpe, decontaminate, katz, lines, packing, paragraphs, secret_spans, simhash, substrings, toxicity, vectors
from mixgrid.llm.storage import read_corpus


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_corpus(spark, data_dir, "documents"), shingle=4, max_bits=4)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because other documents hold them too, and a digest of the rest."""
    done = lines.drop_repeated_lines(read_corpus(spark, data_dir, "documents"), min_chars=40, min_docs=5)
    return done.select("doc_id", "deduplicated.n_lines", "deduplicated.n_dropped",
                       F.sha2("deduplicated.text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside 10-word benchmark passages, and the items these come from."""
    found = decontaminate.find_passages(read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
                                        read_corpus(spark, data_dir, "benchmark"), window=10)
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of at most 1,024, filled best-fit decreasing."""
    return packing.pack(read_corpus(spark, data_dir, "documents"), capacity=1024)


def fold(key: str, folds: int):
    """Fold of a row, from 0: CRC-32 of its id written as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never sees the labels of the held-out fold."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_corpus(spark, data_dir, "labels"), learn=fold("doc_id", 4) != 2)
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    return vectors.top_products(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a Katz backoff model of the documents outside the held-out fold."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 10) == 0
    return katz.score(docs, katz.fit(docs.where(~held_out)), held_out)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: credentials by pattern, and all spans with those that the tagger adds."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_spans.find_secrets(docs, secret_spans.fit(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph that several places share, exactly or nearly, and whether it is a copy to remove."""
    return paragraphs.repeated_passages(read_corpus(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, those inside 200-byte strings found elsewhere too, and a digest of the rest."""
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    changed = (substrings.remove_spans(substrings.repeated_spans(docs.select("row", "text"), length=200))
               .select("row", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("sha")).dropDuplicates(["row"]))
    whole = docs.select("doc_id", "row", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("all"))
    zero = F.lit(0).cast("long")
    return whole.join(changed, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"),
        F.coalesce("sha", "all").alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its byte-level BPE tokens, a digest of their ids and one of the bytes that they decode to."""
    tokens = read_corpus(spark, data_dir, "documents").select("doc_id", bpe.round_trip("text").alias("tokens"))
    return tokens.select("doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
