"""Lines that many documents share are kept in one document only."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from mixgrid.llm.batches import byte_texts, map_texts
from mixgrid.llm.storage import stored

BLANKS = b" \t\n\r\x0b\x0c"


def _keys(line_list: list[bytes], min_chars: int) -> list[bytes | None]:
    """16-byte hash of every normalised line of at least ``min_chars`` code points, else None."""
    out: list[bytes | None] = []
    for line in line_list:
        key = line.strip(BLANKS).lower()
        long = len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)
        out.append(xxhash.xxh3_128_digest(key) if long else None)
    return out


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``(doc, h1, h2)``: for every document, the hashes of the lines it has to lose.

    Those are lines found in at least ``min_docs`` distinct documents, in each but the largest id.
    """

    def run(batch):
        ids, hashes = [], []
        for i, t in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
            found = {k for k in _keys(t.split(b"\n"), min_chars) if k}
            hashes += found
            ids += [i] * len(found)
        pairs = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
        return {"doc": pa.array(ids, pa.int64()), "h1": pa.array(pairs[:, 0]), "h2": pa.array(pairs[:, 1])}

    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    held = stored(map_texts(rows, run, "doc long, h1 long, h2 long"))
    # Written first, so that the join below reads two plain shuffles and Spark can split a very common line.
    common = stored(held.groupBy("h1", "h2").agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("keeper"))
                    .where(F.col("n") >= min_docs).drop("n"))
    # Dealt out by document at once, which is how the callers gather them.
    return held.join(common, ["h1", "h2"]).where("doc < keeper").select("doc", "h1", "h2").repartition("doc").distinct()


def _key_sets(drops: pa.ListArray) -> list[set[bytes]]:
    """The hashes in every row of ``drops`` (lists of ``h1`` and ``h2``), as ``_keys`` gives them; null counts as none."""
    flat = drops.flatten()
    pairs = np.stack([flat.field("h1").to_numpy(), flat.field("h2").to_numpy()], axis=1)
    keys = pairs.view("V16").ravel().tolist()
    ends = np.cumsum(drops.value_lengths().fill_null(0).to_numpy()).tolist()
    return [set(keys[a:b]) for a, b in zip([0, *ends], ends)]


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, doc_id: str = "doc_id",
                        text: str = "text", result: str = "deduplicated") -> DataFrame:
    """``docs`` with a struct column ``result``: the text without its repeated lines, ``n_lines`` before
    and ``n_dropped``.

    Lines are compared without surrounding blanks and with A-Z in lower case; shorter lines than
    ``min_chars`` always stay, and the remaining lines keep their order. A null or empty text is one
    empty line. Rows with a null id keep every line. Rows that repeat an id count as one document.
    An existing column called ``result`` is replaced.
    """

    @arrow_udf("struct<text string, n_lines long, n_dropped long>")
    def rebuild(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept, before, lost = [], [], []
        for t, gone in zip(byte_texts(texts), _key_sets(drops)):
            parts = t.split(b"\n")
            before.append(len(parts))
            if gone:
                parts = [p for p, k in zip(parts, _keys(parts, min_chars)) if k not in gone]
            kept.append(b"\n".join(parts))
            lost.append(before[-1] - len(parts))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(lost, pa.int64())],
            ["text", "n_lines", "n_dropped"])

    per_doc = (repeated_lines(docs, min_chars, min_docs, doc_id, text).groupBy(F.col("doc").alias("_lines_doc"))
               .agg(F.collect_list(F.struct("h1", "h2")).alias("_lines_drop")))
    joined = docs.join(per_doc, docs[doc_id] == per_doc["_lines_doc"], "left")
    return joined.withColumn(result, rebuild(docs[text], "_lines_drop")).drop("_lines_doc", "_lines_drop")
