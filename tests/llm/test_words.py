"""Word hashes taken from the bytes of many texts agree with splitting each text."""

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from mixgrid.llm import katz
from mixgrid.llm.words import hash_words, text_bytes, word_places

# Made up for the test: odd white space, capitals, long words and words that differ in one place only.
TEXTS = ["", None, " \t\n", "a\x0bb\x0cc\rd", "a\x1cb\x85c", " É Ab  cd ab", "x\x00y x\x00", "end", "start", "12345678 123456789 1234567",
         "z" * 64 + " " + "Z" * 65 + " " + "z" * 65 + " " + "z" * 66, "ab" * 500]


def test_words_of_a_slice():
    column = pa.array(["before", *TEXTS, "after"])[1:-1]
    data, offsets = text_bytes(column)
    starts, ends, sizes = word_places(data, offsets)
    words = [(t or "").encode().lower().split() for t in TEXTS]
    assert sizes.tolist() == list(map(len, words))
    flat = [w for ws in words for w in ws]
    assert [data[a:b].tobytes().lower() for a, b in zip(starts, ends)] == flat
    hashes = hash_words(data, starts, ends).tolist()
    assert len(set(hashes)) == len(set(flat)) == len(set(zip(flat, hashes)))


def test_single_word_scores_equal_plain_counts(spark):
    rows = list(enumerate(TEXTS * 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    count = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(count.values())
    scored = katz.score(docs, katz.fit(docs.where("doc_id % 3 > 0"), 5, 3), F.col("doc_id") % 3 == 0).collect()
    assert len(scored) == len(rows)
    for r in scored:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(count[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
