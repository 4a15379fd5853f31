"""Token ids against the public encoder of the same vocabulary, and back; all texts are made up for the test."""

import random

import pytest
import tiktoken

from mixgrid.llm import bpe

MADE_UP = ["", "don't stop   now", " \n\t x", "naïve Ünïcode 中文字符 🙂🙂", "a" * 5001, "=" * 300, " " * 2000 + "y",
           "thequickbrownfoxjumps" * 40, "<|endoftext|>", "x\x00\x1c y\x85\xa0z", "12٣45 ⅷ", "\r\n\r\n  end  "]


@pytest.fixture(scope="module")
def reference():
    ranks = bpe.vocabulary(bpe.ranks_file()).ranks
    return tiktoken.Encoding("reference", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip(spark, reference):
    draw = random.Random(5)
    texts = MADE_UP + ["".join(draw.choice("aabcé \n\t'.,sS1中🙂ß-=lm") for _ in range(draw.randrange(80))) for _ in range(500)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (0, "")], "id long, text string").repartition(3)
    rows = docs.select("text", bpe.encode("text").alias("ids"), bpe.round_trip("text").alias("both")).withColumn("back", bpe.decode("ids"))
    rows = rows.collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert (row.ids, row.back) == tuple(row.both)
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_parts_of_characters_and_nulls(spark, reference):
    ids = reference.encode_ordinary("🙂")
    lists = spark.createDataFrame([(ids[:1],), ([],), (None,)], "ids array<int>")
    assert [bytes(r[0]) for r in lists.select(bpe.decode("ids")).collect()] == [reference.decode_bytes(ids[:1]), b"", b""]
    assert lists.where("false").select(bpe.decode("ids")).count() == 0


def test_words_are_forgotten_and_learnt_again(reference, monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 3)
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 8)
    monkeypatch.setattr(bpe, "STEP_ROWS", 200)
    words = bpe.Vocabulary(bpe.ranks_file())
    for text in ("one two three four", "three four five", "interwovenlongwords" * 9):
        assert words.encode([text, text]).to_pylist() == [reference.encode_ordinary(text)] * 2
