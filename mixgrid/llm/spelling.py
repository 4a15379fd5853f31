"""Groups the spelling variants of a corpus's words by asymmetric q-chunks.

The shorter of two words gives its two halves as disjoint chunks, the other one its positional grams of
those lengths. One inserted, deleted or replaced letter leaves a half intact, in the same place or moved
by one, so near words always meet at a common half and are then compared. The work grows with the
vocabulary, not with the corpus.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixgrid.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
HALF = ["size", "side", "part"]


def word_counts(docs: DataFrame, min_chars: int = 6, min_count: int = 5, text: str = "text") -> DataFrame:
    """``(word, n)``: runs of letters, with A-Z in lower case, that occur at least ``min_count`` times.

    A null or empty text has no words. Every row of ``docs`` counts, repeated ones too.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(0))).alias("run"))
    # Spellings that differ in case are merged when each is one row, not at every occurrence.
    cased = runs.where(F.char_length("run") >= min_chars).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return (cased.groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _halves(words: DataFrame, shorter: bool) -> DataFrame:
    """Both halves of every word, or, for ``shorter``, the grams that match halves of words one letter shorter.

    ``rest`` is what a half leaves over of the word.
    """
    size = F.char_length("word") - int(shorter)
    half = F.floor(size / 2).cast("int")
    second = half + 1 + int(shorter)
    word = F.col("word")
    first_half = F.struct(F.lit(0).alias("side"), F.left(word, half).alias("part"), F.substring(word, half + 1, size + 1).alias("rest"))
    second_half = F.struct(F.lit(1).alias("side"), F.substring(word, second, size).alias("part"), F.left(word, second - 1).alias("rest"))
    return words.select("word", "n", size.alias("size"), F.explode(F.array(first_half, second_half)).alias("h")).select("*", "h.*").drop("h")


def _without_one(rest: Column, with_place: bool) -> Column:
    """``rest`` with each of its letters left out in turn, marked by the letter's place if asked for."""
    def left_out(i):
        letters = F.concat(F.left(rest, i - 1), F.substring(rest, i + 1, F.char_length(rest)))
        return F.concat(i.cast("string"), F.lit(":"), letters) if with_place else F.concat(F.lit(":"), letters)

    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(rest)), left_out))


def near_words(words: DataFrame, crowded: int = 100) -> DataFrame:
    """``(a, a_n, b, b_n)``: every pair of ``words`` (distinct, with counts ``n``) one letter apart, once.

    Where more than ``crowded`` entries share a half, they only meet if the rests agree but for one letter,
    so that frequent word parts don't pair up all their words.
    """
    chunks, grams = _halves(words, shorter=False), _halves(words, shorter=True)
    counts = chunks.select(HALF).unionByName(grams.select(HALF)).groupBy(HALF).agg(F.count(F.lit(1)).alias("entries"))
    hot = stored(counts.where(F.col("entries") > crowded).select(*HALF, F.lit(True).alias("hot")))

    def keyed(entries: DataFrame, variants: Column) -> DataFrame:
        detail = F.when(F.col("hot"), variants).otherwise(F.array(F.lit("")))
        return entries.join(hot, HALF, "left").select(*HALF, F.explode(detail).alias("detail"), "word", "n")

    key = [*HALF, "detail"]
    rest, letters = F.col("rest"), {c: F.col(c) for c in ("a", "b")}
    same = keyed(chunks, _without_one(rest, with_place=True))
    whole = keyed(chunks, F.array(F.concat(F.lit(":"), rest)))
    longer = keyed(grams, _without_one(rest, with_place=False))

    def met(left: DataFrame, right: DataFrame) -> DataFrame:
        return (left.select(*key, F.col("word").alias("a"), F.col("n").alias("a_n"))
                .join(right.select(*key, F.col("word").alias("b"), F.col("n").alias("b_n")), key))

    half = F.floor(F.col("size") / 2).cast("int")
    # A letter inserted between the halves leaves both intact; the first one then stands for the pair.
    once = (F.col("side") == 0) | (F.left(letters["a"], half) != F.left(letters["b"], half))
    pairs = met(same, same).where("a < b").unionByName(met(whole, longer).where(once))
    return pairs.where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for every word with a form: the end of its chain of forms.

    Each round lets a word skip to where its form has got to, so a chain takes as many rounds as its
    length has binary digits.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(ahead, "root", "left_semi").isEmpty():
            return reached
        reached = stored(reached.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5, text: str = "text") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the corpus (see ``word_counts``).

    ``form`` is the most frequent word one letter away (ties: the first in code-point order), if it is at
    least ``ratio`` times as frequent, else null. ``root`` is where following forms ends, or the word
    itself; it names the group of variants. ``n_near`` counts all words one letter away. Tables without
    words give no rows; other columns of ``docs`` don't matter.
    """
    words = stored(word_counts(docs, min_chars, min_count, text))
    pairs = stored(near_words(words))
    neighbours = pairs.select(F.col("a").alias("word"), F.col("b_n").alias("n"), F.col("b").alias("form")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a_n").alias("n"), F.col("a").alias("form")))
    best = neighbours.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("n"), "form")).alias("best"))
    usual = F.when(-F.col("best.col1") >= ratio * F.col("n"), F.col("best"))
    found = stored(words.join(best, "word", "left").select(
        "word", usual["form"].alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        (-usual["col1"]).alias("form_n")))
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
