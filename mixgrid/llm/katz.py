"""Katz backoff language model over whole corpora, and the log10 probability of every text under it.

Every word and every bigram has its own count. A token's probability comes from the discounted count of its
bigram if that was seen, else from its unigram, scaled by a backoff weight that makes each context sum to one.

Counts live in tables partitioned by key hash, with a bucket's sorted keys and counts packed in one
row. A text's score splits into a sum over its tokens and a correction for each seen bigram, which is looked
up where the counts are. What belongs to the most frequent words, and to the most frequent bigrams of these, is held
in arrays of bounded size, which saves most lookups; all others are looked up in tables placed by the rarer word.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixgrid.llm.storage import stored
from mixgrid.llm.words import hash_words, text_bytes, word_places

END = np.uint64(0x5851F42D4C957F2D)  # the code of the token that ends every text and is the context of its first word
MIX = np.uint64(0x9E3779B97F4A7C15)
CHUNK_TOKENS = 2_000_000  # texts of one task are counted and looked up together, about as many tokens at a time
STEPS = 2 ** 20  # stored corrections are rounded to a part of one in this many
NO_ID = -2 ** 63  # stands for a null document id between the steps
#: Tokens counted by one bucket of a table, and the count up to which Good-Turing discounts apply.
BUCKET_TOKENS = 2_000_000
DISCOUNTED = 5
COUNT_CLASSES = 8 * 64  # eight for each doubling of a count
PACKED = "bucket int, keys binary, counts binary, words binary"
PAIRS = PACKED + ", known binary"
TABLE = "bucket int, keys binary, counts binary, values binary"
ASKED = "bucket int, keys binary, counts binary, chunk long, docs binary"
ANSWERS = "chunk long, ids binary, sums binary"


def pack(values: np.ndarray) -> bytes:
    """Whole numbers or doubles (eight bytes each), compressed byte by byte; rising numbers are kept as differences."""
    bits = np.ascontiguousarray(values).view(np.uint64)
    rising = bool((bits[1:] >= bits[:-1]).all())
    steps = np.diff(bits, prepend=np.uint64(0)) if rising else bits
    return bytes([rising]) + zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(data: bytes, kind=np.uint64) -> np.ndarray:
    """Inverse of :func:`pack`."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[1:]), np.uint8).reshape(8, -1)
    bits = np.ascontiguousarray(planes.T).view(np.uint64).ravel()
    return (np.cumsum(bits, dtype=np.uint64) if data[0] else bits).view(kind)


def pack_logs(values: np.ndarray) -> bytes:
    """Logarithms, rounded to a part of one in ``STEPS``."""
    return pack(np.round(values * STEPS).astype(np.int64))


def unpack_logs(data: bytes) -> np.ndarray:
    return unpack(data, np.int64) / STEPS


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys * MIX) >> np.uint64(33)).astype(np.int64) % buckets


def _by_place(place: np.ndarray, *columns: np.ndarray):
    """``(place, *columns)`` for every place with rows, in the order given."""
    order = np.argsort(place, kind="stable")
    cuts = np.flatnonzero(np.diff(place[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(place[part[0]]), *(c[part] for c in columns)


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each closed by the end token, and the number of tokens of each text."""
    data, offsets = text_bytes(texts)
    starts, ends, sizes = word_places(data, offsets)
    return np.insert(hash_words(data, starts, ends), np.cumsum(sizes), END), sizes + 1


def token_chunks(batches):
    """``(ids, tokens, sizes)`` of the texts of several batches at a time; ``ids`` is None where there is no column ``doc_id``."""
    held, total = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("doc_id").fill_null(NO_ID).to_numpy() if "doc_id" in batch.schema.names else None
        held.append((ids, *tokenise(batch.column("text"))))
        total += len(held[-1][1])
        if total >= CHUNK_TOKENS:
            yield tuple(None if c[0] is None else np.concatenate(c) for c in zip(*held))
            held, total = [], 0
    if held:
        yield tuple(None if c[0] is None else np.concatenate(c) for c in zip(*held))


def counted(keys: np.ndarray, buckets: int, place=lambda keys: keys):
    """``(bucket, keys, counts, None)`` of the distinct keys, packed; equal values of ``place`` share a bucket."""
    keys, n = np.unique(keys, return_counts=True)
    for b, k, c in _by_place(bucket_of(place(keys), buckets), keys, n):
        yield b, pack(k), pack(c.astype(np.uint64)), None


def tally(docs: DataFrame, rows_of) -> DataFrame:
    """``(bucket, keys, counts, words)``: how often each key, or pair of key and word, occurs in the texts of
    ``docs``. ``rows_of`` gives such rows for the tokens of many texts, so counts are summed before the shuffle."""

    def count(batches):
        for _, tokens, sizes in token_chunks(batches):
            yield _packed(list(rows_of(tokens, sizes)), PACKED)

    def total(batches):
        for bucket, parts in _buckets(batches, ("keys", "counts", "words")):
            yield _packed([_sum(bucket, parts)], PACKED)

    return (docs.mapInArrow(count, PACKED).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(total, PACKED))


def _buckets(batches, names: tuple):
    """``(bucket, rows)`` for each bucket of a stream sorted by bucket."""
    at, held = None, []
    for batch in batches:
        for b, *row in zip(*(batch.column(x).to_pylist() for x in ("bucket", *names))):
            if b != at and held:
                yield at, held
                held = []
            at = b
            held.append(row)
    if held:
        yield at, held


def _packed(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    types = [{"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[k] for k in kinds]
    columns = zip(*rows) if rows else ([],) * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=list(names))


def _sum(bucket: int, parts: list) -> tuple:
    keys = np.concatenate([unpack(k) for k, _, _ in parts])
    counts = np.concatenate([unpack(c, np.int64) for _, c, _ in parts])
    paired = parts[0][2] is not None
    words = np.concatenate([unpack(w) for _, _, w in parts]) if paired else np.zeros(len(keys), np.uint64)
    order = np.lexsort((words, keys)) if paired else np.argsort(keys, kind="stable")
    keys, counts, words = keys[order], counts[order], words[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (words[1:] != words[:-1])))
    return bucket, pack(keys[first]), pack(np.add.reduceat(counts, first)), pack(words[first]) if paired else None


@dataclass
class Vocabulary:
    """The most frequent words: sorted hashes with their counts. Index ``len(hashes)`` stands for a word never seen."""

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int  # all training tokens
    types: int  # distinct training tokens

    def __reduce__(self):  # sent to many tasks, so packed
        return _vocabulary, (pack(self.hashes), pack(self.counts), self.tokens, self.types)

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        """The index of each frequent word, and the hash of every other."""
        if not len(self.hashes):
            return tokens
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, at.astype(np.uint64), tokens)

    def log_unigram(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of single words with these counts, 0.1 added to each; one unseen word has count 0."""
        return np.log10(counts + 0.1) - np.log10(self.tokens + 0.1 * (self.types + 1))


def _vocabulary(hashes: bytes, counts: bytes, tokens: int, types: int) -> Vocabulary:
    return Vocabulary(unpack(hashes), unpack(counts, np.int64), tokens, types)


def contexts_of(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The word before each word; a text's first word follows the end token, which is also its last."""
    before = np.empty_like(codes)
    before[1:] = codes[:-1]
    last = np.cumsum(sizes)
    before[last - sizes] = codes[last - 1]
    return before


def bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of bigrams of frequent words: context index in the upper half, word index in the lower."""
    return (contexts << np.uint64(32)) | words


def bigram_place(keys: np.ndarray) -> np.ndarray:
    """Bigrams of one context stand in at most four buckets, so that few tasks hold a part of its sums."""
    return keys & np.uint64(0xFFFFFFFF00000003)


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of bigrams with a word outside the arrays, whose code is a hash already."""
    return contexts * MIX + words


def good_turing(count_of_counts: np.ndarray, k: int = DISCOUNTED) -> np.ndarray:
    """Discount factors for counts 0 to ``k`` (index 0 is unused); larger counts aren't discounted.

    ``count_of_counts[r]`` is the number of bigrams seen ``r`` times, up to ``k + 1``. Where too few
    bigrams make an estimate useless (not between 0 and 1), the factor is ``(r - 0.5) / r``.
    """
    n = count_of_counts.astype(float)
    out = np.ones(k + 1)
    shared = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    for r in range(1, k + 1):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - shared) / (1 - shared) if n[r] and shared < 1 else 0.0
        out[r] = d if 0 < d < 1 else (r - 0.5) / r
    return out


def discounted(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts[np.where(counts <= DISCOUNTED, counts, 0)]


def context_weights(count: np.ndarray, kept: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 of the backoff weight of contexts, and of what their discounted counts are multiplied with.

    Contexts are given by their count, the sum of discounted counts after them, and the unigram
    probability of all words seen after them.
    """
    left = 1 - covered
    # A context whose counts are all large keeps one count's worth for unseen words.
    share = np.where(count > 0, np.where(kept < count, kept / np.maximum(count, 1), count / (count + 1)), 0.0)
    share = np.where(left < 1e-9, 1.0, share)  # every word was seen after it, so nothing is left to back off to
    weight = np.where(left < 1e-9, 1.0, (1 - share) / np.maximum(left, 1e-9))
    return np.log10(weight), np.log10(np.where(count > 0, share / np.maximum(kept, 1e-300), 1.0))


@dataclass
class Backoff:
    """Discounts, and log10 values per index of the frequent words."""

    vocabulary: Vocabulary
    discounts: np.ndarray
    weight: np.ndarray  # log10 of the backoff weight after this context
    seen: np.ndarray  # log10 of what a discounted count is multiplied with after this context
    frequent: tuple[bytes, bytes]  # packed sorted keys of the most frequent bigrams of frequent words, and their counts

    def __reduce__(self):
        return _backoff, (self.vocabulary, self.discounts, pack_logs(self.weight), pack_logs(self.seen), self.frequent)

    @cached_property
    def unigram(self) -> np.ndarray:
        """log10 of the unigram probability."""
        return self.vocabulary.log_unigram(np.append(self.vocabulary.counts, 0))

    @cached_property
    def bigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys and corrections of the most frequent bigrams; a last key, larger than any other, belongs to none."""
        keys, counts = unpack(self.frequent[0]), unpack(self.frequent[1], np.int64)
        return np.append(keys, np.uint64(2 ** 64 - 1)), np.append(self.corrections(keys, counts), 0.0)

    def corrections(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each bigram of frequent words, its log10 probability less that of backing off (zero if never seen)."""
        context, word = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        kept = discounted(np.maximum(counts, 1), self.discounts)
        value = np.log10(kept) + self.seen[context] - self.weight[context] - self.unigram[word]
        return np.where(counts > 0, value, 0.0)


def _backoff(vocabulary: Vocabulary, discounts: np.ndarray, weight: bytes, seen: bytes, frequent: tuple) -> Backoff:
    return Backoff(vocabulary, discounts, unpack_logs(weight), unpack_logs(seen), frequent)


def count_classes(counts: np.ndarray) -> np.ndarray:
    """Classes of rising counts: those up to ``DISCOUNTED + 1`` have their own, larger ones share it with close ones."""
    return np.where(counts <= DISCOUNTED + 1, counts, DISCOUNTED + 2 + (8 * np.log2(counts)).astype(np.int64))


def class_sizes(table: DataFrame) -> tuple[np.ndarray, int]:
    """How many keys of a table made by :func:`tally` have a count of each class, and the sum of all counts."""
    classes = COUNT_CLASSES + DISCOUNTED + 3

    def sizes(batches):
        n, total = np.zeros(classes, np.int64), 0
        for batch in batches:
            for c in batch.column("counts").to_pylist():
                counts = unpack(c, np.int64)
                n += np.bincount(count_classes(counts), minlength=classes)
                total += int(counts.sum())
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"r": pa.array(np.append(at, classes), pa.int32()), "n": pa.array(np.append(n[at], total))})

    n = np.zeros(classes + 1, np.int64)
    for r in table.select("counts").mapInArrow(sizes, "r int, n long").groupBy("r").agg(F.sum("n").alias("n")).collect():
        n[r["r"]] = r["n"]
    return n[:-1], int(n[-1])


def most_frequent(table: DataFrame, sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """``(keys, counts)`` sorted by key: the highest whole classes of counts that hold no more than ``most`` keys."""
    least = len(sizes) - int((np.cumsum(sizes[::-1]) <= most).sum())

    def best(batches):
        for batch in batches:
            for k, c in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                keys, counts = unpack(k), unpack(c, np.int64)
                top = count_classes(counts) >= least
                yield pa.RecordBatch.from_pydict({"keys": [pack(keys[top])], "counts": [pack(counts[top])]})

    rows = table.select("keys", "counts").mapInArrow(best, "keys binary, counts binary").collect()
    keys = np.concatenate([np.zeros(0, np.uint64), *(unpack(r["keys"]) for r in rows)])
    counts = np.concatenate([np.zeros(0, np.int64), *(unpack(r["counts"], np.int64) for r in rows)])
    order = np.argsort(keys)
    return keys[order], counts[order]


def choose_vocabulary(words: DataFrame, size: int) -> Vocabulary:
    """Up to ``size`` of the most frequent words of a table made by :func:`tally`."""
    sizes, tokens = class_sizes(words)
    return Vocabulary(*most_frequent(words, sizes, size), tokens, int(sizes.sum()))


def backoff_weights(bigrams: DataFrame, vocabulary: Vocabulary, discounts: np.ndarray) -> Backoff:
    """The weights that make the probabilities after each frequent context sum to one.

    ``bigrams`` has all bigrams after these contexts: packed keys of two frequent words, or context
    indices with the counts of the other words in ``known``.
    """
    size = len(vocabulary.hashes) + 1

    def sums(batches):
        unigram = vocabulary.log_unigram(np.append(vocabulary.counts, 0))
        total = np.zeros((3, size))
        for batch in batches:
            for k, c, known in zip(*(batch.column(x).to_pylist() for x in ("keys", "counts", "known"))):
                keys, counts = unpack(k), unpack(c, np.int64)
                if known is None:
                    context, word = (keys >> np.uint64(32)).astype(np.int64), unigram[(keys & np.uint64(0xFFFFFFFF)).astype(np.int64)]
                else:
                    context, word = keys.astype(np.int64), vocabulary.log_unigram(unpack(known, np.int64))
                for i, values in enumerate((counts, discounted(counts, discounts), 10 ** word)):
                    total[i] += np.bincount(context, values, minlength=size)
        at = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), *(pa.array(x.astype(np.float32)) for x in total[:, at])],
                                         names=["context", "n", "kept", "covered"])

    total = np.zeros((3, size))  # of fixed size, whatever the number of words and bigrams
    per_context = bigrams.mapInArrow(sums, "context int, n float, kept float, covered float").groupBy("context").agg(
        *(F.sum(c).alias(c) for c in ("n", "kept", "covered"))).toArrow()
    for row, name in zip(total, ("n", "kept", "covered")):
        row[per_context["context"].to_numpy()] = per_context[name].to_numpy()
    return Backoff(vocabulary, discounts, *context_weights(*total), frequent=(pack(np.zeros(0)), pack(np.zeros(0))))


def with_word_counts(pairs: DataFrame, words: DataFrame, vocabulary: Vocabulary, buckets: int) -> DataFrame:
    """``pairs`` with the count of each second word in ``known``, placed anew: those after a frequent context stay in
    their bucket (numbered from ``buckets``), all others go to the bucket of their context."""
    frequent = len(vocabulary.hashes)

    def run(batches):
        for bucket, rows in _buckets(batches, ("keys", "counts", "words")):
            alone = [r for r in rows if r[2] is None]
            table = (unpack(alone[0][0]), unpack(alone[0][1], np.int64)) if alone else None
            for k, c, w in (r for r in rows if r[2] is not None):
                contexts, counts, second = unpack(k), unpack(c, np.int64), unpack(w)
                known, rare = np.zeros(len(second), np.int64), second >= frequent
                known[~rare] = vocabulary.counts[second[~rare].astype(np.int64)]
                if rare.any():
                    known[rare] = table[1][np.searchsorted(table[0], second[rare])]
                place = np.where(contexts < frequent, buckets + bucket, bucket_of(contexts, buckets))
                yield _packed([(b, *map(pack, columns)) for b, *columns in _by_place(place, contexts, counts, second, known)], PAIRS)

    return words.unionByName(pairs).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, PAIRS)


def rare_tables(pairs: DataFrame, backoff: Backoff, buckets: int) -> DataFrame:
    """``(bucket, keys, counts, values)``: what to look up for words outside the arrays.

    Buckets from 0 hold these words with their backoff weights, those from ``buckets`` the corrections of bigrams
    after them, and those from ``2 * buckets`` the corrections of bigrams from a frequent word to one of them.
    """
    vocabulary = backoff.vocabulary

    def run(batches):
        for bucket, rows in _buckets(batches, ("keys", "counts", "words", "known")):
            contexts, words = (np.concatenate([unpack(r[i]) for r in rows]) for i in (0, 2))
            counts, known = (np.concatenate([unpack(r[i], np.int64) for r in rows]) for i in (1, 3))
            kept, unigram = discounted(counts, backoff.discounts), vocabulary.log_unigram(known)
            if bucket < buckets:  # every occurrence of a word is the context of one other
                own, at = np.unique(contexts, return_inverse=True)
                total = [np.bincount(at, x) for x in (counts, kept, 10 ** unigram)]
                weight, seen = context_weights(*total)
                yield _packed([(bucket, pack(own), pack(total[0].astype(np.int64)), pack_logs(weight))], TABLE)
            else:
                at, weight, seen = contexts.astype(np.int64), backoff.weight, backoff.seen
            keys, values = pair_keys(contexts, words), np.log10(kept) + seen[at] - weight[at] - unigram
            order = np.argsort(keys)
            yield _packed([(buckets + bucket, pack(keys[order]), pack(counts[order]),
                            pack_logs(values[order]))], TABLE)

    return pairs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, TABLE)


@dataclass
class Model:
    rare: DataFrame
    bigrams: DataFrame
    word_buckets: int
    bigram_buckets: int
    backoff: Backoff


def fit(docs: DataFrame, vocabulary: int = 1 << 19, bigrams: int = 1 << 21, text: str = "text") -> Model:
    """Count all words and bigrams of ``docs``. The ``vocabulary`` most frequent words, and up to ``bigrams`` bigrams of
    these, are kept in arrays and all others in tables, which changes where values are looked up but not the model."""
    rows = docs.select(F.coalesce(text, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // (6 * BUCKET_TOKENS) + 1
    word_buckets = buckets // 4 + 1  # each text has far fewer rare words than bigrams
    words = stored(tally(rows, lambda tokens, _: counted(tokens, word_buckets)))
    known = choose_vocabulary(words, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    frequent = len(known.hashes)

    def pairs_of(tokens, sizes):
        second = shared.value.codes(tokens)
        first = contexts_of(second, sizes)
        common = (first < frequent) & (second < frequent)
        for b, *columns in counted(bigram_keys(first[common], second[common]), buckets, bigram_place):
            yield word_buckets + b, *columns
        first, second = first[~common], second[~common]
        _, at, n = np.unique(pair_keys(first, second), return_index=True, return_counts=True)
        first, second = first[at], second[at]
        place = bucket_of(np.where(second < frequent, first, second), word_buckets)
        for b, f, c, w in _by_place(place, first, n, second):
            order = np.lexsort((w, f))
            yield b, pack(f[order]), pack(c[order]), pack(w[order])

    both = stored(tally(rows, pairs_of))
    classes, _ = class_sizes(both)
    discounts = good_turing(classes[:DISCOUNTED + 2])
    common = both.where("words is null").withColumn("bucket", F.col("bucket") - word_buckets)
    pairs = stored(with_word_counts(both.where("words is not null"), words, known, word_buckets))
    after_frequent = common.unionByName(pairs.where(F.col("bucket") >= word_buckets), allowMissingColumns=True)
    backoff = backoff_weights(after_frequent, known, discounts)
    backoff = replace(backoff, frequent=tuple(map(pack, most_frequent(common, class_sizes(common)[0], bigrams))))
    return Model(stored(rare_tables(pairs, backoff, word_buckets)), common.drop("words"), word_buckets, buckets, backoff)


def score(docs: DataFrame, model: Model, is_held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    ``score`` is the model's log10 probability of the whole text and ``base_score`` that of single
    words with 0.1 added to each count. A null text counts as empty: its end token alone. Repeated
    rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.backoff)
    vocabulary = model.backoff.vocabulary
    frequent, nwb = len(vocabulary.hashes), model.word_buckets
    base_scale = np.log10(vocabulary.tokens + 0.1 * (vocabulary.types + 1))
    nbb = model.bigram_buckets

    def answered(rows):
        return _packed(rows, ANSWERS)

    names = ("bucket", "keys", "counts", "chunk", "docs", "values")

    def ask(batches):
        # A chunk is some texts of one task; its rows say what to look up in one bucket, or (bucket -1) need no table.
        backoff = shared.value
        for numbers, tokens, sizes in token_chunks(batches):
            codes = backoff.vocabulary.codes(tokens)
            before = contexts_of(codes, sizes)
            digest = xxhash.xxh3_64(numbers.tobytes() + sizes.tobytes())
            digest.update(tokens.tobytes())
            chunk = int(np.uint64(digest.intdigest()).view(np.int64))
            at = np.repeat(np.arange(len(sizes)), sizes)
            common, earlier = codes < frequent, before < frequent
            word = np.where(common, codes, frequent).astype(np.int64)
            counts = np.append(backoff.vocabulary.counts, 1)[word]
            # Each word of a text is once the word and once the context, so both its values are summed here.
            whole = np.where(common, backoff.weight[word] + backoff.unigram[word], 0)
            both = common & earlier
            keys = bigram_keys(before[both], codes[both])
            held_keys, values = backoff.bigrams
            place = np.searchsorted(held_keys, keys)
            held = held_keys[place] == keys
            here = np.flatnonzero(both)[held]
            whole[here] += values[place[held]]
            both[here] = False
            sums = [sizes] + [np.bincount(at, x, minlength=len(sizes))
                              for x in (common, np.where(common, np.log10(counts + 0.1), 0), whole)]
            out = [(-1, pack(numbers), pack(np.concatenate(sums).astype(float)), chunk, b"")]
            pairs = pair_keys(before, codes)
            for first, buckets, chosen, asked, placed in (
                    (0, nwb, ~common, tokens, tokens), (nwb, nwb, ~earlier, pairs, before),
                    (2 * nwb, nwb, earlier & ~common, pairs, codes), (3 * nwb, nbb, both, bigram_keys(before, codes), bigram_place(bigram_keys(before, codes)))):
                asked, r = asked[chosen], at[chosen]
                order = np.lexsort((r, asked))
                k, r = asked[order], r[order]
                if len(k):
                    new = np.flatnonzero(np.append(True, (k[1:] != k[:-1]) | (r[1:] != r[:-1])))
                    n = np.diff(np.append(new, len(k)))
                    place = bucket_of(placed[chosen][order][new], buckets)
                    out += [(first + b, pack(kk), pack(nn), chunk, pack(rr)) for b, kk, rr, nn in _by_place(place, k[new], r[new], n)]
            yield _packed(out, ASKED)

    def answer(batches):
        backoff, table, at_bucket = shared.value, None, None
        for batch in batches:
            for b, k, n, chunk, docs_at, v in zip(*(batch.column(x).to_pylist() for x in names)):
                if b == -1:
                    yield answered([(chunk, k, n)])
                    continue
                if docs_at is None:  # the table of a bucket comes before what is asked of it
                    table, at_bucket = (unpack(k), unpack(n, np.int64), v and unpack_logs(v)), b
                    continue
                keys, times, at = unpack(k), unpack(n, np.int64), unpack(docs_at, np.int64)
                counts, values = np.zeros(len(keys), np.int64), np.zeros(len(keys))
                if at_bucket == b:
                    place = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
                    found = table[0][place] == keys
                    counts = np.where(found, table[1][place], 0)
                    if table[2] is not None:
                        values = np.where(found, table[2][place], 0.0)
                sums = np.zeros((4, at.max() + 1))
                if b < nwb:
                    sums[1] = np.bincount(at, times * (counts > 0))
                    sums[2] = np.bincount(at, times * np.log10(counts + 0.1))
                    values = values + backoff.vocabulary.log_unigram(counts)
                elif b >= 3 * nwb:
                    values = backoff.corrections(keys, counts)
                sums[3] = np.bincount(at, times * values)
                yield answered([(chunk, None, pack(sums.ravel()))])

    def gather(batches):
        """Sums of each chunk over all buckets, one row per text."""
        held, ids, copies, sums = None, None, 0, None

        def rows():
            # Equal chunks have shared their sums: each text is returned as often, with its part of them.
            n_tokens, n_known, base, total = np.tile(sums[:, :len(ids)] / copies, copies)
            numbers = np.tile(ids, copies)
            return pa.RecordBatch.from_pydict({
                "id": pa.array(numbers, mask=numbers == NO_ID), "n_tokens": pa.array(n_tokens.round().astype(np.int64)),
                "n_known": pa.array(n_known.round().astype(np.int64)), "base": pa.array(base - n_tokens * base_scale),
                "score": pa.array(total)})

        for batch in batches:
            for chunk, own, part in zip(*(batch.column(x).to_pylist() for x in ("chunk", "ids", "sums"))):
                if chunk != held:
                    if held is not None:
                        yield rows()
                    held, copies, sums = chunk, 0, np.zeros((4, 0))
                if own is not None:
                    ids, copies = unpack(own, np.int64), copies + 1
                values = unpack(part, np.float64).reshape(4, -1)
                sums = np.pad(sums, ((0, 0), (0, max(0, values.shape[1] - sums.shape[1]))))
                sums[:, :values.shape[1]] += values
        if held is not None:
            yield rows()

    asked = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(ask, ASKED)
    tables = model.rare.unionByName(model.bigrams.withColumn("bucket", F.col("bucket") + 3 * nwb), allowMissingColumns=True)
    together = tables.unionByName(asked, allowMissingColumns=True).withColumn("later", F.col("docs").isNotNull())
    spread = F.when(F.col("bucket") < 0, F.col("chunk")).otherwise(F.lit(0))
    answers = (together.repartition("bucket", spread).sortWithinPartitions("bucket", "later").drop("later")
               .mapInArrow(answer, ANSWERS))
    found = answers.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(
        gather, "id long, n_tokens long, n_known long, base double, score double")
    return found.withColumn(doc_id, F.col("id")).select(
        doc_id, is_held_out.alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), "score")
