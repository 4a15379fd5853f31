"""Credentials in texts: fixed patterns, and a linear-chain conditional random field that adds spans.

The field tags tokens as the beginning of a secret, its inside, or outside, from their shape, the
words around them and what the whole text looks like. It learns from texts marked by the patterns and so finds secrets in
similar places or of similar shape that no pattern describes.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from mixgrid.llm.batches import small_batches

#: Kinds in the order in which spans at the same place are listed; the last is the field's own.
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[\w+/-]+|[^\w\s]")

WORDS = 1 << 12
SHAPES = 1 << 9
BEGIN, INSIDE, OUTSIDE = range(3)
#: Where a feature comes from: the token's shape and word, the words one and two before, the word after, the text.
SHAPE, WORD, BEFORE, BEFORE2, AFTER, TEXT = range(6)
WINDOW = 48


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """``(kind, start, end, value_start)`` of every pattern match, by kind and place."""
    found = [(0, *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(1, *m.span(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(2, *m.span(), m.start()) for m in HEX.finditer(text)]


class TokenCodes(dict):
    """Shape and word of a token as one number, remembered for tokens seen lately."""

    def __missing__(self, token: str) -> int:
        if len(self) > 200_000:
            self.clear()
        digits = upper = switches = 0
        if not (token.isalpha() and token.islower()):
            digits = sum(c.isdigit() for c in token)
            upper = sum(c.isupper() for c in token)
            switches = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:])) if digits else 0
        shape = (min(len(token).bit_length(), 7) | (digits > 0) << 3 | (4 * digits > len(token)) << 4
                 | (upper > 0) << 5 | (upper + digits == len(token)) << 6 | min(switches // 2, 3) << 7)
        # Long or mixed tokens say nothing as words: only their shape counts.
        word = 0 if digits or len(token) > 16 else 1 + zlib.crc32(token.lower().encode()) % (WORDS - 1)
        self[token] = code = shape * WORDS + word
        return code


def features(codes: np.ndarray) -> np.ndarray:
    """``(tokens, 6)`` feature numbers of one text, one column per source."""
    shape, word = codes // WORDS, codes % WORDS
    padded = np.concatenate(([0, 0], word, [0]))
    # The text's own features: how common tokens with digits are in it, and how long it is.
    dense = min(int(((shape >> 3) & 1).mean() * 20), 7) if len(codes) else 0
    whole = np.full(len(codes), dense * 4 + min(len(codes).bit_length() // 4, 3))
    return np.stack([shape, word, padded[1:-2], padded[:-3], padded[3:], whole], axis=1)


OFFSETS = np.array([0, SHAPES, SHAPES + WORDS, SHAPES + 2 * WORDS, SHAPES + 3 * WORDS, SHAPES + 4 * WORDS])
SIZE = SHAPES + 4 * WORDS + 32


@dataclass
class Field:
    """Weights of a linear-chain conditional random field over three tags."""

    emit: np.ndarray  # (SIZE, 3)
    move: np.ndarray  # (3, 3), from tag to tag

    def tag(self, found: np.ndarray) -> list[tuple[int, int]]:
        """``(first, end)`` token ranges that the best tag sequence (Viterbi) marks as secrets.

        Where a token favours being outside by more than any moves can make up for, the best sequence
        has it outside; the search therefore only runs through the stretches between such tokens.
        """
        score = sum(self.emit.take(found[:, i] + first, axis=0) for i, first in enumerate(OFFSETS))
        move = self.move
        gain = max(move[a, x] + move[x, b] - move[a, OUTSIDE] - move[OUTSIDE, b]
                   for a in range(3) for b in range(3) for x in (BEGIN, INSIDE))
        edge = max(0.0, *(move[x, b] - move[OUTSIDE, b] for b in range(3) for x in (BEGIN, INSIDE)),
                   *(move[a, x] - move[a, OUTSIDE] for a in range(3) for x in (BEGIN, INSIDE)))
        open_at = np.flatnonzero(score[:, OUTSIDE] - score[:, :OUTSIDE].max(axis=1) <= max(gain, edge))
        spans = []
        for part in np.split(open_at, np.flatnonzero(np.diff(open_at) > 1) + 1):
            if not len(part):
                continue
            first, end = int(part[0]), int(part[-1]) + 1
            best = score[first] + (move[OUTSIDE] if first else 0)
            back = []
            for t in range(first + 1, end):
                ways = best[:, None] + move
                back.append(ways.argmax(axis=0))
                best = ways.max(axis=0) + score[t]
            tag = int((best + (move[:, OUTSIDE] if end < len(score) else 0)).argmax())
            tags = [tag]
            for step in reversed(back):
                tags.append(tag := int(step[tag]))
            for t, tag in enumerate(reversed(tags), first):
                if tag == INSIDE and spans and spans[-1][1] == t:
                    spans[-1] = spans[-1][0], t + 1
                elif tag != OUTSIDE:
                    spans.append((t, t + 1))
        return spans


def train(found: np.ndarray, tags: np.ndarray, steps: int = 100, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Fit a field to ``(sequences, WINDOW, 6)`` features and their tags (-1 after the end) by maximum likelihood.

    Gradients are expected less observed counts, by the forward-backward recursion over all sequences at once.
    """
    n, length = tags.shape
    valid = tags >= 0
    emit, move = np.zeros((SIZE, 3)), np.zeros((3, 3))
    emit[OFFSETS[TEXT]:, OUTSIDE] = 2.0
    flat = (found + OFFSETS).reshape(-1, 6)
    truth = np.eye(3)[np.maximum(tags, 0)] * valid[..., None]
    pairs = valid[:, 1:] & valid[:, :-1]
    steps_seen = np.einsum("nta,ntb->ab", truth[:, :-1] * pairs[..., None], truth[:, 1:])
    moments = [np.zeros_like(x) for x in (emit, emit, move, move)]

    def soft(x, axis):
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    for step in range(1, steps + 1):
        score = emit[flat].sum(axis=1).reshape(n, length, 3)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, length):
            go = soft(ahead[:, t - 1, :, None] + move, 1) + score[:, t]
            ahead[:, t] = np.where(valid[:, t, None], go, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            go = soft(move + (score[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(valid[:, t + 1, None], go, 0.0)
        total = soft(ahead[:, -1], 1)
        share = np.exp(ahead + behind - total[:, None, None]) * valid[..., None]
        moves = np.exp(ahead[:, :-1, :, None] + move + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        slope_move = ((moves * pairs[..., None, None]).sum(axis=(0, 1)) - steps_seen) / n + decay * move
        gap = (share - truth).reshape(-1, 3)
        slope_emit = np.stack([np.bincount(flat.ravel(), np.repeat(gap[:, k], 6), minlength=SIZE) for k in range(3)], axis=1)
        slope_emit = slope_emit / n + decay * emit
        for i, (w, slope) in enumerate(((emit, slope_emit), (move, slope_move))):
            m, v = moments[2 * i], moments[2 * i + 1]
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Field(emit, move)


def _examples(text: str, codes: TokenCodes) -> list[tuple[np.ndarray, np.ndarray]]:
    """Stretches of ``WINDOW`` tokens with their tags: around each pattern match, around two other tokens with
    digits (numbers that are no secrets), and one anywhere."""
    places = [m.span() for m in TOKEN.finditer(text)]
    if not places:
        return []
    found = features(np.fromiter((codes[text[a:b]] for a, b in places), np.int64, len(places)))
    starts, tags = np.array([a for a, _ in places]), np.full(len(places), OUTSIDE)
    for _, _, end, value in sorted(pattern_spans(text), key=lambda s: (s[3], -s[2])):
        first, last = np.searchsorted(starts, [value, end])
        if (tags[first:last] == OUTSIDE).all():
            tags[first:last] = INSIDE
            tags[first:first + 1] = BEGIN
    marked = np.flatnonzero(tags == BEGIN)
    pick = zlib.crc32(text.encode())
    numbers = np.flatnonzero((tags == OUTSIDE) & ((found[:, SHAPE] >> 3) & 1 > 0))
    middles = marked.tolist() + np.roll(numbers, pick % 997)[:2].tolist() + [pick % len(places)]
    return [(found[low:low + WINDOW], tags[low:low + WINDOW]) for low in (max(0, m - WINDOW // 2) for m in middles)]


def fit(docs: DataFrame, sample: int = 20_000, doc_id: str = "doc_id", text: str = "text") -> Field | None:
    """A field that learned from the pattern matches of at most ``sample`` texts, those with the smallest id
    hashes, with up to 4,000 stretches of text. None if they hold no match."""
    ids = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_id")).orderBy(F.xxhash64("_id"), "_id").limit(sample)

    def run(batches):
        codes = TokenCodes()
        for batch in small_batches(batches):
            rows = [(f.astype(np.int32).tobytes(), t.astype(np.int8).tobytes(), bool((t != OUTSIDE).any()))
                    for text in batch.column(0).to_pylist() if text for f, t in _examples(text, codes)]
            yield pa.RecordBatch.from_pydict({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(
                (("found", pa.binary()), ("tags", pa.binary()), ("secret", pa.bool_())))})

    examples = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(ids.distinct()), "_id")
                .select("text").mapInArrow(run, "found binary, tags binary, secret boolean"))
    rows = examples.orderBy(F.desc("secret"), F.xxhash64("found")).limit(4000).collect()
    # Plain stretches up to four times the marked ones keep the classes in proportion.
    secret = sum(r["secret"] for r in rows)
    rows = rows[:5 * secret]
    if not rows:
        return None
    found, tags = np.zeros((len(rows), WINDOW, 6), np.int64), np.full((len(rows), WINDOW), -1)
    for i, r in enumerate(rows):
        t = np.frombuffer(r["tags"], np.int8)
        tags[i, :len(t)] = t
        found[i, :len(t)] = np.frombuffer(r["found"], np.int32).reshape(-1, 6)
    return train(found, tags)


def find_secrets(docs: DataFrame, field: Field | None, text: str = "text", result: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``result`` of ``(kind, start, end)`` in code points, by start and kind.

    All pattern matches are there; spans tagged by ``field`` are added where they touch no match. A
    null or empty text has none. An existing column called ``result`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @arrow_udf("array<struct<kind string, start int, end int>>")
    def find(texts: pa.Array) -> pa.Array:
        codes, model, out = TokenCodes(), shared.value, []
        for t in texts.to_pylist():
            t = t or ""
            spans = [s[:3] for s in pattern_spans(t)]
            tokens = TOKEN.findall(t) if model else []
            if tokens:
                tagged = model.tag(features(np.fromiter(map(codes.__getitem__, tokens), np.int64, len(tokens))))
                if tagged:
                    places = [m.span() for m in TOKEN.finditer(t)]
                    own = [(places[a][0], places[b - 1][1]) for a, b in tagged]
                    spans += [(3, a, b) for a, b in own if all(b <= s or a >= e for _, s, e in spans)]
            out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted((a, k, b) for k, a, b in spans)])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.withColumn(result, find(F.col(text)))
