"""Toxicity of texts: subword embeddings averaged into a linear softmax.

Words are read as their character n-grams, each hashed to an embedding. The mean
embedding of a few neighbouring words goes into a linear softmax, and a text is as
toxic as its most toxic stretch. Misspelt insults share most n-grams with known ones.
Embeddings and softmax are trained together in numpy on a bounded labelled sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.texts import SPACES, text_blocks

SIZES = (3, 4, 5)
BUCKET_BITS = 17
#: Words scored together.
STRETCH = 4
SPACE = 32
NONE = 1 << BUCKET_BITS  # the bucket, always of weight zero, of n-grams that span words

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(SPACES.encode())] = SPACE


@dataclass
class Subwords:
    """N-grams of a block of texts, and the stretches of words to score."""

    ids: np.ndarray  # for each n-gram size and byte: the bucket, or NONE outside of words
    first: np.ndarray  # byte at which each stretch begins
    last: np.ndarray  # byte after each stretch
    owner: np.ndarray  # text of each stretch, in order

    @classmethod
    def of(cls, data: np.ndarray, ends: np.ndarray) -> Subwords:
        texts = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        chars = np.full(len(data) + len(ends) + max(SIZES), SPACE, np.uint8)
        chars[np.arange(len(data)) + texts + 1] = _PLAIN[data]
        space = chars == SPACE
        begins = np.flatnonzero(~space[1:] & space[:-1]) + 1
        stops = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        size = len(chars) - max(SIZES)
        packed, ids = chars[:size].astype(np.uint64), []
        inner = np.zeros(size, bool)
        for n in range(2, max(SIZES) + 1):
            packed |= chars[n - 1 : n - 1 + size].astype(np.uint64) << np.uint64(8 * n - 8)
            if n in SIZES:
                bucket = ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
                ids.append(np.where(inner | (space[:size] & space[1 : size + 1]), NONE, bucket).astype(np.int32))
            inner |= space[n - 1 : n - 1 + size]
        word_text = np.searchsorted(ends + np.arange(len(ends)) + 1, begins, "right") - 1
        final = np.searchsorted(word_text, word_text, "right")
        start = np.arange(len(begins))
        full = (start + STRETCH <= final) | (start == np.searchsorted(word_text, word_text))
        last = np.minimum(start + STRETCH, final)[full] - 1
        return cls(np.stack(ids), begins[full] - 1, stops[last], word_text[full])


@dataclass
class ToxicityModel:
    """``weight`` of each n-gram bucket and ``bias``: what embeddings and softmax come to."""

    weight: np.ndarray
    bias: float

    def stretch_scores(self, sub: Subwords) -> np.ndarray:
        """Log odds of each stretch."""
        total = sum(self.weight[i] for i in sub.ids)
        count = (sub.ids != NONE).sum(0, dtype=np.int32)
        total, count = (np.concatenate(([0], np.cumsum(x, dtype=t))) for x, t in ((total, np.float64), (count, np.int64)))
        return (total[sub.last] - total[sub.first]) / np.maximum(count[sub.last] - count[sub.first], 1) + self.bias

    def score(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability of each text; one without words has that of the bias alone."""
        sub, odds = Subwords.of(data, ends), np.full(len(ends) - 1, -np.inf)
        np.maximum.at(odds, sub.owner, self.stretch_scores(sub))
        return 1 / (1 + np.exp(-np.clip(np.where(np.isinf(odds), min(self.bias, 0.0), odds), -30, 30)))


def train_toxicity(texts: list[bytes], labels: np.ndarray, *, dim: int = 8, rounds: int = 30, seed: int = 0) -> ToxicityModel:
    """Fit embeddings and softmax together by Adagrad.

    First on random stretches of every text, then on the stretch of each text that
    looks most toxic, so that the harmless parts of toxic texts don't count as toxic.
    Without both labels the model gives 0.5 everywhere.
    """
    rng = np.random.default_rng(seed)
    buckets = 1 << BUCKET_BITS
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(buckets + 1, np.float32), 0.0)
    subs = [Subwords.of(*block) for block in text_blocks(pa.array(texts, pa.large_binary()))]
    sizes = np.cumsum([0] + [len(s.owner) for s in subs])
    before, owner_of = 0, []
    for (_, ends), sub in zip(text_blocks(pa.array(texts, pa.large_binary())), subs):
        owner_of.append(sub.owner + before)
        before += len(ends) - 1
    owner_of = np.concatenate(owner_of)
    embed = rng.normal(0, 0.1, (buckets, dim))
    out = np.array([-1.0, 1.0])[None, :] * np.abs(rng.normal(0.5, 0.1, (dim, 1)))
    bias, seen, seen_out = np.zeros(2), np.full((buckets, dim), 1e-6), np.full((dim, 2), 1e-6)

    def model() -> ToxicityModel:
        return ToxicityModel(np.append(embed @ (out[:, 1] - out[:, 0]), 0).astype(np.float32), float(bias[1] - bias[0]))

    def bag(stretch: int) -> np.ndarray:
        block = int(np.searchsorted(sizes, stretch, "right")) - 1
        sub, i = subs[block], stretch - sizes[block]
        ids = sub.ids[:, sub.first[i] : sub.last[i]].ravel()
        return ids[ids != NONE]

    def learn(chosen: np.ndarray) -> None:
        nonlocal embed, out, bias, seen, seen_out
        for part in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 512)):
            bags = [bag(i) for i in part]
            counts = np.maximum([len(b) for b in bags], 1)
            ids, owner = np.concatenate(bags), np.repeat(np.arange(len(bags)), [len(b) for b in bags])
            mean = np.stack([np.bincount(owner, embed[ids, d], len(bags)) for d in range(dim)], 1) / counts[:, None]
            odds = mean @ out + bias
            error = np.exp(odds - odds.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(part)), labels[owner_of[part]]] -= 1
            back = (error @ out.T) / counts[:, None]
            grad = np.stack([np.bincount(ids, back[owner, d], buckets) for d in range(dim)], 1)
            grad_out = mean.T @ error
            seen += grad**2
            seen_out += grad_out**2
            embed -= 0.5 * grad / np.sqrt(seen)
            out -= 0.05 * grad_out / np.sqrt(seen_out)
            bias -= 0.5 * error.mean(0)

    for _ in range(3):
        learn(rng.choice(len(owner_of), min(len(owner_of), 8 * len(texts)), replace=False))
    starts = np.flatnonzero(np.diff(owner_of, prepend=-1))
    for _ in range(rounds):
        now = model()
        order = np.lexsort((np.concatenate([now.stretch_scores(sub) for sub in subs]), owner_of))
        learn(order[np.append(starts[1:], len(order)) - 1])
    return model()


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that a text is toxic; NULL counts as an empty text."""

    def of_batch(texts: pa.Array) -> pa.Array:
        scores = [model.score(data, ends) for data, ends in text_blocks(texts)]
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return F.arrow_udf(of_batch, "double")(text)
