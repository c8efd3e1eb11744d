"""Text quality by the votes of the most similar labelled texts.

A text is read as trigrams of character classes (lower case, capital, digit, space and
single punctuation marks), repeated words and word variety. Their TF-IDF weights are
projected on the leading singular vectors of the labelled texts (latent semantic
vectors). The labelled vectors go to every task, which computes the exact cosine with
each of them, block by block, and weighs the nearest labels by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.texts import text_blocks

#: Character classes; all bytes of other letters count as lower case.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\x0b\x0c\r", b"\n", b".", b",", b"!", b"?", b"|", b"#", b"*", b"$", b"%&", b"<>{}[]()", b"\"'-:;/\\=+_@~^`")
TRIGRAMS = 4096
EXTRA = 12
TERMS = TRIGRAMS + EXTRA

_CLASS = np.zeros(256, np.int16)
for _i, _chars in enumerate(CLASSES):
    _CLASS[list(_chars)] = _i + 1


def term_counts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Counts of all terms, one row for each text."""
    rows = len(ends) - 1
    counts = np.zeros((rows, TERMS), np.float32)
    for first in range(0, rows, 256):
        last = min(first + 256, rows)
        part, at = data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        owner = np.repeat(np.arange(last - first), np.diff(at))
        kind = _CLASS[part].astype(np.int64)
        if len(part) > 2:
            ids = (kind[:-2] << 8 | kind[1:-1] << 4 | kind[2:]) + owner[:-2] * TRIGRAMS
            ids = ids[owner[:-2] == owner[2:]]
            counts[first:last, :TRIGRAMS] = np.bincount(ids, minlength=(last - first) * TRIGRAMS).reshape(-1, TRIGRAMS)
        raw = part.tobytes()
        for i, (a, b) in enumerate(zip(at.tolist(), at[1:].tolist())):
            words = raw[a:b].split()
            same = sum(map(bytes.__eq__, words, words[1:]))
            variety = int(10 * len(set(words)) / len(words)) if words else 10
            counts[first + i, TRIGRAMS] = same
            counts[first + i, TRIGRAMS + 1 + variety] = max(1, len(words))
    return counts


@dataclass
class QualityModel:
    """Term weights, singular vectors, and the labelled vectors with their labels."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space."""
        found = (weigh(counts) * self.idf) @ self.basis
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by cosine."""
        cosines = self.embed(counts) @ self.vectors.T
        near = min(self.neighbours, len(self.labels))
        top = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        weight = np.maximum(np.take_along_axis(cosines, top, 1), 1e-6) ** 8
        return np.clip((weight * self.labels[top]).sum(1) / weight.sum(1), 0, 1)


def weigh(counts: np.ndarray) -> np.ndarray:
    """Square roots of term shares, so long and short texts compare."""
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def train_quality(texts: list[bytes], labels: np.ndarray, *, dim: int = 48, neighbours: int = 15) -> QualityModel:
    """Latent vectors of the labelled texts. Without texts every score is 0.5."""
    texts, labels = (texts, labels.astype(np.float32)) if texts else ([b""], np.array([0.5], np.float32))
    ends = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    counts = term_counts(np.frombuffer(b"".join(texts), np.uint8), ends)
    idf = np.log((1 + len(texts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    weighed = weigh(counts) * idf
    _, vectors = np.linalg.eigh(weighed.T @ weighed if len(texts) > TERMS else weighed @ weighed.T)
    lead = vectors[:, ::-1][:, :dim]
    basis = lead if len(texts) > TERMS else weighed.T @ lead
    basis /= np.maximum(np.linalg.norm(basis, axis=0), 1e-9)
    model = QualityModel(idf, basis.astype(np.float32), np.empty((0, dim), np.float32), labels, neighbours)
    model.vectors = model.embed(counts)
    return model


def quality(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of a text; NULL counts as an empty text."""

    def of_batch(texts: pa.Array) -> pa.Array:
        scores = [model.score(term_counts(data, ends)).astype(np.float64) for data, ends in text_blocks(texts)]
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return F.arrow_udf(of_batch, "double")(text)
