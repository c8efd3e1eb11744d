"""Token counts under a unigram model, worked out once per shared prefix.

A text's pre-tokens are its words, each with a mark for the space before it, further spaces
and line feeds. Piece scores are how often the vocabulary's own tokenizer uses each piece over
all texts. The best split of a pre-token into vocabulary pieces comes from forward scores: the score of each prefix
is the best over its last piece. Distinct pre-tokens form a trie; in sorted order they
visit it depth first, so each prefix is scored once for all that share it, and the
number of pieces is stored at the end of each pre-token.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import text_blocks

MARK = "▁"
PRE_TOKEN = re.compile(rb" ?[^ \n]+| |\n")

#: Pre-tokens that a task remembers between batches; beyond that it starts anew.
MEMORY = 500_000


def _pre_tokens(text: bytes) -> list[bytes]:
    """Pre-tokens of a text; as the tokenizer does, it puts a space before the text."""
    return PRE_TOKEN.findall(b" " + text) if text else []


def load_pieces(model_file: str, texts: DataFrame) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary with log probabilities of their use in all ``texts``.

    ``texts`` has one column. Each task encodes its distinct pre-tokens and adds up the uses of
    each piece, so only one number per piece is shuffled and collected. A piece that is never
    used counts as half a use.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size, proto = len(model), model.serialized_model_proto()

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SentencePieceProcessor(model_proto=proto)
        # Behind a line feed, a pre-token is encoded as it is inside a text.
        lead = len(tokenizer.encode("\n"))
        used, words = np.zeros(size, np.int64), Counter()

        def encode() -> None:
            encoded = [ids[lead:] for ids in tokenizer.encode([b"\n" + w for w in words], num_threads=1)]
            times = np.repeat(np.fromiter(words.values(), np.int64), np.fromiter(map(len, encoded), np.int64))
            np.add.at(used, np.fromiter(chain.from_iterable(encoded), np.int64), times)
            words.clear()

        for batch in batches:
            for data, ends in text_blocks(batch.column(0)):
                raw, at = data.tobytes(), ends.tolist()
                for a, b in zip(at, at[1:]):
                    words.update(_pre_tokens(raw[a:b]))
                if len(words) > MEMORY // 4:
                    encode()
        encode()
        found = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(used[found])], ["piece", "uses"])

    totals = texts.mapInArrow(uses, "piece long, uses long").groupBy("piece").agg(F.sum("uses"))
    used = dict(map(tuple, totals.collect()))
    plain = [i for i in range(size) if not (model.IsControl(i) or model.IsUnknown(i) or model.IsByte(i))]
    total = sum(used.values()) + 1
    return {model.IdToPiece(i): log(used.get(i, 0.5) / total) for i in plain}


def piece_lengths(pieces: dict[str, float]) -> dict[str, list[int]]:
    """Lengths of two and more that pieces have, by their last three characters."""
    found = {}
    for piece in pieces:
        found.setdefault(piece[-3:], {2}).add(max(2, len(piece)))
    return {last: sorted(sizes) for last, sizes in found.items()}


def count_pieces(words: list[str], pieces: dict[str, float], lengths: dict[str, list[int]] | None = None) -> list[int]:
    """Number of pieces in the best split of each of the sorted, distinct pre-tokens ``words``.

    A character outside the vocabulary costs one piece for each of its UTF-8 bytes.
    Equal scores go to the split with the longest last piece. ``lengths``, those of
    ``piece_lengths``, spare repeated calls their set-up.
    """
    lengths = lengths or piece_lengths(pieces)
    unknown = min(pieces.values(), default=0.0) - 10
    score, count, before, found = [0.0], [0], "", []
    for word in words:
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del score[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            value = pieces.get(word[end - 1])
            size = 1 if value is not None else len(word[end - 1].encode())
            best, number = score[end - 1] + (unknown * size if value is None else value), count[end - 1] + size
            for length in lengths.get(word[max(0, end - 3) : end], (2,)):
                if length > end:
                    break
                value = pieces.get(word[end - length : end])
                if value is not None and score[end - length] + value >= best:
                    best, number = score[end - length] + value, count[end - length] + 1
            score.append(best)
            count.append(number)
        before = word
        found.append(count[-1])
    return found


def token_count(text: Column, pieces: dict[str, float]) -> Column:
    """Number of tokens of a text (long); zero for NULL and empty texts."""
    known: dict[bytes, int] = {}
    lengths = piece_lengths(pieces)

    def of_batch(texts: pa.Array) -> pa.Array:
        found = []
        for data, ends in text_blocks(texts):
            raw, at = data.tobytes(), ends.tolist()
            split = [_pre_tokens(raw[a:b]) for a, b in zip(at, at[1:])]
            if len(known) > MEMORY:
                known.clear()
            new = sorted(set().union(*split).difference(known))
            known.update(zip(new, count_pieces([w.decode().replace(" ", MARK) for w in new], pieces, lengths)))
            found += [sum(map(known.__getitem__, words)) for words in split]
        return pa.array(found, pa.int64())

    return F.arrow_udf(of_batch, "long")(text)
