"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from apledger.llm.bpe import SPACE
from apledger.llm.tables import bounded_batches, slices

WORD_START = "▁"
#: How much worse than the worst piece a character outside the vocabulary is.
UNKNOWN_PENALTY = 10.0
#: Distinct words whose counts a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Unicode white space; str.split() would also split at U+001C to U+001F.
_SPACES = re.compile(f"[{SPACE}]+")


class UnigramCounter:
    """Counts the pieces of the best segmentation of each word.

    White space separates words, and each word begins with ``▁``.  ``pieces``
    are strings with log-probabilities.  Neighbouring characters outside the
    vocabulary count as one piece.
    """

    def __init__(self, pieces: Sequence[tuple[str, float]]) -> None:
        self._matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        self._unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self._counts: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Pieces of one word; a ``▁`` inside it begins another."""
        return sum(self._best(WORD_START + part) for part in word.removeprefix(WORD_START).split(WORD_START))

    def _best(self, word: str) -> int:
        """Pieces of the best path through a word.

        The automaton gives all pieces that end at a character, the longest
        first.  For every end, the best score so far is kept with the number
        of pieces on its path; on equal scores the longer last piece wins.
        """
        score, count, unknown = [0.0] * (len(word) + 1), [0] * (len(word) + 1), [False] * (len(word) + 1)
        matches = self._matches.iter(word)
        at, found = next(matches, (len(word), None))
        for end in range(1, len(word) + 1):
            best, pieces, length = -math.inf, 0, 0
            while at == end - 1:
                length = found[0]
                total = score[end - length] + found[1]
                if total > best:
                    best, pieces = total, count[end - length] + 1
                at, found = next(matches, (len(word), None))
            if length != 1 and score[end - 1] + self._unknown > best:
                best, pieces, unknown[end] = score[end - 1] + self._unknown, count[end - 1] + (not unknown[end - 1]), True
            score[end], count[end] = best, pieces
        return count[-1]

    def text(self, text: str | None) -> int:
        """Pieces of a whole text; a null text has none."""
        if len(self._counts) > REMEMBERED:
            self._counts.clear()
        total, counts = 0, self._counts
        for word in filter(None, _SPACES.split(text or "")):
            if word not in counts:
                counts[word] = self.word(word)
            total += counts[word]
        return total


def ranked_pieces(model: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece file, with scores from Zipf's law by their position.

    The file orders its pieces by merges and has no probabilities.
    """
    vocabulary = SentencePieceProcessor(model_file=model)
    usual = [vocabulary.id_to_piece(i) for i in range(vocabulary.vocab_size())
             if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    return [(piece, -math.log(rank)) for rank, piece in enumerate(usual, 2)]


def count_tokens(documents: DataFrame, key: str, text: str, pieces: Sequence[tuple[str, float]]) -> DataFrame:
    """``key`` and ``n_tokens`` for every row; null and blank texts have 0 tokens."""
    spark = documents.sparkSession
    bounded_batches(spark)
    shared = spark.sparkContext.broadcast(UnigramCounter(pieces))
    rows = documents.select(documents[key].alias("key"), documents[text].alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                counts = np.array([counter.text(t) for t in part.column("text").to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(counts)], ["key", "n_tokens"])

    return (rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, n_tokens long")
            .withColumnRenamed("key", key))
