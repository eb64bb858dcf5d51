"""Token counts of whole texts under a unigram vocabulary, without making the tokens.

A unigram tokenizer cuts each word into the pieces with the highest total score. To count them:

1. An Aho-Corasick automaton runs over the word once and lists every vocabulary piece in it.
2. Dynamic programming (Viterbi) carries, per position, the best score so far and its number of
   pieces. No path is kept, as nobody asks for the pieces themselves.

Ties are settled as in the ``tokenizers`` library: of equal scores the longest last piece wins.
A character that no piece covers costs ten more than the worst piece and counts as its UTF-8 bytes.
Words repeat, so each Python worker keeps the counts of the words it has met.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.words import slices

WORD_START = "▁"
UNKNOWN_COSTS = 10.0
# Words kept per worker before it starts afresh, and the longest that is kept.
MAX_KNOWN_WORDS = 1_000_000
MAX_KNOWN_LENGTH = 64


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_words and n_tokens for every row of ``docs`` (doc_id, text).

    ``model`` is a ``sentencepiece`` file that every executor can read. Runs of white space
    count as one space. A null or blank text has no words and no tokens.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _count(model), "doc_id long, n_words long, n_tokens long"
    )


def scored_pieces(model: str) -> dict[str, float]:
    """Pieces of a ``sentencepiece`` file with log-probabilities by Zipf's law.

    Files of merged pieces hold ranks, not probabilities; a piece's probability falls with the
    inverse of its rank.
    """
    from sentencepiece import SentencePieceProcessor

    loaded = SentencePieceProcessor(model_file=model)
    special = (loaded.is_control, loaded.is_unknown, loaded.is_unused, loaded.is_byte)
    ordinary = [i for i in range(loaded.vocab_size()) if not any(kind(i) for kind in special)]
    return {loaded.id_to_piece(i): -math.log(rank) for rank, i in enumerate(ordinary, 1)}


class UnigramCounter:
    """Counts the pieces of words under a vocabulary of pieces and their scores."""

    def __init__(self, pieces: dict[str, float]) -> None:
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_COSTS
        self.known: dict[str, int] = {}

    def count(self, words: list[str]) -> int:
        """Pieces of all the words together."""
        known = self.known
        if len(known) > MAX_KNOWN_WORDS:
            known.clear()
        total = 0
        for word in words:
            n = known.get(word)
            if n is None:
                n = self.pieces_in(WORD_START + word)
                if len(word) <= MAX_KNOWN_LENGTH:
                    known[word] = n
            total += n
        return total

    def pieces_in(self, text: str) -> int:
        """Number of pieces on the best path through ``text``."""
        best, count = array("d", [0.0]), array("q", [0])
        matches = self.matches.iter(text)  # by their end, the longest first
        at, match = next(matches, (-1, None))
        for end, char in enumerate(text):
            top, pieces, covered = -math.inf, 0, False
            while at == end:
                size, score = match
                score += best[end + 1 - size]
                if score > top:
                    top, pieces = score, count[end + 1 - size] + 1
                covered = size == 1
                at, match = next(matches, (-1, None))
            if not covered and best[end] + self.unknown > top:
                top, pieces = best[end] + self.unknown, count[end] + len(char.encode())
            best.append(top)
            count.append(pieces)
        return count[-1]


@lru_cache(maxsize=2)
def unigram_counter(model: str) -> UnigramCounter:
    """The worker's counter for a ``sentencepiece`` file."""
    return UnigramCounter(scored_pieces(model))


def _count(model: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = unigram_counter(model)
        for piece in (p for b in batches for p in slices(b, "text")):
            rows = []
            for text in piece.column("text"):
                words = [w.decode() for w in (text.as_py() or "").encode().split()]
                rows.append((len(words), counter.count(words)))
            n_words, n_tokens = (pa.array(c, pa.int64()) for c in zip(*rows))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), n_words, n_tokens], ["doc_id", "n_words", "n_tokens"])

    return run
