"""Counting the tokens of a unigram tokenizer without producing them.

A unigram tokenizer cuts a text into the pieces with the highest total score. To
count them, only the best score and the number of pieces up to each character are
carried along. An Aho-Corasick automaton names all vocabulary pieces that end at a
character in one pass over the text.

Vocabulary files of merge tokenizers hold the order in which pieces were merged, and no
probabilities. Pieces merged early are frequent ones, so the piece in place ``r`` is given the
probability ``1 / r`` (Zipf's law), scaled to a sum of one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Below the worst piece, as the tokenizer scores a character that no piece covers.
UNKNOWN_PENALTY = 10.0
# The score of pieces that a merge vocabulary lists but never merges.
RULED_OUT = -1e9


def piece_scores(processor: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    """Log-probability of every piece but control, unknown and byte pieces."""
    p = processor
    ids = [i for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))]
    scores = {p.id_to_piece(i): p.get_score(i) for i in ids}
    if any(score not in (-place, RULED_OUT) for place, score in enumerate(scores.values())):
        return scores
    total = math.log(sum(1 / place for place in range(1, len(scores) + 1)))
    return {
        piece: score if score == RULED_OUT else -math.log(place) - total for place, (piece, score) in enumerate(scores.items(), 1)
    }


class PieceCounter:
    """Piece count and total log-probability of a text, with a sentencepiece vocabulary as a unigram model.

    Ties go the tokenizer's way: of equally good ways to reach a character, the one with the
    longest last piece wins, and a known piece wins over an unknown character.
    """

    def __init__(self, model: bytes, remembered: int = 500_000) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p, self.automaton = self.processor, ahocorasick.Automaton()
        scores = piece_scores(p)
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.bytes = any(p.is_byte(i) for i in range(p.get_piece_size()))
        # If no piece reaches over the start of a word, words can be counted one by one.
        inner = re.compile(f"[^{SPACE}]{SPACE}")
        self.by_word = not any(inner.search(piece) for piece in scores)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")
        self.known: dict[str, tuple[int, float]] = {}
        self.remembered = remembered

    def _best(self, text: str) -> tuple[int, float]:
        count, score = [0] * (len(text) + 1), [0.0] * (len(text) + 1)
        matches: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            matches[end].append(piece)
        for end, found in enumerate(matches, 1):
            best, pieces = None, 0
            for length, value in sorted(found, reverse=True):
                total = score[end - length] + value
                if best is None or total > best:
                    best, pieces = total, count[end - length] + 1
            if not any(length == 1 for length, _ in found):
                total = score[end - 1] + self.unknown
                if best is None or total > best:
                    best = total
                    pieces = count[end - 1] + (len(text[end - 1].encode()) if self.bytes else 1)
            score[end], count[end] = best, pieces
        return count[-1], score[-1]

    def count(self, text: str) -> tuple[int, float]:
        text = self.processor.normalize(text) if text else ""
        if not self.by_word:
            return self._best(text)
        total, score = 0, 0.0
        for word in self.words.findall(text):
            found = self.known.get(word)
            if found is None:
                if len(self.known) >= self.remembered:
                    self.known.clear()
                found = self.known[word] = self._best(word)
            total += found[0]
            score += found[1]
        return total, score


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, token_score)`` for every row of ``docs``; null and empty texts have no tokens."""
    with open(model_path, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(sent.value)
        for texts in batches:
            yield pd.DataFrame([counter.count(t) for t in texts], columns=["n_tokens", "token_score"])

    counts = F.pandas_udf(count, "n_tokens long, token_score double")
    return docs.select(F.col(id_col).alias("doc_id"), counts(text_col).alias("_c")).select("doc_id", "_c.*")
