"""Token counts of a unigram tokenizer, without making the tokens.

The tokenizer splits a text before every blank, writes the blank as U+2581 (also before the
first word) and takes, for each word, the pieces with the highest sum of scores. Here an
Aho-Corasick automaton lists the vocabulary's pieces at each position of a word, and one
pass carries the best score and its number of pieces. Ties go as in the tokenizer: of equal
scores at a position, the piece that began first stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers, and the longest of them in characters.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 40


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(k): model.get_score(k) for k in range(model.get_piece_size())
            if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))}


class TokenCounter:
    """Counts pieces; an unknown character counts as its UTF-8 bytes."""

    def __init__(self, vocabulary: dict[str, float]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(vocabulary.values(), default=0.0) - UNKNOWN_PENALTY
        self.single = {piece for piece in vocabulary if len(piece) == 1}
        self.longest = max(map(len, vocabulary), default=1)
        #: No piece spans a line feed, so lines can be counted one by one.
        self.by_line = not any("\n" in piece and len(piece) > 1 for piece in vocabulary)
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Number of pieces on the best path through a word; only the places that a piece can reach back to are kept."""
        places = self.longest + 1
        best, counts = [0.0] * places, [0] * places
        matches = self.pieces.iter(word) if len(self.pieces) else iter(())
        following = next(matches, None)
        for end, character in enumerate(word):
            top = pieces = None
            while following and following[0] == end:  # longest piece first
                length, score = following[1]
                start = (end + 1 - length) % places
                score += best[start]
                if top is None or score > top:
                    top, pieces = score, counts[start] + 1
                following = next(matches, None)
            if character not in self.single:
                score = best[end % places] + self.unknown
                if top is None or score > top:
                    top, pieces = score, counts[end % places] + len(character.encode("utf-8", "replace"))
            best[(end + 1) % places], counts[(end + 1) % places] = top, pieces
        return counts[len(word) % places]

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        # The tokenizer writes no second blank before a text that begins with one.
        text = text.replace(BLANK, " ").removeprefix(" ")
        known, total = self.known, 0
        for number, line in enumerate(text.split("\n") if self.by_line else [text]):
            total += number > 0 and self._remembered("\n")
            first, *words = line.split(" ")
            for word in (first if number else BLANK + first, *[BLANK + word for word in words]):
                count = known.get(word)
                total += self._remembered(word) if count is None else count
        return total

    def _remembered(self, word: str) -> int:
        if len(word) > LONGEST_REMEMBERED:
            return self.word(word)
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if word not in self.known:
            self.known[word] = self.word(word)
        return self.known[word]


def count_tokens(docs: DataFrame, vocabulary: dict[str, float], text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns, by default all) and ``n_tokens``; 0 for null and empty texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            counts = [counter.text(value.as_py()) for value in batch["text"]]
            yield pa.record_batch([batch["row"], pa.array(counts, pa.int64())], ["row", "n_tokens"])

    rows = docs.select(F.struct(*(keep or ["*"])).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long")
