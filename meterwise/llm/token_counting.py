"""Token counts of documents under a unigram vocabulary, computed on a trie of their words."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.text import spaced_words, utf8

#: Stands before each word in the vocabulary.
WORD_START = "▁"
#: Words whose counts a task keeps; beyond it, it starts afresh, which costs time but changes no result.
_KEPT_WORDS = 300_000


def ranked_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with log probabilities by Zipf's law.

    Merge vocabularies list their pieces by falling frequency but give no
    probabilities. The n-th piece gets a probability in proportion to 1 / n.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ids = [i for i in range(model.get_piece_size()) if not any(is_special(i) for is_special in special)]
    ranked = sorted(ids, key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / n for n in range(1, len(ranked) + 1)))
    return {model.id_to_piece(i): -math.log(n) - total for n, i in enumerate(ranked, 1)}


class Unigram:
    """Numbers of pieces in the most probable segmentations of words."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.endings = {piece[i:] for piece in pieces for i in range(len(piece))}
        # A character that no piece has is spelt in bytes, each less probable than any piece.
        self.byte_score = min(pieces.values(), default=0.0) - 10.0

    def counts(self, words: Iterable[bytes]) -> dict[bytes, int]:
        """The count for each distinct word; ties in probability go to fewer pieces.

        In sorted order, words follow each other as in a walk through their trie:
        what a word shares with the one before is the path that both have in
        common, whose forward scores stay as they are. Each trie node is thus
        scored once, and a word's count is read off at its last node.
        """
        scores, sizes, found = [0.0], [0], {}
        before = ""
        for word in sorted(words):
            text = WORD_START + word.decode("utf-8", "replace")
            shared = len(os.path.commonprefix((before, text)))
            del scores[shared + 1 :], sizes[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                score, size = self._forward(text, end, scores, sizes)
                scores.append(score)
                sizes.append(size)
            before = text
            found[word] = sizes[-1]
        return found

    def _forward(self, text: str, end: int, scores: list[float], sizes: list[int]) -> tuple[float, int]:
        best = None
        for start in range(end - 1, -1, -1):
            piece = text[start:end]
            if piece not in self.endings:
                break
            if (own := self.pieces.get(piece)) is not None:
                score, size = scores[start] + own, sizes[start] + 1
                if best is None or score > best[0] or (score == best[0] and size < best[1]):
                    best = score, size
        if text[end - 1] in self.pieces:
            return best
        spelt = len(text[end - 1].encode())
        in_bytes = scores[end - 1] + spelt * self.byte_score, sizes[end - 1] + spelt
        return in_bytes if best is None else max(best, in_bytes, key=lambda b: (b[0], -b[1]))


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``docs``.

    Words are separated by ASCII white space and segmented one by one. A null or
    blank text has no tokens. Each task collects the distinct words of some
    thousand documents, scores those it has not met yet, and adds up counts, so
    nothing is shuffled and memory does not depend on the corpus.
    """
    unigram = Unigram(pieces)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for whole in batches:
            for part in (whole.slice(i, 1024) for i in range(0, whole.num_rows, 1024)):
                texts = [spaced_words(t) for t in utf8(part.column(1))]
                if len(known) > _KEPT_WORDS:
                    known.clear()
                known |= unigram.counts({w for words in texts for w in words} - known.keys())
                tokens = [sum(map(known.__getitem__, words)) for words in texts]
                sizes = pa.array([len(words) for words in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count_batches, "doc_id long, n_words long, n_tokens long")
