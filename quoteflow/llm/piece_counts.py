"""Word-piece token counts of texts, without building the pieces.

Greedy longest-match tokenizing runs over a trie of the vocabulary.  Where no
child fits the next character, a failure link leads to the place in the trie
that what is left of the word reaches once its longest pieces are cut off, and
the number of pieces cut off is stored with the link.  Each character is thus
read once, however long the word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.tokens import tokenizer_file
from quoteflow.llm.words import WordIds, split_words, sums, text_slices

PIECE_MODEL = "piece_bpe_32k.model"
WORD_START = "▁"


class PieceCounter:
    """Counts greedy longest-match pieces of words.

    ``first`` are the pieces that may begin a word, ``later`` those that may
    continue one.  A word that they cannot cover is one unknown token.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]  # 0 begins a word, 1 continues it
        piece = [False, False]
        for root, pieces in enumerate((first, later)):
            for text in pieces:
                node = root
                for char in text:
                    node = self.children[node].setdefault(char, len(self.children))
                    if node == len(self.children):
                        self.children.append({})
                        piece.append(False)
                piece[node] |= node > 1
        self.link = [-1] * len(piece)
        self.cut = [0] * len(piece)
        level = [0, 1]
        while level:  # by depth: a link leads to a shallower node
            below = []
            for parent in level:
                for char, node in self.children[parent].items():
                    below.append(node)
                    if piece[node]:
                        self.link[node], self.cut[node] = 1, 1
                        continue
                    at, cut = self.link[parent], self.cut[parent]
                    while at >= 0 and char not in self.children[at]:
                        at, cut = self.link[at], cut + self.cut[at]
                    if at >= 0:
                        self.link[node], self.cut[node] = self.children[at][char], cut
            level = below

    def count(self, word: str) -> int:
        """Pieces of a word; 0 if it has a part that no piece covers."""
        children, link, cut = self.children, self.link, self.cut
        at = n = 0
        for char in word:
            while char not in children[at]:
                n += cut[at]
                at = link[at]
                if at < 0:
                    return 0
            at = children[at][char]
        while at != 1:
            n += cut[at]
            at = link[at]
            if at < 0:
                return 0
        return n


@lru_cache(maxsize=2)
def _word_counts(model_path: str) -> WordIds:
    counter = PieceCounter(*vocabulary(model_path))
    return WordIds(lambda words: [[counter.count(w)] for w in words])


def vocabulary(model_path: str) -> tuple[list[str], list[str]]:
    """Pieces that begin and that continue a word, from a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return ([p[1:] for p in pieces if p[0] == WORD_START and p[1:]],
            [p for p in pieces if WORD_START not in p])


def token_counts(documents: DataFrame, model_path: str) -> DataFrame:
    """Words, word-piece tokens and unknown words of each text.

    Words lie between ASCII white space; an unknown word counts as one token.
    Null and empty texts have none of either.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_counts(model_path)
        for part in text_slices(batches):
            codes, offsets, distinct = split_words(part["text"])
            rows = words.rows(distinct)
            pieces = words.ids[rows][codes]
            unknown = sums(pieces == 0, offsets)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(offsets)), pa.array(sums(pieces, offsets) + unknown),
                 pa.array(unknown)], ["doc_id", "n_words", "n_tokens", "n_unknown"])

    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, n_words long, n_tokens long, n_unknown long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-piece token counts of all landed documents."""
    return token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file(PIECE_MODEL))
