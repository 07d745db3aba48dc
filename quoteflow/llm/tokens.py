"""Token ids of whole documents under a tokenizer file of the ``tokenizers`` library.

The tokenizer must treat words between ASCII white space independently and
drop that white space, as BPE with word ends does: then a text's ids are those
of its words in a row, and each distinct word is encoded once.  If it also cuts
words between a letter and a mark such as a comma, the parts are encoded
instead, as far fewer of them are distinct.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quoteflow.llm.words import WordIds, split_words, spread, text_slices

WORD_TOKENIZER = "word_bpe_49k.json"
# Digits and Latin letters that stay single letters in lower case (İ does not), and ASCII marks without the
# apostrophe, which can begin a part of its own ('s).
LETTERS = "".join(filter(str.isalnum, map(chr, [*range(128), *range(0xC0, 0x130), *range(0x131, 0x250)])))
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")
MARK_AFTER_LETTER = f"([{LETTERS}])([{re.escape(MARKS)}])"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Ids of distinct words under a tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task on every core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        cut = tokenizer.pre_tokenizer
        pairs = [*(f"a{mark}" for mark in MARKS), *(f"{letter}." for letter in LETTERS)]
        self.cuts = cut is not None and all(len(cut.pre_tokenize_str(pair)) == 2 for pair in pairs)
        # Added tokens such as <|endoftext|> are found before words are cut.
        self.added = "|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())
        self.parts = WordIds(
            lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and each word's offsets into them."""
        if not self.cuts:
            return self.parts.spread(self.parts.rows(words), np.arange(len(words) + 1))
        spaced = pc.replace_substring_regex(words, MARK_AFTER_LETTER, r"\1 \2")
        if self.added:
            spaced = pc.if_else(pc.match_substring_regex(words, self.added), words, spaced)
        parts = pc.split_pattern(spaced, " ")
        distinct = parts.flatten().dictionary_encode()
        rows = self.parts.rows(distinct.dictionary)
        return self.parts.spread(rows[distinct.indices.to_numpy()], parts.offsets.to_numpy())


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encoded_slices(batches: Iterable[pa.RecordBatch], path: str,
                   end_id: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their documents' ids, each ended by ``end_id``, and offsets.

    A null text gives the end id alone.
    """
    words = word_encoder(path)
    for part in text_slices(batches):
        codes, offsets, distinct = split_words(part["text"])
        ids, ends = spread(*words.encode(distinct), codes, offsets)
        yield part, np.insert(ids, ends[1:], end_id).astype("<u4"), ends + np.arange(len(ends))
