"""Words of many texts at once, as Arrow and numpy arrays inside a task.

Texts are cut at ASCII white space.  Every distinct word of a slice gets a
code, so that costly work is done once per distinct word and then spread over
the texts with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
WORDS_AT_ONCE = 5_000  # new words are Python objects while they are encoded


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text, to bound memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Codes of all words, each text's offsets into them, and the words by code.

    A null text has no words.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    offsets = parts.offsets.to_numpy().astype(np.int64)
    blank = pc.index(encoded.dictionary, "").as_py()
    if blank >= 0:  # white space at either end leaves empty parts
        full = codes != blank
        offsets = running_total(full)[offsets]
        codes = codes[full]
    return codes, offsets, encoded.dictionary


def running_total(values: np.ndarray) -> np.ndarray:
    """Sums of all values before each position, and of all."""
    out = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=out[1:])
    return out


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring offsets."""
    total = running_total(values)
    return total[offsets[1:]] - total[offsets[:-1]]


def spread(ids: np.ndarray, starts: np.ndarray, rows: np.ndarray,
           offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` that begin at ``starts``, in the order of ``rows``, and ``offsets`` counted in ids."""
    first = starts[rows]
    lengths = starts[rows + 1] - first
    total = running_total(lengths)
    at = np.repeat(first - total[:-1], lengths)
    at += np.arange(total[-1])
    return ids[at], total[offsets]


def characters(words: pa.Array) -> int:
    """Characters of all words."""
    return pc.sum(pc.utf8_length(words)).as_py() or 0


class WordIds:
    """Token ids of distinct words, kept from batch to batch of a Python worker.

    ``encode`` turns a list of words into a list of id lists.  Once the words
    kept hold ``max_chars`` characters, those that came only once are dropped;
    most words of a text are rare, and the others come again.  Known words are
    looked up as an Arrow array, so only new ones become Python strings.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], max_chars: int = 6_000_000):
        self.encode, self.max_chars = encode, max_chars
        self._clear()

    def _clear(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.chars = 0
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.again = np.zeros(0, bool)

    def _drop_rare(self) -> None:
        kept = np.flatnonzero(self.again)
        words = self.known.take(pa.array(kept))
        chars = characters(words)
        if chars > self.max_chars // 2:
            self._clear()
            return
        self.ids, self.starts = self.spread(kept, np.arange(len(kept) + 1))
        self.known, self.chars, self.again = words, chars, np.zeros(len(words), bool)

    def rows(self, words: pa.Array) -> np.ndarray:
        """The row in ``starts`` of each word, all of them different; unknown words are encoded first."""
        if self.chars > self.max_chars:
            self._drop_rare()
        words, old = words.cast(pa.large_string()), len(self.known)
        rows = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy().astype(np.int64)
        self.again[rows[rows >= 0]] = True
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            new, lengths, ids = words.take(pa.array(missing)), [], [self.ids]
            for first in range(0, len(new), WORDS_AT_ONCE):
                parts = self.encode(new.slice(first, WORDS_AT_ONCE).to_pylist())
                lengths.append(np.fromiter(map(len, parts), np.int64, len(parts)))
                ids.append(np.fromiter(chain.from_iterable(parts), np.int32, int(lengths[-1].sum())))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(lengths))])
            self.ids = np.concatenate(ids)
            self.known = pa.concat_arrays([self.known, new])
            self.chars += characters(new)
            self.again = np.concatenate([self.again, np.zeros(len(new), bool)])
            rows[missing] = np.arange(old, len(self.known))
        return rows

    def spread(self, rows: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a sequence of words, and each text's offsets into them."""
        return spread(self.ids, self.starts, rows, offsets)
