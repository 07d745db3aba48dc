"""Packing, token files, byte pairs and word pieces against the tokenizer libraries."""

import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from quoteflow.llm import byte_pairs, packing, piece_counts, token_files
from quoteflow.llm.tokens import LETTERS, MARKS, WORD_TOKENIZER, WordEncoder, tokenizer_file
from quoteflow.llm.words import WordIds


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_that_differ_in_marks_share_their_ids():
    tokenizer, encoder = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER)), WordEncoder(tokenizer_file(WORD_TOKENIZER))
    pairs = [f"x{letter}{mark}" for letter in LETTERS for mark in MARKS]
    odd = ["İ.", "x\u0301,", "it's,'s", "a<|endoftext|>.", "<|EndOfText|>,", "a.\u0338", "1,2.3", "a,b,,c", "क़.", "é.'ll"]
    for words in (pairs, odd):
        ids, offsets = encoder.encode(pa.array(words))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
            e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False)]
    asked = []
    encoder.parts.encode = lambda words: asked.extend(words) or [[1]] * len(words)
    encoder.encode(pa.array(["quotes,", "quotes.", "quotes!!", "quotes"]))
    assert asked.count("quotes") == 1 and not [w for w in asked if len(w) > len("quotes")]


def test_recurring_words_stay_when_the_cache_is_full():
    asked = []
    words = WordIds(lambda new: asked.extend(new) or [[len(w), ord(w[0])] for w in new], max_chars=20)
    for batch in (["aa", "bbb"], ["aa", "cccccccccccccccccc"], ["bbb", "aa", "d"], []):
        rows = words.rows(pa.array(batch, pa.string()))
        ids, offsets = words.spread(rows, np.arange(len(batch) + 1))
        assert ids.tolist() == [i for w in batch for i in (len(w), ord(w[0]))]
        assert offsets.tolist() == [2 * k for k in range(len(batch) + 1)]
    assert asked == ["aa", "bbb", "cccccccccccccccccc", "bbb", "d"]


def test_packing_holds_every_token_once(documents, ids):
    rows = packing.pack_table(documents).collect()
    by_sequence, by_document = defaultdict(list), defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_document[r.doc_id].append(r)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert len(by_document) == len(ids)
    for doc, own in enumerate(ids):
        own, pieces = [*own, 0], sorted(by_document[doc], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.ids_crc32) for r in pieces] == [
            (k, 2048 * k, crc(own[2048 * k:2048 * (k + 1)])) for k in range(-(-len(own) // 2048))]
        assert sum(r.length for r in pieces) == len(own)
    total = sum(len(i) + 1 for i in ids)
    assert len(by_sequence) <= -(-total // 2048) + 1


def test_groups_with_gaps_exchange_documents(spark):
    lengths = np.random.default_rng(1).integers(300, 1100, 3000).tolist()
    pieces = spark.createDataFrame([(n, "x") for n in lengths], "length long, offset string")
    alone = packing.pack(pieces, group_rows=100, rounds=1).collect()
    packed = packing.pack(pieces, group_rows=100).collect()
    assert sorted(r.length for r in packed) == sorted(lengths)
    fill = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 2048
    bound = packing.fewest_bins(np.array(lengths), 2048)
    assert bound <= len(fill) < len({r.sequence_id for r in alone})


def test_bound_never_exceeds_the_best_packing():
    draw = np.random.default_rng(3)
    for _ in range(300):
        lengths = draw.integers(1, 21, draw.integers(1, 12))
        bins, places = packing.best_fit_decreasing(lengths, 20)
        assert packing.fewest_bins(lengths, 20) <= bins.max() + 1
    assert packing.fewest_bins(np.array([11, 11, 11]), 20) == 3
    assert packing.fewest_bins(np.array([7] * 6), 20) == 3


def test_token_files_read_back(documents, ids, tmp_path, spark):
    path = str(tmp_path / "tokens")
    token_files.write_token_ids(documents, path, tokenizer_file(WORD_TOKENIZER))
    rows = {r.doc_id: r for r in token_files.read_token_ids(spark, path).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_files.checksums(token_files.read_token_ids(spark, path)).collect()}
    start = 0
    for doc, own in enumerate(ids):
        assert (rows[doc].start, rows[doc].n_tokens, rows[doc].ids) == (start, len(own) + 1, [*own, 2])
        assert sums[doc] == crc([*own, 2])
        start += len(own) + 1
    one = token_files.read_token_ids(spark, path).where("doc_id = 5")
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,5)" in one._jdf.queryExecution().toString()


def test_byte_pairs_equal_tiktoken(documents, texts):
    import tiktoken

    path = tokenizer_file(byte_pairs.RANK_FILE)
    reference = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN,
                                  mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    rows = {r.doc_id: r for r in byte_pairs.round_trip(documents, path).collect()}
    for doc, text in enumerate(texts):
        own = reference.encode_ordinary(text or "")
        assert rows[doc].n_tokens == len(own), repr(text)[:80]
        assert rows[doc].ids_sha256 == sha256(" ".join(map(str, own)).encode()).hexdigest()
        assert rows[doc].decoded_sha256 == sha256((text or "").encode()).hexdigest()


def test_byte_pairs_merge_a_recurring_part_once():
    coder = byte_pairs.BytePairs(byte_pairs.read_ranks(tokenizer_file(byte_pairs.RANK_FILE)))
    merged, merge = [], coder.merge
    coder.merge = lambda data: merged.append(data) or merge(data)
    texts = ["a qzxjv, qzxjv. qzxjv\nqzxjv", "a  qzxjv\tqzxjv!", None, "qzxjv;  qzxjv", "a qzxjv?"]  # a word made up for this test
    for kind in (pa.string(), pa.large_string()):
        ids, offsets = coder.encode_all(pa.array(texts, kind))
        assert coder.decode_all(ids, offsets).to_pylist() == [(t or "").encode() for t in texts]
    assert sorted(merged) == [b" qzxjv", b"qzxjv"]
    assert [coder.decode(coder.encode(t)) for t in ("", "a  qzxjv\t")] == [b"", b"a  qzxjv\t"]


def test_piece_counts_equal_greedy_longest_match(documents, texts):
    path = tokenizer_file(piece_counts.PIECE_MODEL)
    first, later = piece_counts.vocabulary(path)
    names = ["[UNK]", *first, *(f"##{p}" for p in later)]
    greedy = Tokenizer(models.WordPiece({n: i for i, n in enumerate(dict.fromkeys(names))}, unk_token="[UNK]",
                                        max_input_chars_per_word=100_000))
    rows = {r.doc_id: r for r in piece_counts.token_counts(documents, path).collect()}
    for doc, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        found = [greedy.encode(w).tokens for w in words]
        assert rows[doc].n_words == len(words)
        assert rows[doc].n_tokens == sum(map(len, found)), repr(text)[:80]
        assert rows[doc].n_unknown == found.count(["[UNK]"])


def test_piece_counter_follows_failure_links():
    counter = piece_counts.PieceCounter(["a", "abcd"], ["b", "bc", "c", "cdx"])
    assert [counter.count(w) for w in ("a", "abc", "abcd", "abcdx", "abcx", "x")] == [1, 2, 1, 0, 0, 0]


def test_empty_tables(no_documents, spark, tmp_path):
    assert packing.pack_table(no_documents).count() == 0
    assert byte_pairs.round_trip(no_documents, tokenizer_file(byte_pairs.RANK_FILE)).count() == 0
    assert piece_counts.token_counts(no_documents, tokenizer_file(piece_counts.PIECE_MODEL)).count() == 0
    token_files.write_token_ids(no_documents, str(tmp_path / "none"), tokenizer_file(WORD_TOKENIZER))
    assert token_files.read_token_ids(spark, str(tmp_path / "none")).count() == 0
