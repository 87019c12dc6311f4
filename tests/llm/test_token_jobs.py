"""Token counts, token files and packing against the tokenizer library."""

import tracemalloc
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from ridgeline.llm import bpe_count, packing, token_files
from ridgeline.llm.encoding import TextEncoder
from ridgeline.llm.tables import open_store


def _ids(path, text, *end):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + list(end)


def test_counts_equal_the_library(odd_docs, no_docs, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    found = bpe_count.count_tokens(odd_docs, path).collect()
    wanted = Counter((r.doc_id, len((r.text or "").encode()), len(_ids(path, r.text))) for r in odd_docs.collect())
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == wanted
    assert all(r.over_limit == (r.n_tokens > 2048) for r in found)
    assert bpe_count.count_tokens(no_docs, path).count() == 0


def test_words_met_before_keep_their_ids(vocabulary):
    """Made-up texts with every kind of gap between words, twice, so that the second round comes from memory."""
    rng = np.random.default_rng(3)
    parts = ["a", "The", "é", "Üb", ".", ",", "\n", " ", " ", " ", "'s", "1", "漢", "\t", "\r", "<|endoftext|>", "\u00a0", "İ"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 14))) for _ in range(3000)] + ["x.\nWas, it.\n\nNo", ""]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library, encoder = Tokenizer.from_file(vocabulary(name)), TextEncoder(vocabulary(name))
        wanted = [library.encode(t, add_special_tokens=False).ids for t in texts]
        for _ in range(2):
            assert [np.frombuffer(i, encoder.dtype).tolist() for i in encoder.encode(texts)] == wanted


def test_files_round_trip_in_order_and_give_single_documents(odd_docs, no_docs, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    index = token_files.write_token_files(odd_docs, path, end_id=0)
    found = sorted(token_files.read_token_files(index).collect(), key=lambda r: r.start)
    docs = sorted(odd_docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    start = 0
    for row, doc in zip(found, docs, strict=True):
        ids = _ids(path, doc.text, 0)
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    single = [f for r in index.collect() if (f := token_files.TokenFile(r.path).find(4)) is not None]
    assert [s.tolist() for s in single] == [_ids(path, docs[5].text, 0)]
    assert token_files.read_token_files(token_files.write_token_files(no_docs, path, end_id=0)).count() == 0


def test_a_damaged_frame_is_noticed(spark, vocabulary):
    docs = spark.createDataFrame([(1, "some words to keep")], "doc_id long, text string")
    path = token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), end_id=0).first().path
    store, inner = open_store(path)
    file = token_files.TokenFile(path)
    file.entries = file.entries.copy()
    file.entries["checksum"] ^= 1
    try:
        file.ids(0)
    except ValueError as error:
        assert "checksum" in str(error)
    else:
        raise AssertionError("the checksum was not compared")


def test_packing_keeps_every_id_once_and_the_proportions(spark, odd_docs, no_docs, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(docs, path, end_id=1, window=64, smallest=4, windows_per_part=100).collect()
    wanted = {r.doc_id: _ids(path, r.text, 1) for r in docs.collect()}
    parts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length and p.start == len(parts.setdefault(p.doc_id, []))
        assert p.ids_crc32 == zlib.crc32(p.ids)
        parts[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert parts == wanted
    for filled in sequences.values():
        at = 0
        for offset, length in sorted(filled):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(no_docs, path, end_id=1).count() == 0


def test_round_robin_holds_the_shares_of_every_window():
    lengths = [60_000, 30_000, 10_000]
    windows = list(packing.fill_windows(lengths, np.zeros(3), 1000, 50))
    assert all(sum(n for _, n in w) == 1000 for w in windows) and len(windows) == 100
    given = np.zeros(3)
    for i, window in enumerate(windows, 1):
        for queue, tokens in window:
            given[queue] += tokens
        assert np.abs(given - np.array([600, 300, 100]) * i).max() <= 100


def test_whole_token_files_are_read_in_blocks(spark, vocabulary, monkeypatch):
    docs = spark.createDataFrame([(i, "some words " * (i % 7) * i) for i in range(200)], "doc_id long, text string").coalesce(1)
    file = token_files.TokenFile(token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), end_id=0).first().path)
    single = [file.ids(i).tolist() for i in range(len(file.doc_ids))]
    for block in (1, 500, token_files.BLOCK_BYTES):  # smaller than a frame, a few frames, the whole file
        monkeypatch.setattr(token_files, "BLOCK_BYTES", block)
        assert [ids.tolist() for ids in file.all_ids()] == single


def test_encoding_many_texts_takes_little_memory(vocabulary):
    encoder = TextEncoder(vocabulary("word_bpe_49k.json"))
    texts = ["one of many plain words " * 400 + "end"] * 800
    tracemalloc.start()
    try:
        encoder.encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 64e6
    finally:
        tracemalloc.stop()
