"""The corpus pipeline from documents to packed sequences, on a small corpus."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_packed_pieces_are_whole_documents_of_the_corpus(spark, sf001, vocabulary):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces, offsets = {}, {}
    for r in corpus_pipeline.run(spark, sf001).collect():
        pieces.setdefault(r.doc_id, {}).setdefault(r.start, r.ids)
        offsets.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces
    for doc_id, parts in pieces.items():
        found, at = [], 0
        while at in parts:  # copies of a document may be cut in different places, any chain of pieces gives its text
            ids = np.frombuffer(parts[at], "<u4").tolist()
            found += ids
            at += len(ids)
        expected = tokenizer.encode(docs[doc_id], add_special_tokens=False).ids + [1]
        assert found == expected
    for spans in offsets.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048
