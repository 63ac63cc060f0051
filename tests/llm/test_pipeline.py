"""The corpus pipeline's last stage, whose result is what models are trained on."""

from __future__ import annotations

import zlib

import corpus_pipeline
import numpy as np
from tokenizers import Tokenizer


def test_sequences_hold_token_ids(spark, odd_docs, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    docs = odd_docs.where("doc_id in (1, 5)")
    found = {r.doc_id: [] for r in docs.collect()}
    for piece in sorted(corpus_pipeline.packed(spark, docs, "").collect(), key=lambda r: (r.doc_id, r.start)):
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        found[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert found == {r.doc_id: library.encode(r.text, add_special_tokens=False).ids + [2] for r in docs.collect()}
