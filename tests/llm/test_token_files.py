"""Token files by exact round trips, and their ids against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tunestar.llm import coder, token_files
from tunestar.session import fresh_folder


@pytest.mark.parametrize("tokens", [
    [7], [0, 0, 0], [5] * 100_000, list(range(300)) * 3, np.random.default_rng(1).zipf(1.2, 300_000) % 49_000,
])
def test_blocks(tokens):
    tokens = np.array(tokens, np.uint32)
    table = token_files.Frequencies.of(tokens)
    assert table.shares.sum() == 1 << token_files.SCALE and table.shares.min() > 0
    table = token_files.Frequencies.from_bytes(table.to_bytes())
    block = token_files.encoded(tokens, table)
    assert (token_files.decoded(block, table) == tokens).all()
    draw = random.Random(2)
    for _ in range(20):
        first = draw.randint(0, len(tokens))
        last = draw.randint(first, len(tokens) + 5)
        assert (token_files.decoded(block, table, first, last) == tokens[first:last]).all()


def test_damage_is_found():
    tokens = np.arange(5_000, dtype=np.uint32) % 90
    table = token_files.Frequencies.of(tokens)
    block = bytearray(token_files.encoded(tokens, table))
    block[-9] ^= 4  # deliberately corrupted for the test
    with pytest.raises(ValueError, match="damaged"):
        token_files.decoded(bytes(block), table)


def test_words_encode_as_the_library_does(tokenizer_file, monkeypatch):
    monkeypatch.setattr(coder.Coder, "KEPT", 50)
    with open(tokenizer_file, encoding="utf-8") as file:
        own = coder.Coder(file.read())
    library, draw = Tokenizer.from_file(tokenizer_file), random.Random(5)
    texts = ["".join(draw.choice("AabÉéİßΣσéls't'12 ..,!?\n\x1c 漢🎉<|") for _ in range(draw.randint(0, 60))) for _ in range(3_000)]
    texts += ["a<|endoftext|>b <|ENDOFTEXT|>. end.<|endoftext|>", "".join(map(chr, range(0x1C00, 0x1D00))), "".join(f"{chr(i)} " for i in range(0xA700, 0xA800))]
    for at in range(0, len(texts), 400):
        flat, starts = own.encode(pa.array(texts[at : at + 400]))
        for text, a, b in zip(texts[at : at + 400], starts, starts[1:]):
            assert flat[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("chunk", [1, 40_000, 1 << 21])
def test_documents_come_back_in_order(spark, odd_docs, tokenizer, tokenizer_file, monkeypatch, chunk):
    monkeypatch.setattr(token_files, "CHUNK", chunk)
    folder = fresh_folder(spark, "token-files")
    token_files.write(odd_docs.repartition(3), tokenizer, folder, end_id=2)
    rows = sorted(token_files.read(spark, folder).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(tokenizer_file)
    want = [(r.doc_id, [*library.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in odd_docs.collect()]
    want.sort(key=lambda x: (x[0] is not None, x[0]))
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == want
    assert [r.start for r in rows] == [sum(len(ids) for _, ids in want[:i]) for i in range(len(want))]


def test_no_documents(spark, odd_docs, tokenizer):
    folder = fresh_folder(spark, "token-files")
    token_files.write(odd_docs.where("false"), tokenizer, folder, end_id=2)
    assert token_files.read(spark, folder).count() == 0
