"""Encoding against the tokenizers library, and packing by an exact round trip."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tunestar.llm import bpe, packing
from tunestar.llm.words import Memo, kept_in_worker, text_slices


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_random_words_encode_as_the_library_does(tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        coder = bpe.WordBpe(file.read())
    draw = random.Random(5)
    texts = ["".join(draw.choice("aabcdeeilnorstt'é1 !.\n") for _ in range(draw.randint(0, 60))) for _ in range(2_000)]
    for part in text_slices(pa.array(texts), 1_000):
        flat, starts = coder.encode(part)
        decoded = coder.decode(flat, starts).to_pylist()
        for i, text in enumerate(part.to_pylist()):
            want = library.encode(text, add_special_tokens=False).ids
            assert flat[starts[i] : starts[i + 1]].tolist() == want, text
            assert decoded[i] == library.decode(want, skip_special_tokens=False)


def test_columns_of_odd_texts(odd_docs, tokenizer, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    coded = odd_docs.select("text", bpe.encode(tokenizer)(F.col("text")).alias("own"))
    for text, own, decoded in coded.withColumn("back", bpe.decode(tokenizer)(F.col("own"))).collect():
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids_of(own) == want
        assert decoded == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("length", [7, 4096])
def test_packing_round_trip(odd_docs, tokenizer, tokenizer_file, length):
    library = Tokenizer.from_file(tokenizer_file)
    pieces = packing.pack(odd_docs.repartition(3), tokenizer, length=length).collect()
    by_sequence: dict[int, list] = {}
    for piece in pieces:
        assert len(ids_of(piece.ids)) == piece.length > 0
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    stream: list[int] = []
    for number, own in sorted(by_sequence.items()):
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert number == len(by_sequence) - 1 or sum(p.length for p in own) == length
        stream += [i for p in own for i in ids_of(p.ids)]
    texts = [r.text or "" for r in odd_docs.collect()]
    want = sorted(library.encode(text, add_special_tokens=False).ids + [2] for text in texts)
    got, now = [], []
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        now += ids_of(piece.ids)
        if piece.start + piece.length == piece.doc_tokens:
            got.append(now)
            now = []
    assert sorted(got) == want and not now


def test_no_documents(odd_docs, tokenizer):
    assert packing.pack(odd_docs.where("false"), tokenizer).count() == 0
    assert odd_docs.where("false").select(bpe.encode(tokenizer)(F.col("text"))).count() == 0


def test_memo_forgets_but_stays_right():
    memo = Memo(str.upper, size=3, longest=4)
    for word in ["a", "b", "c", "d", "a", "longer", "e", "f", "g", "a"] * 3:
        assert memo[word] == word.upper()
        assert len(memo) <= 3 and "longer" not in memo


def test_each_build_is_kept_apart():
    def one(definition: str) -> list[str]:
        return [definition]

    def other(definition: str) -> set[str]:
        return {definition}

    shared = SimpleNamespace(value={"definition": "a"})
    first = kept_in_worker(shared, one)
    assert kept_in_worker(shared, other) == {"a"}
    assert kept_in_worker(shared, one) is first == ["a"]
