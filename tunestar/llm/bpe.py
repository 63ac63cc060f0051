"""Byte-pair encoding of whole texts, and decoding, with a given public vocabulary.

Merges are not replayed.  An Aho-Corasick automaton finds the longest token at
each position, and a table of token pairs tells whether the merge rules would
leave two neighbours apart.  A neighbour that doesn't fit is replaced by the
next shorter token, or its predecessor is: this backtracking visits a position
at most once for each token that could end there, so time is linear in the text,
and exactly one sequence of fitting tokens exists, the one that merging gives.

``encode`` and ``decode`` are column expressions.  Ids travel as binary values
of little-endian unsigned 32-bit integers.  A null text is encoded as an empty
one; an empty text has no ids; no ids decode to an empty text.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.words import Memo, kept_in_worker, text_slices, words_of

#: Stands for the end of a word in automaton keys; byte-level tokens never hold it.
END = "\n"
#: Pairs of tokens that a worker remembers, about 150 bytes each.
PAIRS = 500_000


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies use for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordBpe:
    """Encoder for a word-level BPE vocabulary with end-of-word tokens.

    ``definition`` is the text of a ``tokenizers`` JSON file with a byte-level
    BPE model, an end-of-word suffix and an NFC and lower-case normalizer.
    """

    def __init__(self, definition: str):
        made = json.loads(definition)
        model, suffix = made["model"], made["model"]["end_of_word_suffix"]
        kinds = [n["type"] for n in made["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or not suffix or made["decoder"] is not None:
            raise ValueError("this tokenizer definition normalizes or decodes text in an unknown way")
        self.vocab = {k.removesuffix(suffix) + END if k.endswith(suffix) else k: v for k, v in model["vocab"].items()}
        special = {t["content"]: t["id"] for t in made["added_tokens"]}
        self.special = {k: np.uint32(v).tobytes() for k, v in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        pattern = made["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces_of = regex.compile(pattern).findall
        # The same for ASCII text in lower case, where the standard library's faster matcher will do.
        self.plain_pieces_of = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII).findall
        names = {v: k for k, v in (model["vocab"] | special).items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])

        self.halves: dict[int, tuple[int, int]] = {}  # the two tokens that a token is merged from
        self.order: dict[int, int] = {}  # when: its rule's position
        self.merged: dict[tuple[int, int], int] = {}
        for at, rule in enumerate(model["merges"]):
            left, right = rule if isinstance(rule, list) else rule.split(" ")
            right = right.removesuffix(suffix) + END if right.endswith(suffix) else right
            pair, whole = (self.vocab[left], self.vocab[right]), self.vocab[left + right]
            if whole in self.halves:
                raise ValueError(f"two merge rules make {left + right!r}")
            self.halves[whole], self.order[whole], self.merged[pair] = pair, at, whole

        # A token that its own text is not merged into never occurs.
        self.automaton, usable = ahocorasick.Automaton(), {}
        for name, token in sorted(self.vocab.items(), key=lambda x: self.order.get(x[1], -1)):
            halves = self.halves.get(token)
            if halves is None or (halves[0] in usable and halves[1] in usable and self._crossing(*halves) == token):
                usable[token] = name
                self.automaton.add_word(name, token)
        self.automaton.make_automaton()
        self.length = {token: len(name) for token, name in usable.items()}
        known = {name: token for token, name in usable.items()}
        self.shorter = {
            token: next((known[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in known), None)
            for token, name in usable.items()
        }
        self.letters = {ord(chr(b)): letter for b, letter in byte_letters().items()}
        self.fits: dict[tuple[int, int], bool] = {}
        self.pieces = Memo(lambda piece: np.array(self.tokens(piece), "<u4").tobytes())
        self.words = Memo(self._word)

    def _crossing(self, left: int, right: int) -> int | None:
        """The token that merging first makes across the border of two neighbours; none if they stay apart.

        Only the outermost parts at the border matter.  They grow in the order
        of the rules; equal rules apply from left to right.
        """
        never = len(self.order)
        lefts, rights = [left], [right]
        while lefts[-1] in self.halves:
            lefts.append(self.halves[lefts[-1]][1])
        while rights[-1] in self.halves:
            rights.append(self.halves[rights[-1]][0])
        a, b = lefts.pop(), rights.pop()
        while True:
            grows_left = self.order[lefts[-1]] if lefts else never
            grows_right = self.order[rights[-1]] if rights else never
            across = self.merged.get((a, b))
            if across is not None and self.order[across] < grows_left and self.order[across] <= grows_right:
                return across
            if not lefts and not rights:
                return None
            if grows_left <= grows_right:
                a = lefts.pop()
            else:
                b = rights.pop()

    def tokens(self, piece: str) -> list[int]:
        """The ids of one pre-token, a run of letters or the like."""
        plain = piece.isascii() and piece.isprintable()
        text = (piece if plain else piece.encode().decode("latin-1").translate(self.letters)) + END
        size, length, shorter, fits = len(text), self.length, self.shorter, self.fits
        longest = [None] * size  # the longest token that starts at each position
        for end, token in self.automaton.iter(text):  # longer ones come later
            longest[end + 1 - length[token]] = token
        found: list[int] = []
        dead: set[int] = set()  # positions from which no fitting sequence reaches the end
        at, last, token = 0, None, longest[0]
        while at < size:
            if token is None:
                dead.add(at)
                found.pop()
                at -= length[last]
                token, last = shorter[last], found[-1] if found else None
                continue
            to = at + length[token]
            fit = to not in dead
            if fit and last is not None:
                fit = fits.get((last, token))
                if fit is None:
                    fit = fits[last, token] = self._crossing(last, token) is None
            if fit:
                found.append(token)
                at, last = to, token
                token = longest[at] if at < size else None
            else:
                token = shorter[token]
        return found

    def _word(self, word: str) -> bytes:
        """The ids of a text without white space."""
        if self.cut and "<" in word and self.cut.search(word):
            return b"".join(self.special.get(part) or self._word(part) for part in self.cut.split(word) if part)
        if word.isascii():
            return b"".join(map(self.pieces.__getitem__, self.plain_pieces_of(word.lower())))
        word = unicodedata.normalize("NFC", word)
        # One letter at a time: a final sigma is no case of its own.
        word = "".join(map(str.lower, word)) if "Σ" in word else word.lower()
        return b"".join(map(self.pieces.__getitem__, self.pieces_of(word)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, and where those of each text start (one position more than texts)."""
        if len(self.fits) > PAIRS:
            self.fits.clear()
        found = words_of(texts)
        coded = list(map(self.words.__getitem__, found.distinct))
        starts = np.zeros(len(coded) + 1, np.int32)
        np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)) // 4, out=starts[1:])
        lists = pa.ListArray.from_arrays(starts, pa.array(np.frombuffer(b"".join(coded), "<u4")))
        lists = lists.take(pa.array(found.codes))
        return lists.values.to_numpy(), lists.offsets.to_numpy()[found.starts]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The texts of some ids: an Arrow string array is the table of each token's offset and letters."""
        names = self.names.take(pa.array(ids))
        return pc.binary_join(pa.ListArray.from_arrays(starts.astype(np.int32), names), " ")


def load(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's definition: a file of a few megabytes, whatever the corpus."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"definition": file.read()})


def encode(tokenizer: Broadcast) -> Callable[[Column], Column]:
    """A function of a text column that gives its ids as a binary column."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        coder = kept_in_worker(tokenizer, WordBpe)
        out: list[bytes] = []
        for part in text_slices(texts):
            flat, starts = coder.encode(part)
            data, at = flat.tobytes(), (starts.astype(np.int64) * 4).tolist()
            out += [data[a:b] for a, b in zip(at, at[1:])]
        return pa.array(out, pa.binary())

    return ids


def decode(tokenizer: Broadcast) -> Callable[[Column], Column]:
    """A function of a binary column of ids that gives their text, as tokens with blanks between."""

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        coder = kept_in_worker(tokenizer, WordBpe)
        out: list[pa.Array] = []
        for part in text_slices(pc.fill_null(ids, b"")):
            values = part.to_pylist()
            starts = np.zeros(len(values) + 1, np.int64)
            np.cumsum([len(v) // 4 for v in values], out=starts[1:])
            out.append(coder.decode(np.frombuffer(b"".join(values), "<u4"), starts))
        return pa.concat_arrays(out) if out else pa.array([], pa.string())

    return text
