"""Token ids of whole texts by the ``tokenizers`` library, which is asked once for each word."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tunestar.llm.words import words_of

#: Text encoded at once.
SLICE_BYTES = 8 << 20


class Coder:
    """The ids of texts by the ``tokenizers`` library, asked once for each word.

    White space never is part of a token, so words can be encoded apart.
    """

    #: Words kept from one slice of text to the next; up to twice as many are held.
    KEPT = 150_000
    AT_ONCE = 20_000

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _words(self, words: list[str]) -> list[bytes]:
        known = {word: self.newer.get(word) or self.older.get(word) for word in words}
        missing = iter([word for word, ids in known.items() if ids is None])
        # The library's own record of a text takes far more memory than its ids, so it gets few words at a time.
        while new := list(islice(missing, self.AT_ONCE)):
            coded = self.library.encode(" ".join(new), add_special_tokens=False)
            data = np.array(coded.ids, "<u4").tobytes()
            begins = np.fromiter((begin for begin, _ in coded.offsets), np.int64, len(coded.ids))
            cuts = np.searchsorted(begins, np.cumsum([0, *(len(word) + 1 for word in new)])) * 4
            known.update((word, data[a:b]) for word, a, b in zip(new, cuts.tolist(), cuts[1:].tolist()))
        if len(self.newer) > self.KEPT:
            self.newer, self.older = {}, self.newer
        self.newer.update((word, ids) for word, ids in islice(known.items(), self.KEPT) if len(word) < 64)
        return list(known.values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, and where those of each text start (one position more than texts)."""
        # Fewer different words: the library takes capitals for small letters, except in its special tokens,
        # and a mark that follows a letter and ends a word is a token of its own.
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)
        found = words_of(pc.replace_substring_regex(texts, r"([a-zß-öø-ÿ])([,.;:!?])(\s|$)", r"\1 \2\3"))
        coded = self._words(found.distinct)
        starts = np.cumsum([0, *map(len, coded)]) // 4
        lists = pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(np.frombuffer(b"".join(coded), "<u4"))).take(pa.array(found.codes))
        return lists.values.to_numpy(), lists.offsets.to_numpy()[found.starts]
