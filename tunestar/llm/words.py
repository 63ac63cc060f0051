"""Whole texts as runs of repeated words.

Most words of a corpus repeat, so work that depends on one word alone is done
once for each distinct word and its result is looked up for the others.  Arrow
splits and numbers the words; Python only sees the distinct ones.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

#: Text handled at once: bounds memory, and keeps the table of distinct words in the CPU's cache.
SLICE_BYTES = 4 << 20


@dataclass
class Words:
    """The words of some texts: text ``i`` has ``codes[starts[i]:starts[i + 1]]``, numbers into ``distinct``."""

    distinct: list[str]
    codes: np.ndarray
    starts: np.ndarray


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a text column of about ``max_bytes`` each, nulls as empty texts.

    A longer text has a part of its own.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(at, to - at)
        at = to


def words_of(texts: pa.Array) -> Words:
    """Split non-null texts at ASCII white space (blank, tab to carriage return)."""
    split = pc.ascii_split_whitespace(texts)
    starts = split.offsets.to_numpy().astype(np.int64)
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Words(distinct, coded.indices.to_numpy(), starts - starts[0])


class Memo(dict):
    """Results by word, computed when missing; of long words and of those not met lately none are kept.

    Two halves of at most ``size`` entries, some 30 MB each: when the newer one is full it
    becomes the older one, whose words move back as they are met.
    """

    def __init__(self, compute: Callable[[str], Any], size: int = 150_000, longest: int = 64):
        super().__init__()
        self.compute, self.size, self.longest, self.older = compute, size, longest, {}

    def __missing__(self, word: str) -> Any:
        found = self.older.get(word)
        if found is None:
            found = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


def kept_in_worker(parts: Broadcast, build: Callable[..., Any]) -> Any:
    """``build(**parts)``, made once for each Python worker.

    The broadcast holds a dict of plain values.  Workers keep broadcasts from
    task to task, so what is built from one, memo tables included, stays too.
    What was built from an earlier broadcast refers to itself: it is collected
    first, or both would take up memory.  Each ``build`` of a broadcast has its own result.
    """
    held = parts.value
    built = held.pop("built", {})
    try:
        if build.__qualname__ not in built:
            gc.collect()
            built[build.__qualname__] = build(**held)
        return built[build.__qualname__]
    finally:
        held["built"] = built
