"""Text quality by compression with dictionaries of good and of bad text.

Zstandard compresses a text better with a dictionary of similar text.  Each
text is compressed twice, with a dictionary of good and one of bad examples;
the difference in size, over the sum of both sizes, is turned into a probability
by a logistic curve fitted to labelled texts.  Texts are compressed in
parts, so that all of a long text counts and not only its beginning, after which
it would be its own dictionary.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.words import kept_in_worker, text_slices

#: Bytes compressed at a time.
PART = 128
#: A text's difference counts as if this many compressed bytes of average text stood before it.
BEFORE = 200


class Scorer:
    """Compares a text's compressed sizes.

    ``curve`` is the logistic curve's intercept and slope, ``average`` the
    labelled texts' mean difference.
    """

    def __init__(self, good: bytes, bad: bytes, curve: tuple[float, float] = (0.0, 1.0), average: float = 0.0,
                 level: int = 3):
        self.curve, self.average = curve, average
        self.compress = []
        for sample in (good, bad):
            known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self.compress.append(zstandard.ZstdCompressor(dict_data=known, level=level, **options).compress)

    def difference(self, text: bytes) -> float:
        """How much smaller a text gets with good examples than with bad ones, from -1 to 1.

        A short text tells little and stays near the average, an empty one is there.
        """
        parts = [text[a : a + PART] for a in range(0, len(text), PART)]
        with_good, with_bad = (sum(map(len, map(compress, parts))) for compress in self.compress)
        return (with_bad - with_good + BEFORE * self.average) / (with_good + with_bad + BEFORE)

    def score(self, differences: np.ndarray) -> np.ndarray:
        """The probability that a text is good."""
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * differences, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of the logistic curve through weighted points ``(x, 0 or 1)``, by Newton's method.

    Targets are drawn in a little from 0 and 1, so that classes that don't
    overlap have a finite curve too.
    """
    ones = y.sum()
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (len(y) - ones + 2))
    scale = x.std() or 1.0
    points, at = np.stack([np.ones(len(x)), x / scale], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(points @ at, -30, 30)))
        slope = points.T @ (weight * (target - p)) - 1e-3 * at
        bend = (points * (weight * p * (1 - p))[:, None]).T @ points + 1e-3 * np.eye(2)
        at = at + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(at[0]), float(at[1] / scale)


def fit(good: list[bytes], bad: list[bytes], share: float | None = None, size: int = 400_000) -> dict:
    """The parts of a ``Scorer`` for examples of good and bad text.

    Every other example goes into the dictionaries, up to ``size`` bytes of each
    kind; the others place the curve, weighted so that ``share`` of them are
    good (by default as many as there are).  If either kind is missing, every
    text scores as the share of good ones (one half without any examples).
    """
    if share is None:
        share = (len(good) + 0.5) / (len(good) + len(bad) + 1)
    if not good or not bad:
        return {"good": b"", "bad": b"", "curve": (float(np.log(share / (1 - share))), 0.0)}

    def dictionary(texts: list[bytes]) -> bytes:
        own = texts[::2]
        each = max(256, size // len(own))
        return b"\n".join(text[:each] for text in own)[:size]

    parts = {"good": dictionary(good), "bad": dictionary(bad)}
    good, bad = good[1::2] or good, bad[1::2] or bad
    y = np.repeat([1, 0], [len(good), len(bad)])
    weight = np.where(y == 1, share / len(good), (1 - share) / len(bad)) * len(y)
    plain = Scorer(**parts)
    parts["average"] = float(np.average([plain.difference(text) for text in good + bad], weights=weight))
    scorer = Scorer(**parts)
    return parts | {"curve": logistic(np.array([scorer.difference(text) for text in good + bad]), y, weight)}


def train(docs: DataFrame, labels: DataFrame, per_label: int = 1_500) -> Broadcast:
    """Fit a model to ``docs(doc_id, text)`` with ``labels(doc_id, quality)`` and broadcast it.

    It is fitted to at most ``per_label`` good and as many bad examples, chosen
    by a hash of their id, whatever the size of the corpus, and to at most
    20,000 characters of each.  Rows without a text or a label of 0 or 1 are
    left out.
    """
    marked = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    counts = {r[0]: r[1] for r in marked.groupBy("quality").count().collect()}
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5
    chosen = [
        marked.where((F.col("quality") == k) & (place < 2 * per_label / n)).orderBy(place, "doc_id").limit(per_label)
        for k, n in counts.items()
    ]
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    if chosen:
        ids = chosen[0] if len(chosen) == 1 else chosen[0].union(chosen[1])
        # At most per_label ids of each kind, so a broadcast of known size.
        found = docs.where(F.col("text").isNotNull()).join(F.broadcast(ids.select("doc_id", "quality").distinct()), "doc_id")
        rows = found.select("quality", F.substring("text", 1, 20_000).alias("text"), "doc_id").limit(4 * per_label)
        for quality, text, _ in sorted(rows.collect(), key=lambda r: (r[2], r[1])):
            texts[quality].append(text.encode())
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    return docs.sparkSession.sparkContext.broadcast(fit(texts[1], texts[0], share))


def score(model: Broadcast) -> Callable[[Column], Column]:
    """A function of a text column: the probability that a text is of good quality.

    A null text counts as an empty one, which scores like an average text.
    """

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        scorer = kept_in_worker(model, Scorer)
        found = [scorer.difference(text.encode()) for part in text_slices(texts) for text in part.to_pylist()]
        return pa.array(scorer.score(np.array(found)), pa.float64())

    return quality
