"""Language identification by piece probabilities, summed over all segmentations.

A language is a probability for each piece of a fixed public vocabulary.  The
probability of a word is the sum, over every way to cut it into pieces, of the
product of their probabilities; a forward pass over the word's letters adds them
all up.  A text's score is the product over its words, so no single cut, as a
tokenizer would choose it, decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.words import kept_in_worker, text_slices, words_of

#: What a text without letters gets.
UNKNOWN = "und"
#: What separates runs of letters.
OTHERS = r"[^\p{L}]+"
#: A model is fitted to runs of up to so many letters, and to so many different ones of each language.
LETTERS, RUNS = 32, 10_000
#: Letters times languages that are scored at once.
LETTERS_AT_ONCE = 400_000
#: Share of the probability that unseen pieces of a language get together.
UNSEEN = 0.01


def letter_pieces(path: str) -> list[str]:
    """The pieces of a SentencePiece vocabulary that are lower-case letters, without word marks."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=path)
    pieces = {vocabulary.id_to_piece(i).removeprefix("▁") for i in range(vocabulary.get_piece_size())}
    return sorted(p for p in pieces if p.isalpha() and p == p.lower())


def expected_pieces(word: str, odds: dict[str, float], other: float, longest: int) -> dict[str, float]:
    """How often each piece is expected in a word, over all its segmentations.

    ``other`` is the probability of a single letter that isn't among the pieces.
    """
    size = len(word)
    before, after = [1.0] + [0.0] * size, [0.0] * size + [1.0]
    cuts = [
        (a, b, word[a:b], p)
        for b in range(1, size + 1)
        for a in range(max(0, b - longest), b)
        if (p := odds.get(word[a:b], other if b - a == 1 else 0.0))
    ]
    for a, b, _, p in cuts:
        before[b] += before[a] * p
    for a, b, _, p in sorted(cuts, reverse=True):
        after[a] += after[b] * p
    found: dict[str, float] = {}
    for a, b, piece, p in cuts:
        found[piece] = found.get(piece, 0.0) + before[a] * p * after[b] / before[size]
    return found


def fit(runs: dict[str, dict[str, int]], pieces: list[str], rounds: int = 2) -> dict[str, dict[str, float]]:
    """Piece probabilities of each language by expectation maximisation.

    ``runs`` counts runs of letters by language.  Every piece keeps some probability.
    """
    odds, longest = {}, max(map(len, pieces), default=1)
    for language, words in runs.items():
        now = {piece: len(piece) ** 2 / len(pieces) for piece in pieces}  # longer ones first, else letters win
        for _ in range(rounds):
            seen: Counter[str] = Counter()
            for word, times in words.items():
                for piece, n in expected_pieces(word, now, 1e-6, longest).items():
                    seen[piece] += n * times
            total = sum(seen[piece] for piece in pieces) or 1.0
            now = {piece: (1 - UNSEEN) * seen[piece] / total + UNSEEN / len(pieces) for piece in pieces}
        odds[language] = now
    return odds


class Identifier:
    """Scores texts by the log-probability that each language gives them."""

    def __init__(self, odds: dict[str, dict[str, float]]):
        self.languages = sorted(odds)
        pieces = sorted({piece for own in odds.values() for piece in own})
        other = UNSEEN / max(1, len(pieces))  # of a letter that isn't among the pieces
        self.chances = np.array([[odds[x].get(p, 0.0) for x in self.languages] for p in pieces] + [[other] * len(self.languages)])
        self.sizes = np.array([*map(len, pieces), 1])
        self.automaton = ahocorasick.Automaton()
        for number, piece in enumerate(pieces):
            self.automaton.add_word(piece, number)
        self.automaton.make_automaton()

    def _forward(self, runs: list[str]) -> np.ndarray:
        """The forward pass: the log-probability of some runs of letters in each language.

        All runs advance together by a letter a step.  The sum at a letter's end adds up, over all pieces
        that end there, the sum where the piece starts times its probability.
        """
        sizes = np.array([*map(len, runs)])
        begins = np.cumsum(sizes + 1) - sizes - 1
        owner = np.repeat(np.arange(len(runs)), sizes + 1)
        matches = self.automaton.iter(" ".join(runs)) if len(self.automaton) else ()
        found = np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2)
        ends, pieces = found[:, 0] + 1, found[:, 1]
        alone = np.ones(len(owner), bool)  # letters that aren't pieces, after the ends of runs are taken out
        alone[ends[self.sizes[pieces] == 1] - 1] = alone[begins + sizes] = False
        alone = np.flatnonzero(alone)
        ends = np.concatenate([ends, alone + 1])
        pieces = np.concatenate([pieces, np.full(len(alone), len(self.sizes) - 1)])
        steps = ends - begins[owner[ends]]
        order = np.lexsort([ends, steps])
        ends, pieces, steps = ends[order], pieces[order], steps[order]
        starts = ends - self.sizes[pieces]

        sums, logs = np.zeros((len(owner), len(self.languages))), np.zeros((len(runs), len(self.languages)))
        sums[begins] = 1.0
        longest = int(self.sizes.max())
        borders = np.flatnonzero(np.diff(steps, prepend=0, append=0)).tolist()
        for step, (a, b) in enumerate(zip(borders, borders[1:]), 1):
            own = ends[a:b]
            firsts = np.flatnonzero(np.diff(own, prepend=-1))
            nodes = own[firsts]
            sums[nodes] = np.add.reduceat(sums[starts[a:b]] * self.chances[pieces[a:b]], firsts, axis=0)
            if step % longest == 0:  # scaled anew, or long runs would come to zero
                scale = sums[nodes]
                logs[owner[nodes]] += np.log(scale)
                for back in range(longest):
                    sums[nodes - back] /= scale
        return logs + np.log(sums[begins + sizes])

    def scores(self, runs: list[str]) -> np.ndarray:
        """Log-probabilities of runs of letters, and at the end how many letters each has; memory is bounded."""
        letters = np.cumsum([*map(len, runs)])
        at, parts = 0, []
        while at < len(runs):
            before = letters[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(letters, before + LETTERS_AT_ONCE // max(1, len(self.languages)))))
            parts.append(self._forward(runs[at:to]))
            at = to
        logs = np.concatenate(parts) if parts else np.zeros((0, len(self.languages)))
        return np.column_stack([logs, np.diff(letters, prepend=0)])

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's likeliest language and that language's probability."""
        found = words_of(pc.replace_substring_regex(pc.utf8_lower(texts), OTHERS, " "))
        width = len(self.languages) + 1
        table = self.scores(found.distinct)
        sums = np.zeros((len(texts), width))
        full = np.flatnonzero(np.diff(found.starts))
        if len(full):
            sums[full] = np.add.reduceat(table[found.codes], found.starts[full], axis=0)
        logs, letters = sums[:, :-1], sums[:, -1]
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = logs.argmax(axis=1)
        share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[k] if n else UNKNOWN for k, n in zip(best, letters)]
        return names, np.where(letters > 0, share, 0.0)


def train(docs: DataFrame, pieces: list[str], per_language: int = 120) -> Broadcast:
    """Fit a model to ``docs(doc_id, text, lang)`` and broadcast it.

    It is fitted to ``per_language`` texts of each language, chosen by a hash of
    their id, whatever the size of the corpus: to the most frequent of their runs of letters.  Rows
    without a text or a language are left out; without any rows, every text is of unknown language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), F.xxhash64("text"))
    sample = known.select("lang", "text", F.row_number().over(by_hash).alias("place")).where(F.col("place") <= per_language)
    runs = sample.select("lang", F.explode(F.split(F.lower("text"), OTHERS)).alias("run")).where(F.length("run").between(1, LETTERS))
    counts = runs.groupBy("lang", "run").agg(F.count(F.lit(1)).alias("n"))
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "run")
    found: dict[str, dict[str, int]] = {}
    for language, run, n in counts.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= RUNS).select("lang", "run", "n").collect():
        found.setdefault(language, {})[run] = n
    return docs.sparkSession.sparkContext.broadcast({"odds": fit(found, pieces)})


def identify(model: Broadcast) -> Callable[[Column], Column]:
    """A function of a text column that gives a struct ``(lang, score)``.

    ``score`` is the language's probability among the known ones.  A text that
    is null, empty or without letters is ``und`` with score 0; equally likely
    languages go by name.
    """

    @F.arrow_udf("lang string, score double")
    def language(texts: pa.Array) -> pa.Array:
        identifier, names, scores = kept_in_worker(model, Identifier), [], []
        for part in text_slices(texts):
            own, share = identifier.identify(part)
            names += own
            scores.append(share)
        scores = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang", "score"])

    return language
