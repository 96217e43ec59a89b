"""Languages of texts and of the spans inside them.

Each word has a score under every language that is written in its script:
the likelihood of its letter triples, learned from labelled texts. Viterbi
decoding then labels a text's words, at a price for each change of language,
so that a borrowed word changes nothing and a quoted sentence does.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
#: About as many labelled texts are learned from, drawn by a hash of the text.
TRAINING_TEXTS = 20_000
SWITCH_PRICE = 12.0
CACHED_WORDS = 200_000
#: Texts are decoded side by side up to so many characters, or one alone.
MOST_CHARACTERS = 1_000_000
UNKNOWN = "und"

#: First code points of Unicode's script ranges. Code points below the first,
#: and all others not named, go by the range before them.
SCRIPTS = {0x0: "Latin", 0x370: "Greek", 0x400: "Cyrillic", 0x530: "Armenian", 0x590: "Hebrew", 0x600: "Arabic",
           0x900: "Devanagari", 0x980: "Bengali", 0xB80: "Tamil", 0xE00: "Thai", 0x10A0: "Georgian",
           0x1100: "Hangul", 0x1E00: "Latin", 0x1F00: "Greek", 0x2C00: "other", 0x3040: "Kana", 0x3100: "other",
           0x3400: "Han", 0xA000: "other", 0xAC00: "Hangul", 0xD7B0: "other"}
_starts = np.array(sorted(SCRIPTS))
_script_numbers = {name: i for i, name in enumerate(sorted(set(SCRIPTS.values())))}
class _LetterRuns:
    """Runs of letters. Python's pattern for them takes in numbers such as
    "½" and "①" too, which are no letters; runs that hold any are cut there."""
    _runs = re.compile(r"[^\W\d_]+")

    def finditer(self, text: str):
        for run in self._runs.finditer(text):
            if run[0].isalpha():
                yield run.span()
            else:
                letters = "".join(c if c.isalpha() else " " for c in run[0])
                yield from ((run.start() + a, run.start() + b) for a, b in map(re.Match.span, re.finditer(r"\S+", letters)))

    def findall(self, text: str) -> list[str]:
        runs = self._runs.findall(text)
        return runs if all(map(str.isalpha, runs)) else [text[a:b] for a, b in self.finditer(text)]


_words = _LetterRuns()


@cache
def script(letter: str) -> int:
    """The number of the letter's script."""
    return _script_numbers[SCRIPTS[int(_starts[np.searchsorted(_starts, ord(letter), "right") - 1])]]


@lru_cache(1 << 16)
def _bucket(triple: str) -> int:
    return zlib.crc32(triple.encode("utf-8", "surrogatepass")) % BUCKETS


def _triples(word: str) -> list[int]:
    padded = f"<{word.lower()}>"
    return [_bucket(padded[i:i + 3]) for i in range(len(padded) - 2)]


@dataclass
class Model:
    languages: list[str]
    triples: np.ndarray  # (bucket, language) log likelihoods
    scripts: np.ndarray  # (script, language) whether the language is written in it


def fit(texts: DataFrame, training_texts: int = TRAINING_TEXTS) -> Model:
    """Learn from ``texts(text, lang)``, about ``training_texts`` of them."""
    known = texts.where("text is not null and lang is not null")
    share = min(1.0, training_texts / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("text", "lang"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                own = counts.setdefault(lang, np.zeros(BUCKETS + len(_script_numbers), np.int64))
                words = _words.findall(text)
                own[:BUCKETS] += np.bincount([t for w in words for t in _triples(w)], minlength=BUCKETS)
                own[BUCKETS:] += np.bincount([script(w[0]) for w in words], minlength=len(_script_numbers))
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "feature": used, "n": own[used]})

    found = (drawn.select("text", "lang").mapInPandas(count, "lang string, feature int, n long")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.zeros((BUCKETS + len(_script_numbers), len(languages)))
    counts[found["feature"], found["lang"].map(languages.index).astype(int)] = found["n"]
    triples = counts[:BUCKETS] + 0.5
    scripts = counts[BUCKETS:]
    return Model(languages, np.log(triples / triples.sum(axis=0)), scripts >= 0.01 * scripts.sum(axis=0).clip(1))


class _Scores(dict):
    """Each word's row in ``table``, which holds its score in each language."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.table = np.zeros((0, len(self.model.languages)))

    def learn(self, words: list[str]) -> None:
        """Score the words that have no row yet, all at once."""
        triples = [_triples(word) for word in words]
        starts = np.cumsum([0, *map(len, triples[:-1])])
        scores = np.add.reduceat(self.model.triples[list(chain.from_iterable(triples))], starts)
        allowed = self.model.scripts[[script(word[0]) for word in words]]
        least = scores.min(axis=1, keepdims=True) - 4 * SWITCH_PRICE
        scores = np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, least)
        self.update(zip(words, range(len(self), len(self) + len(words))))
        self.table = np.concatenate([self.table, scores - scores.max(axis=1, keepdims=True)])


def _best_paths(scores: np.ndarray, lengths: np.ndarray, price: float) -> np.ndarray:
    """The best language of every word. Texts lie one after another in
    ``scores``, the longest first; all are decoded side by side."""
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")
    value = scores[starts].copy()
    changes, bests = [], []
    for at in range(1, lengths[0]):
        n = active[at]
        before = value[:n]
        best = before.argmax(axis=1)
        other = before[np.arange(n), best][:, None] - price
        changed = other > before
        changes.append(changed)
        bests.append(best)
        value[:n] = np.where(changed, other, before) + scores[starts[:n] + at]
    state, path = value.argmax(axis=1), np.zeros(len(scores), np.int64)
    for at in range(lengths[0] - 1, -1, -1):
        n = active[at]
        path[starts[:n] + at] = state[:n]
        if at:
            changed = changes[at - 1][np.arange(n), state[:n]]
            state[:n] = np.where(changed, bests[at - 1], state[:n])
    return path


def label_texts(texts: list[str | None], scores: _Scores, price: float = SWITCH_PRICE) -> list[tuple]:
    """``(language, share of letters in it, spans)`` of each text."""
    if len(scores) > CACHED_WORDS:
        scores.clear()
    languages = scores.model.languages
    words = [_words.findall(text or "") for text in texts]
    results: list[tuple] = [(UNKNOWN, 0.0, [])] * len(texts)
    order = sorted((i for i, own in enumerate(words) if own), key=lambda i: -len(words[i]))
    if not order or not languages:
        return results
    if new := [word for word in set(chain.from_iterable(words)) if word not in scores]:
        scores.learn(new)
    rows = np.array([scores[word] for i in order for word in words[i]])
    lengths = np.array([len(words[i]) for i in order])
    path = _best_paths(scores.table[rows], lengths, price)
    ends = np.cumsum(lengths)
    for i, end, length in zip(order, ends, lengths):
        own = path[end - length:end]
        letters = np.bincount(own, [len(word) for word in words[i]], len(languages))
        edges = np.flatnonzero(np.diff(own)) + 1
        spans = []
        if len(edges):
            places = list(_words.finditer(texts[i]))
            for a, b in zip([0, *edges], [*edges, length]):
                spans.append((places[a][0], places[b - 1][1], languages[own[a]]))
        else:
            last = texts[i].rindex(words[i][-1])
            spans.append((texts[i].index(words[i][0]), last + len(words[i][-1]), languages[own[0]]))
        results[i] = (languages[letters.argmax()], float(letters.max() / letters.sum()), spans)
    return results


def _slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    """``texts`` in order, in lists of a bounded number of characters."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text or "") > MOST_CHARACTERS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or "")
    if part:
        yield part


def identify(text: Column, model: Model) -> Column:
    """A struct: ``lang``, ``score`` (the share of letters in that language)
    and ``spans`` (``start``, ``end`` and ``lang`` of each run of words in one
    language; the end is exclusive).

    Null texts, and those without a letter, are ``und`` with a score of 0 and
    no spans; so are all texts if the model knows no language.
    """
    kind = "struct<lang: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>"

    @F.pandas_udf(kind)
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _Scores(model)
        for batch in batches:
            found = [label for part in _slices(list(batch)) for label in label_texts(part, scores)]
            yield pd.DataFrame({"lang": [f[0] for f in found], "score": [f[1] for f in found],
                                "spans": [[{"start": a, "end": b, "lang": x} for a, b, x in f[2]] for f in found]})

    return label(text)
