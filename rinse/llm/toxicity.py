"""Toxicity: boosted trees over dense signals around a learned lexicon, with calibrated scores.

The lexicon holds word beginnings that labelled toxic documents use far more
often than the others. It is counted on one part of the training rows, the trees
are fitted on a second and the scores calibrated on a third, so that no part
sees its own labels twice.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinse.llm.boosting import BoostedTrees, fit_boosted_trees, fit_isotonic
from rinse.llm.labelled import feature_matrix, training_sample

FEATURES = (
    "hits", "hits_a_word", "distinct_terms", "strongest", "weight_a_word", "second_person",
    "capitals", "shouted_words", "exclaims", "punctuation", "obfuscated", "log_words",
)

SECOND_PERSON = re.compile(r"\b(?:you|your|yours|yourself|u|ur|du|dich|dir|dein\w*|tu|te|toi|vous|votre|usted\w*|vos)\b", re.I)
#: Letters with digits or marks in place of letters between them, as in "st*pid" or "l0ser".
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$*]+[^\W\d_]")
CAPITALS = re.compile(r"[A-Z]")
SHOUTED = re.compile(r"\b[A-Z]{4,}\b")
PUNCTUATION = re.compile(r"[^\w\s]")

_NEAR = 40


@lru_cache(maxsize=4)
def _automaton(lexicon: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in lexicon:
        found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def toxicity_signals(text: str | None, lexicon: tuple[tuple[str, float], ...]) -> list[float]:
    """The features of one text, in the order of FEATURES; NULL counts as empty."""
    text = text or ""
    words = max(text.count(" ") + text.count("\n") + 1, 1)
    n = max(len(text), 1)
    low = text.lower()
    hits, weight, near, terms = 0, 0.0, 0, {}
    for end, (term, w) in _automaton(lexicon).iter(low) if lexicon else ():
        start = end - len(term) + 1
        if start and low[start - 1].isalnum():
            continue  # inside a word
        hits += 1
        weight += w
        terms[term] = w
        near += bool(SECOND_PERSON.search(low, max(start - _NEAR, 0), end + _NEAR))
    return [
        hits,
        hits / words,
        len(terms),
        max(terms.values(), default=0.0),
        weight / words,
        near / words,
        len(CAPITALS.findall(text)) / n,
        len(SHOUTED.findall(text)) / words,
        text.count("!") / n,
        len(PUNCTUATION.findall(text)) / n,
        len(OBFUSCATED.findall(text)) / words,
        float(np.log1p(words)),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: tuple[tuple[str, float], ...]
    trees: BoostedTrees
    knots: np.ndarray
    shares: np.ndarray

    def probability(self, texts: list[str | None]) -> np.ndarray:
        x = np.array([toxicity_signals(t, self.lexicon) for t in texts], dtype=np.float64).reshape(len(texts), len(FEATURES))
        return np.interp(self.trees.margin(x), self.knots, self.shares)


def learn_lexicon(sample: DataFrame, support: float = 0.01, log_odds: float = 2.5, terms: int = 2_000) -> tuple[tuple[str, float], ...]:
    """Word beginnings of 3 to 10 letters that mark toxic documents, with their log odds.

    A term must occur in ``support`` of the toxic documents (5 at least) and have
    the given ``log_odds``. Longer terms that a shorter one already covers are left
    out. At most ``terms`` of the most frequent ones reach the driver.
    """
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        return ()
    words = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    # A document with several words of one beginning counts once for each word: only ratios matter here.
    starts = words.where(F.length("word") >= 3).select("label", F.explode(F.expr("transform(sequence(3, least(10, length(word))), n -> left(word, n))")).alias("term"))
    counts = starts.groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    found = (
        counts.where(F.col("toxic") >= max(5, int(support * toxic)))
        .select("term", "toxic", odds.alias("odds"))
        .where(F.col("odds") >= log_odds)
        .orderBy(F.desc("toxic"), "term")
        .limit(terms)
        .collect()
    )
    count = {r["term"]: r["toxic"] for r in found}
    # "moro" says no more than "moron" if hardly any other word begins so.
    vague = {t[:-1] for t, n in count.items() if n >= 0.9 * count.get(t[:-1], n + 1)}
    kept: dict[str, float] = {}
    for r in sorted(found, key=lambda r: (len(r["term"]), r["term"])):
        shorter = [kept[r["term"][:n]] for n in range(3, len(r["term"])) if r["term"][:n] in kept]
        if r["term"] not in vague and (not shorter or r["odds"] > max(shorter) + 1.0):
            kept[r["term"]] = float(r["odds"])
    return tuple(sorted(kept.items()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample_rows: int = 20_000) -> ToxicityModel:
    """Learn ``labels.toxic`` from at most ``sample_rows`` labelled documents.

    ``usable`` is a condition on ``doc_id`` that training rows must meet. Without
    labels every text scores 0.5.
    """
    sample = training_sample(docs, labels, "toxic", F.lit(True) if usable is None else usable, sample_rows)
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(20))
    lexicon = learn_lexicon(sample.where(part < 9))

    @F.pandas_udf("array<double>")
    def signals(texts: pd.Series) -> pd.Series:
        return pd.Series([toxicity_signals(t, lexicon) for t in texts])

    rows = sample.where(part >= 9).select("label", part.alias("part"), signals("text").alias("features")).collect()
    trees = fit_boosted_trees(*feature_matrix([r for r in rows if r["part"] < 16], len(FEATURES)))
    x, y = feature_matrix([r for r in rows if r["part"] >= 16], len(FEATURES))
    return ToxicityModel(lexicon, trees, *fit_isotonic(trees.margin(x), y))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Calibrated probability from 0 to 1 that a text is toxic; NULL and empty texts are scored as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(list(texts)), dtype="float64")

    return score(text)
