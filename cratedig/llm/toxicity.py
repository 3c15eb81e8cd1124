"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: letters that look like Latin ones, accented and styled
letters and digits that stand for letters become plain letters, marks and
characters without width vanish, everything else becomes a space. An Aho-Corasick automaton then finds all terms of the lexicon in one
pass, whole words and word beginnings alike. Phrases in which a term is
harmless take its weight back. The total is set against the text's length.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled documents of either label that a lexicon is learned from, at most.
SAMPLE_TOXIC = 2_000
SAMPLE_CLEAN = 6_000

# Word beginnings of these lengths are terms besides whole words.
STEM_LETTERS = range(4, 8)

# Log-odds of a toxic label that a term needs.
LEAST_ODDS = 2

# Length in words at which evidence counts by half, and doubling steps beyond.
PLAIN_WORDS = 1_000

# Cyrillic and Greek letters that look like Latin ones, then digits and signs that stand for letters.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁαβεικνορτυχ", "abekmhopctyxijsdabeikvoptux", strict=True))
LEET = dict(zip("0134578@$", "oieastbas", strict=True))


class _Folding(dict):
    """Plain letter, space or None (to drop) for each character of a decomposed text, found when first met."""

    def __missing__(self, code: int) -> str | None:
        char = chr(code)
        plain = LEET.get(char) or LOOKALIKES.get(char) or char
        dropped = unicodedata.category(char) in ("Mn", "Me", "Cf")
        self[code] = None if dropped else plain if plain.isalpha() else " "
        return self[code]


FOLD = _Folding()


def fold(text: str) -> str:
    """The text in plain lower-case letters, with a space at either end."""
    return f" {unicodedata.normalize('NFKD', text).lower().translate(FOLD)} "


class Lexicon(NamedTuple):
    """Weights of terms and harmless phrases, and the evidence from which a text counts as toxic.

    A term starts with a space and ends with one if it is a whole word.
    """

    weights: dict[str, float]
    cut: float


def _terms(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in STEM_LETTERS if len(w) > n}


def _automaton(weights: dict[str, float]) -> ahocorasick.Automaton | None:
    automaton = ahocorasick.Automaton()
    for term, weight in weights.items():
        automaton.add_word(term, weight)
    if not weights:
        return None
    automaton.make_automaton()
    return automaton


def _evidence(folded: str, automaton: ahocorasick.Automaton | None) -> float:
    """Total weight of the terms found, lowered slowly with the text's length."""
    if automaton is None:
        return 0.0
    found = sum(weight for _, weight in automaton.iter(folded))
    return max(found, 0.0) / (1 + math.log2(1 + folded.count(" ") / PLAIN_WORDS)) if found else 0.0


def learn_lexicon(toxic: Iterable[str], clean: Iterable[str]) -> Lexicon:
    """A lexicon from toxic and clean texts.

    Terms are taken in order of how many toxic texts they explain; a text that
    earlier terms explain counts half as much each time, so words that merely
    recur among copies of a text don't enter. Of terms that begin alike only the
    first enters. Without toxic texts the lexicon is
    empty and no text counts as toxic.
    """
    toxic, clean = [fold(t) for t in dict.fromkeys(toxic)], [fold(t) for t in dict.fromkeys(clean)]
    support = Counter(term for text in toxic for term in _terms(text))
    least = max(2, len(toxic) // 200)
    candidates = {term for term, n in support.items() if n >= least}
    harmless = Counter(term for text in clean for term in _terms(text) & candidates)
    odds = {
        t: math.log((support[t] + 0.5) / (len(toxic) + 1)) - math.log((harmless[t] + 0.5) / (len(clean) + 1)) for t in candidates
    }
    holders: dict[str, list[int]] = {t: [] for t in candidates if odds[t] > LEAST_ODDS}
    for i, text in enumerate(toxic):
        for term in _terms(text) & holders.keys():
            holders[term].append(i)

    weights, share = {}, np.ones(len(toxic))
    while holders:
        gain = {term: share[texts].sum() for term, texts in holders.items()}
        holders = {term: texts for term, texts in holders.items() if gain[term] >= 1.5}
        if not holders:
            break
        best = max(holders, key=lambda t: (round(gain[t] * odds[t], 6), len(t), t))
        weights[best] = odds[best]
        share[holders[best]] /= 2
        stem = best.rstrip()
        holders = {term: texts for term, texts in holders.items() if not (term.startswith(stem) or stem.startswith(term.rstrip()))}

    weights |= _harmless_phrases(weights, toxic, clean)
    automaton = _automaton(weights)
    return Lexicon(weights, _best_cut([_evidence(t, automaton) for t in toxic], [_evidence(t, automaton) for t in clean]))


def _harmless_phrases(weights: dict[str, float], toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Two-word phrases with a term that occur in three clean texts or more and in no toxic one."""
    words = _automaton(weights)

    def phrases(text: str) -> dict[str, float]:
        found = {}
        if words is None or next(words.iter(text), None) is None:
            return found
        split = text.split()
        for left, right in zip(split, split[1:]):
            phrase = f" {left} {right} "
            if weight := sum(w for _, w in words.iter(phrase)):
                found[phrase] = -weight
        return found

    seen = Counter(p for text in clean for p in phrases(text))
    often = {p for p, n in seen.items() if n >= 3}
    often -= {p for text in toxic for p in phrases(text)} if often else set()
    return {p: w for text in clean for p, w in phrases(text).items() if p in often} if often else {}


def _best_cut(toxic: list[float], clean: list[float]) -> float:
    """The evidence that parts the two with the fewest errors, halfway between the values beside it."""
    if not toxic:
        return math.inf
    values = np.unique([0.0, *toxic, *clean])
    cuts = np.append((values[1:] + values[:-1]) / 2, values[-1] + 1)
    missed = np.searchsorted(np.sort(toxic), cuts)
    wrong = len(clean) - np.searchsorted(np.sort(clean), cuts)
    return float(cuts[np.argmin(missed + wrong)])


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Score of a text column from 0 to 1; 0.5 and more counts as toxic. Null and empty texts hold no evidence."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton(lexicon.weights)
        for batch in batches:
            evidence = np.array([_evidence(fold(t.as_py()), automaton) for t in batch], float)
            yield pa.array(evidence / (evidence + lexicon.cut) if lexicon.cut < math.inf else np.zeros(len(batch)))

    return score(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no lexicon is learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from a bounded sample of labelled documents outside the held-out fifth.

    ``labels`` has doc_id and toxic (0 or 1; null labels are ignored). The
    sample takes the documents of either label with the smallest id hashes.
    """
    usable = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    pick = lambda label, n: usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = pick(1, SAMPLE_TOXIC).union(pick(0, SAMPLE_CLEAN))
    # The sample size bounds the broadcast table and the texts that reach the driver.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL").select("toxic", "text").collect()
    return learn_lexicon(sorted(r.text for r in rows if r.toxic == 1), sorted(r.text for r in rows if r.toxic == 0))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity per document; only the text is used for the score, and other columns are ignored."""
    score = toxicity_score(F.col("text"), learn_from_labels(docs, labels))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def run_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return score_documents(read("documents"), read("labels"))
