"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams.  A text
is ranked the same way, and goes to the language with the smallest out-of-place
distance: the sum over the text's n-grams of how far each stands from its rank
in the profile.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SPACE = 32
GRAMS_AT_ONCE = 1_000_000  # n-grams that one task sorts at a time
_letters = {}


def _letter_table() -> np.ndarray:
    """True for the code points that are letters, built once per process."""
    if "table" not in _letters:
        _letters["table"] = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])
    return _letters["table"]


def letter_grams(text: str | None) -> np.ndarray:
    """All runs of one to three letters of a whole text, as numbers; words are padded with one space."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.concatenate(([SPACE], np.where(_letter_table()[points], points, SPACE), [SPACE])).astype(np.uint64)
    letter = points != SPACE
    points = points[letter | np.concatenate(([True], letter[:-1]))]
    letter = points != SPACE
    shift = np.uint64(21)
    pairs = points[:-1] << shift | points[1:]
    return np.concatenate([
        points[letter],
        pairs[letter[:-1] | letter[1:]],
        (pairs[:-1] << shift | points[2:])[letter[1:-1]],
    ])


def _most_frequent(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, ties to the smaller number."""
    grams = np.sort(grams)
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    count = np.diff(np.append(first, len(grams)))
    return grams[first[np.argsort(-count, kind="stable")[:size]]]


@dataclass
class LanguageProfiles:
    """Rank of every profile n-gram in every language; ``size`` where it has none."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @property
    def alphabets(self) -> str:
        """The ranges of letters that any profile uses, as the inside of a Java character class.

        Latin letters are one range, those of East Asia another.
        """
        known = {int(g) for g in self.grams if g < 1 << 21}
        ranges = {(0, 0x24F) if c < 0x250 else (0x2E80, 0x10FFFF) if c >= 0x2E80 else (c & ~0xFF, c | 0xFF) for c in known}
        return "".join(f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in sorted(ranges))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score, 1 for identical rank order and 0 for nothing in common."""
        grams = letter_grams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        own = _most_frequent(grams, self.size)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], self.size)
        far = np.where(ranks == self.size, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(far))
        return self.languages[best], 1.0 - float(far[best]) / (self.size * len(own))


def fit_language_profiles(documents: DataFrame, size: int = 300, text_col: str = "text",
                          lang_col: str = "lang") -> LanguageProfiles:
    """Count the n-grams of every document that names its language and rank the ``size`` most frequent.

    Rows without text or language are left out.  Each task sends one count per
    n-gram and language it met, so the shuffle holds counts, not texts.
    """
    def sums(lang, parts):
        grams = np.sort(np.concatenate(parts))
        first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))) if len(grams) else grams
        return pd.DataFrame({"lang": lang, "gram": grams[first].astype(np.int64),
                             "n": np.diff(np.append(first, len(grams)))})

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                parts = []
                for text in texts:
                    parts.append(letter_grams(text))
                    if sum(map(len, parts)) > GRAMS_AT_ONCE or len(parts) == 64:
                        yield sums(lang, parts)
                        parts = []
                if parts:
                    yield sums(lang, parts)

    named = documents.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = (named.mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counts.withColumn("rank", F.row_number().over(by_count) - 1)
           .where(F.col("rank") < size).select("lang", "gram", "rank").toPandas())
    languages = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy(np.uint64))
    ranks = np.full((len(grams), len(languages)), size, np.int64)
    ranks[np.searchsorted(grams, top["gram"].to_numpy(np.uint64)),
          [languages.index(x) for x in top["lang"]]] = top["rank"]
    return LanguageProfiles(languages, grams, ranks, size)


def with_language(documents: DataFrame, profiles: LanguageProfiles, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) for every whole text.

    A text that is null or has no letter gets ``und`` and 0; ties go to the
    language first in the alphabet.  Columns of these names are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.identify(t) for t in texts], columns=["lang_pred", "score"])

    # without this, Spark runs it a second time for a filter on its result
    identify = identify.asNondeterministic()
    found = documents.withColumn("__found", identify(F.col(text_col)))
    return (found.withColumn("lang_pred", F.col("__found.lang_pred"))
            .withColumn("score", F.col("__found.score")).drop("__found"))
