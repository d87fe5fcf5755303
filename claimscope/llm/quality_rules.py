"""Quality rules whose cutoffs keep a promise about good documents.

Each rule measures one sign of a bad text: symbols, repetition, repeated lines,
long or short words, capitals, punctuation.  Its cutoff comes from documents
labelled as good.  In every stratum, an exact binomial bound tells how many of
them a cutoff may reject while the share of good documents that it rejects
stays below the allowed one; the strictest such cutoff is taken.  The allowed share is divided among
the rules and the risk of error among all rules and strata, so the promise holds
for all of them at once.  Strata with too few good documents get no cutoff.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.pieces import LINE_ENDS, SPACES, Pieces, Texts, count_per_text, dense
from claimscope.session import saved

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
MARKS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
CONTINUATION = (np.arange(256) & 0xC0) == 0x80  # bytes that begin no character
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

# What each rule divides by what; larger is worse.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "repetition": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "punctuation": ("n_marks", "n_words"),
}
LARGEST = 20_000  # per mille; larger values count as this, which bounds the number of distinct ones


def _repeated_words(words: Pieces, width: int = 3) -> np.ndarray:
    """Which words lie in a window of ``width`` words that their text holds twice or more."""
    word = words.within_texts()
    count = len(word) - width + 1
    if count < 1:
        return np.zeros(len(word), bool)
    window = word[:count]
    for k in range(1, width):
        window = dense(window * len(word) + word[k:count + k])
    often = np.bincount(window)[window] > 1
    covered = np.zeros(len(word), bool)
    for k in range(width):
        covered[k:count + k] |= often
    return covered


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """All ``MEASURES`` of a batch of whole texts."""
    texts = Texts.of(column)
    words, lines = Pieces.cut(texts, SPACES), Pieces.cut(texts, LINE_ENDS)
    spoken = pc.not_equal(pc.binary_length(pc.ascii_trim_whitespace(lines.values)), 0).to_numpy(zero_copy_only=False)
    has_word = spoken[lines.codes] if len(lines.codes) else np.zeros(0, bool)
    first = np.zeros(len(lines.codes), bool)
    first[np.unique(lines.within_texts(), return_index=True)[1]] = True
    return {
        "n_words": np.diff(words.starts),
        "word_chars": texts.count(~(SPACES | CONTINUATION)[texts.data]),
        "n_symbols": texts.count(SYMBOLS[texts.data]),
        "n_lines": count_per_text(has_word, lines.starts),
        "n_dup_lines": count_per_text(has_word & ~first, lines.starts),
        "n_repeat_words": count_per_text(_repeated_words(words), words.starts),
        "n_capitals": texts.count(CAPITALS[texts.data]),
        "n_marks": texts.count(MARKS[texts.data]),
    }


def with_measures(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``MEASURES`` of every whole text, all 0 for a null one.

    Words are separated by ASCII white space.  ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in windows of three
    that occur again.  Columns of these names are replaced.
    """
    def measured(texts: pa.Array) -> pa.Array:
        found = measure(texts)
        return pa.StructArray.from_arrays([pa.array(found[m], pa.int64()) for m in MEASURES], list(MEASURES))

    read = F.arrow_udf(measured, ", ".join(f"{m} long" for m in MEASURES))
    # without this, Spark runs it once for each field that is read
    read = read.asNondeterministic()
    return (documents.withColumn("__measured", read(F.col(text_col)))
            .withColumns({m: F.col(f"__measured.{m}") for m in MEASURES}).drop("__measured"))


def basic_failure() -> Column:
    """Whether a text is too short (under 50 words) or mostly repetition, whatever the labels say."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def _value(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.least(F.lit(LARGEST), F.coalesce(F.expr(f"{part} * 1000 div nullif({whole}, 0)"), F.lit(0)))


def most_rejections(n: int, share: float, risk: float) -> int:
    """The most of ``n`` good documents that a cutoff may reject; -1 if there are too few to tell.

    Were the true share of rejections ``share`` or more, so few would be seen
    with a probability of at most ``risk``.
    """
    def chance(k: int) -> float:
        """Of at most ``k`` rejections, summed from the largest term down until terms vanish."""
        top = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
               + k * math.log(share) + (n - k) * math.log1p(-share))
        below = np.arange(k, max(0, k - 1000 - int(60 * math.sqrt(n * share))), -1)
        terms = np.cumprod(below * (1 - share) / ((n - below + 1) * share))
        return math.exp(top) * (1 + terms.sum())

    low, high = -1, int(n * share)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if chance(middle) <= risk else (low, middle - 1)
    return low


def fit_cutoffs(good: DataFrame, stratum: str, false_rejections: float = 0.05, risk: float = 0.05) -> DataFrame:
    """The strictest allowed cutoffs, one row per stratum, from measured documents labelled as good.

    ``cutoffs`` maps each rule to the largest value, per mille, that still passes.
    All rules together reject at most a share of ``false_rejections`` of the
    good documents in every stratum, except with probability ``risk``.
    """
    @F.pandas_udf("long")
    def allowed(n: pd.Series, tests: pd.Series) -> pd.Series:
        return pd.Series([most_rejections(int(k), false_rejections / len(RULES), risk / int(t)) for k, t in zip(n, tests)])

    values = good.select(F.col(stratum).alias("stratum"), F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), _value(rule).alias("value")) for rule in RULES])))
    # at most LARGEST + 1 rows per stratum and rule, however many documents are labelled
    counts = values.groupBy("stratum", "rule", "value").agg(F.count("*").alias("n"))
    larger = Window.partitionBy("stratum", "rule").orderBy(F.desc("value"))
    counts = saved(counts.withColumn("above", F.sum("n").over(larger) - F.col("n")))
    sizes = counts.groupBy("stratum", "rule").agg(F.sum("n").alias("total"))
    sizes = sizes.withColumn("allowed", allowed("total", F.lit(sizes.count())))
    return (counts.alias("c").join(sizes.alias("s"), F.col("c.stratum").eqNullSafe(F.col("s.stratum")) & (F.col("c.rule") == F.col("s.rule")))
            .where("above <= allowed").groupBy("c.stratum", "c.rule").agg(F.min("value").alias("cutoff"))
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` to measured documents.

    A document is kept if it passes the basic rules and no measure exceeds the
    cutoff of its stratum.  A stratum without cutoffs has the basic rules alone.
    """
    known = saved(cutoffs).withColumnRenamed("stratum", "__stratum")
    joined = measured.join(known, F.col(stratum).eqNullSafe(F.col("__stratum")), "left")
    broken = F.array_compact(F.array(*[F.when(_value(rule) > F.col("cutoffs")[rule], F.lit(rule)) for rule in RULES]))
    judged = joined.withColumns({"base_failed": basic_failure(), "failed_rules": broken}).drop("__stratum", "cutoffs")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
