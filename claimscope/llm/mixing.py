"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the mixed bytes over
the bytes it has.  A document is repeated as often as a Poisson distribution
with that mean says for a number hashed from its id, so the choice needs no
coordination and can be repeated.  The copies are then shuffled globally.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from claimscope.llm.samples import uniform
from claimscope.session import checkpointed

BROADCAST_SOURCES = 10_000


def tempered_weights(documents: DataFrame, exponent: float = 0.7, source_col: str = "source",
                     text_col: str = "text") -> DataFrame:
    """Weights that lift small sources: each source's bytes to the power ``exponent``."""
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return (documents.groupBy(F.col(source_col).alias("source"))
            .agg(F.pow(F.sum(size), F.lit(exponent)).alias("weight")))


@F.pandas_udf(ArrayType(DoubleType()))
def poisson_steps(rates: pd.Series) -> pd.Series:
    """The cumulative Poisson probabilities of 0, 1, 2, ... for each mean, until they reach 1."""
    def steps(rate: float) -> np.ndarray:
        if not rate > 0:
            return np.ones(1)
        k = np.arange(int(rate + 12 * math.sqrt(rate) + 30))
        log_factorial = np.concatenate(([0.0], np.cumsum(np.log(k[1:]))))
        return np.minimum(np.cumsum(np.exp(k * math.log(rate) - rate - log_factorial)), 1.0)

    return rates.map(steps)


def mix_sources(documents: DataFrame, weights: DataFrame, volume: float = 1.0, seed: int = 0,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Repeat and shuffle documents so that sources share the bytes by ``weights`` (``source``, ``weight``).

    The result has about ``volume`` times the input's bytes.  Each copy carries
    ``copy``, its number from 1; a column of that name is replaced.  Rows are in
    random order over the whole result.  A null source is a source like any
    other; one without a positive weight is left out; equal ids are repeated
    equally often.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    held = documents.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("bytes"))
    wanted = weights.where(F.col("weight") > 0).groupBy("source").agg(F.sum("weight").alias("weight"))
    shares = held.alias("h").join(wanted.alias("w"), F.col("h.source").eqNullSafe(F.col("w.source")))
    shares = checkpointed(shares.select("h.source", "bytes", "weight"))
    sources, all_weight = shares.agg(F.count("*"), F.sum("weight")).first()
    all_bytes = held.agg(F.sum("bytes")).first()[0] or 0
    rate = F.try_divide(F.col("weight") * float(volume * all_bytes), F.col("bytes") * float(all_weight or 1))
    rates = shares.select(F.col("source").alias("__source"), poisson_steps(F.coalesce(rate, F.lit(1.0))).alias("__steps"))
    # one row per source; with very many sources a shuffled join is left to Spark
    rates = F.broadcast(rates) if sources <= BROADCAST_SOURCES else rates
    repeats = F.size(F.filter("__steps", lambda step: step <= F.col("__uniform")))
    return (documents.withColumn("__uniform", uniform(id_col, F.lit(seed)))
            .join(rates, F.col(source_col).eqNullSafe(F.col("__source")))
            .withColumn("__repeats", repeats).where("__repeats > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__repeats"))))
            .withColumn("__turn", F.xxhash64(F.col(id_col), F.col("copy"), F.lit(seed + 1)))
            .orderBy("__turn").drop("__uniform", "__source", "__steps", "__repeats", "__turn"))
