"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(*columns: Column | str) -> Column:
    """A number from 0 up to 1 hashed from the columns, the same in every run."""
    return F.xxhash64(*columns).bitwiseAND((1 << 52) - 1) / float(1 << 52)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_examples: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``max_examples`` labelled texts as ``(id, text, label)``, drawn by a hash of the id.

    An id labelled more than once gets its largest label, an id with several
    texts its smallest, and rows without id or label are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
    # a limit alone would gather max_examples rows from every task
    share = 2 * max_examples / max(1, known.count())
    drawn = (known.where(uniform(id_col) < share)
             .groupBy(F.col(id_col).alias("id")).agg(F.max(label).cast("int").alias("label"))
             .orderBy(uniform("id"), "id").limit(max_examples))
    # the sample has at most max_examples rows of two numbers, so it can be broadcast
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return (texts.join(F.broadcast(drawn), "id")
            .groupBy("id").agg(F.min("text").alias("text"), F.min("label").alias("label")))
