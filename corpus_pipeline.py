"""Turn a folder's raw documents into token sequences for model training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns a DataFrame; all but the last keep the columns of ``docs``.  ``run``
writes each step's rows as Parquet to the shared working folder and reads them
back, so the loss of an executor repeats part of one step at most.  A run with a
name can be started again after a stop and goes on behind the last finished step.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.language import UNKNOWN, fit_language_profiles, with_language
from claimscope.llm.mixing import mix_sources, tempered_weights
from claimscope.llm.personal_data import with_personal_data
from claimscope.llm.similar_texts import row_key, similar_texts
from claimscope.llm.tokens import with_token_ids
from claimscope.session import prepare_python, work_path

LEAST_LANGUAGE_SCORE = 0.2  # real text scores above 0.35; strings of random letters stay below


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set every document's language and drop texts that are in none.

    The profiles come from the documents that name their language.  Null texts,
    texts without letters and strings of random letters are in no language.  Text
    that is mostly in letters no profile knows can't be judged; it stays, as
    ``und``.  If no document names a language, nothing can be told apart and every
    text with a letter stays as it is.
    """
    prepare_python(spark)
    profiles = fit_language_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = with_language(docs, profiles)
    sure = F.col("score") >= LEAST_LANGUAGE_SCORE
    letters = F.regexp_replace("text", r"\P{L}+", "")
    unfamiliar = F.length(F.regexp_replace(letters, f"[{profiles.alphabets}]+", "")) * 2 > F.length(letters)
    return (found.where((F.col("lang_pred") != UNKNOWN) & (sure | unfamiliar))
            .withColumn("lang", F.when(sure, F.col("lang_pred")).otherwise(UNKNOWN)).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of similar texts."""
    prepare_python(spark)
    kept = similar_texts(docs).where("kept").select("row_key")
    return docs.join(kept, row_key() == F.col("row_key"), "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; every document stays."""
    prepare_python(spark)
    masked = with_personal_data(docs, masked=True)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and shuffle documents so that small sources count for more."""
    prepare_python(spark)
    return mix_sources(docs, tempered_weights(docs)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the text's bytes."""
    prepare_python(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = with_token_ids(docs, ranks, decoded_col="decoded")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          "token_ids", (F.col("decoded") == text).alias("decodes"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mask_personal_data", mask_personal_data),
    ("mix_by_source", mix_by_source),
    ("tokenize", tokenize),
]


def _finished(spark: SparkSession, path: str) -> bool:
    """Whether a step's rows are complete: its mark is written after them."""
    try:
        return spark.read.text(f"{path}.done").count() > 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def run(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Apply all stages to the folder's documents.

    ``name`` is one of your own for this run over these documents.  Once a step is
    finished, the rows that this call wrote for the step before it are removed.
    """
    base = work_path(spark, "corpus", name) if name else work_path(spark, "corpus", unique=True)
    paths = [f"{base}/{stage}" for stage, _ in STAGES]
    first = next((i + 1 for i in reversed(range(len(paths))) if name and _finished(spark, paths[i])), 0)
    docs = spark.read.parquet(paths[first - 1] if first else f"{folder}/documents.parquet")
    for i in range(first, len(STAGES)):
        STAGES[i][1](spark, docs, folder).write.mode("overwrite").parquet(paths[i])
        spark.createDataFrame([("done",)], "value string").write.mode("overwrite").text(f"{paths[i]}.done")
        docs = spark.read.parquet(paths[i])
        if i > first:
            old = spark._jvm.org.apache.hadoop.fs.Path(paths[i - 1])
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
    return docs
