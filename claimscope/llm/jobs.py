"""One job per corpus operator: ``(spark, folder)`` to a DataFrame of results.

The folder holds the tables ``documents``, ``labels``, ``benchmark`` and
``embeddings`` as Parquet.  Each job applies its operator to every row and returns identifiers,
scores and digests rather than the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.embedding_duplicates import near_duplicate_embeddings
from claimscope.llm.language import fit_language_profiles, with_language
from claimscope.llm.mixing import mix_sources, tempered_weights
from claimscope.llm.nearest_neighbours import nearest_neighbours
from claimscope.llm.personal_data import KINDS, with_personal_data
from claimscope.llm.quality import fit_quality_model, with_quality
from claimscope.llm.quality_rules import basic_failure, fit_cutoffs, judge, with_measures
from claimscope.llm.repeated_runs import with_repeated_runs
from claimscope.llm.sharding import shard_by_size
from claimscope.llm.similar_texts import similar_texts
from claimscope.llm.target_resampling import draw_by_importance, fit_gains, with_importance
from claimscope.llm.tokens import with_token_ids
from claimscope.llm.toxicity import fit_example_index, with_toxicity
from claimscope.session import checkpointed, prepare_python


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_python(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0 of 5."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold(5) != 0)
    scored = with_toxicity(documents, fit_example_index(documents, labels, corpus=documents))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside fold 0 of 5; 0.3 is enough to pass."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold(5) != 0)
    scored = with_quality(documents, fit_quality_model(documents, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = with_personal_data(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("personal_data", lambda s: s["kind"].isin(*kinds))

    shapes = KINDS[:4]
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in shapes],
        F.sha2(listed(of(*shapes)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from profiles of the documents outside fold 1 of 3."""
    documents = _table(spark, folder, "documents")
    profiles = fit_language_profiles(documents.where(_fold(3) != 1))
    return with_language(documents, profiles).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes they decode to.

    ``tokenizer_dir`` holds the rank file on every executor; the environment
    variable ``TOKENIZER_DIR`` names it by default.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return with_token_ids(_table(spark, folder, "documents"), ranks, decoded_col="decoded").select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, for shards of nearly equal bytes."""
    checked = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))  # before texts are dealt, so that none is shuffled
    sharded = shard_by_size(_table(spark, folder, "documents").withColumn("text_crc32", checked), shards)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that small sources count for more, one row per copy in random order."""
    documents = _table(spark, folder, "documents")
    mixed = mix_sources(documents, tempered_weights(documents))
    return mixed.select("doc_id", "source", "copy", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9 or more."""
    return near_duplicate_embeddings(_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and link count of every document at a five-word shingle similarity of 0.8 or more."""
    return similar_texts(_table(spark, folder, "documents")).drop("row_key")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = _table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 100 == 0))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn for their likeness to the benchmark's texts."""
    documents = _table(spark, folder, "documents")
    gains = fit_gains(documents, _table(spark, folder, "benchmark"), width=1)
    weighted = with_importance(documents, gains, width=1).select("doc_id", "n_words", "n_features", "weight")
    return draw_by_importance(weighted).select(
        "doc_id", *[F.col(c).cast("long") for c in ("n_features", "weight", "score", "rank")])


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules of its language."""
    measured = with_measures(_table(spark, folder, "documents"))
    measured = checkpointed(measured.drop("text", "source", "n_chars"))  # texts are read once
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    cutoffs = fit_cutoffs(measured.where(~basic_failure()).join(good, "doc_id", "left_semi"), "lang")
    return judge(measured, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def repeated_run_digests(documents: DataFrame) -> DataFrame:
    """Number of repeated runs of every document, the longest one, and digests of all runs and of the collapsed text."""
    prepare_python(documents.sparkSession)
    found = with_repeated_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
                         F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", (-F.col("longest.col2")).alias("start"), F.col("longest.length"),
                        (-F.col("longest.col3")).alias("period"),
                        F.expr("longest.length * 1000 div -longest.col3").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
