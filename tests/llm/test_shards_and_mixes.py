from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from claimscope.llm.mixing import mix_sources, tempered_weights
from claimscope.llm.sharding import shard_by_size


def check_slots(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        assert 0 <= r.shard < shards and r.size == len((r.text or "").encode()) + 16
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_even_though_one_text_holds_a_third(corpus):
    documents = corpus.range(9000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "the same text each time").otherwise(
            F.repeat(F.concat(F.col("id").cast("string"), F.lit(" ")), (F.col("id") % 11).cast("int"))).alias("text"))
    rows = shard_by_size(documents, 8).collect()
    check_slots(rows, 8)
    load = Counter()
    for r in rows:
        load[r.shard] += r.size
    assert len(rows) == 9000 and max(load.values()) < 1.02 * min(load.values())


def test_shards_take_odd_rows(odd_documents, no_documents):
    rows = shard_by_size(odd_documents, 3).collect()
    check_slots(rows, 3)
    assert len(rows) == 10 and shard_by_size(no_documents, 3).count() == 0


def test_mix_meets_its_weights(corpus):
    documents = corpus.range(30000).select(
        F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
        F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 > 1, "large").alias("source"))
    weights = corpus.createDataFrame([("small", 2.0), ("large", 1.0), (None, 1.0), ("absent", 0.0)], "source string, weight double")
    mixed = mix_sources(documents, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(15000, rel=0.05)
    assert counts["large"] == pytest.approx(7500, rel=0.05) and counts[None] == pytest.approx(7500, rel=0.05)
    copies = Counter(r.doc_id for r in mixed.where("source = 'small'").collect())
    # the mean is 5, so a Poisson count is 0 in 0.7 % and above 9 in 3.2 % of cases
    assert 1 - len(copies) / 3000 == pytest.approx(0.0067, abs=0.006)
    assert sum(n > 9 for n in copies.values()) / 3000 == pytest.approx(0.032, abs=0.012)
    assert mixed.collect() == mix_sources(documents, weights).collect()


def test_mix_takes_odd_rows(odd_documents, no_documents):
    mixed = mix_sources(odd_documents, tempered_weights(odd_documents), volume=3.0)
    assert mixed.columns == odd_documents.columns and mixed.count() >= 0
    assert {r.doc_id for r in mixed.collect()} <= set(range(1, 10))
    assert mix_sources(no_documents, tempered_weights(no_documents)).count() == 0
