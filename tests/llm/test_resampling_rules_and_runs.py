"""Importance resampling, quality rules and repeated runs against plain versions of them."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from claimscope.llm.jobs import repeated_run_digests
from claimscope.llm.quality_rules import RULES, basic_failure, fit_cutoffs, judge, most_rejections, with_measures
from claimscope.llm.repeated_runs import find_runs, with_repeated_runs
from claimscope.llm.target_resampling import draw_by_importance, fit_gains, with_importance

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_runs(codes, least):
    found = {}
    for period in range(1, len(codes) // 2 + 1):
        at = 0
        while at + period < len(codes):
            end = at
            while end + period < len(codes) and codes[end] == codes[end + period]:
                end += 1
            if end + period - at >= max(least, 2 * period) and end > at:
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def test_runs_equal_a_plain_search():
    draw = random.Random(3)
    for _ in range(3000):
        codes = [draw.randrange(draw.randint(1, 4)) for _ in range(draw.randint(0, 40))]
        least = draw.choice([2, 5, 12])
        start, length, period = find_runs(np.array(codes, np.int64), least)
        assert list(zip(start.tolist(), period.tolist(), length.tolist())) == plain_runs(codes, least), codes


def test_runs_and_collapsed_texts(corpus):
    texts = ["a b c " * 5 + "d", "x\t" * 13, "one two three", "a b c " * 5 + "e f", "x " * 11, ""]
    rows = with_repeated_runs(corpus.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert got == {0: ([(0, 15, 3)], "a b c d"), 1: ([(0, 13, 1)], "x"), 2: ([], "one two three"),
                   3: ([(0, 15, 3)], "a b c e f"), 4: ([], "x " * 10 + "x"), 5: ([], "")}


def test_run_digests_describe_the_longest_run(corpus):
    text = "p " + "a b " * 7 + "q r " + "c d e " * 4 + "s " + "f g h i " * 4
    row = repeated_run_digests(corpus.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    runs = "1,14,2\n17,12,3\n30,16,4\n"
    assert tuple(row[0]) == (1, 3, 30, 16, 4, 4000, hashlib.sha256(runs.encode()).hexdigest(),
                             hashlib.sha256(b"p a b q r c d e s f g h i").hexdigest())
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row[1]) == (2, 0, None, None, None, None, empty, empty)


def features(text, width):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + w]) for w in range(1, width + 1) for i in range(len(words) - w + 1)]


@pytest.mark.parametrize("width", [1, 3])
def test_draw_equals_a_plain_version(corpus, width):
    draw, buckets = random.Random(8), 50
    words = ["Alpha", "beta", "Été", "x1", "7", "Ünder", "gamma"]
    texts = ["; ".join(draw.choices(words, k=draw.randint(0, 12))) for _ in range(300)] + [None, "", "?! ..."]
    target = [" ".join(draw.choices(words[:3], k=9)) for _ in range(20)] + [None]
    documents = corpus.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    gains = fit_gains(documents, corpus.createDataFrame([(t,) for t in target], "text string"), width, buckets)

    corpus_counts, target_counts = (collections.Counter(
        zlib.crc32(f.encode()) % buckets for t in texts_of for f in features(t, width)[1]) for texts_of in (texts, target))
    size, wanted = sum(corpus_counts.values()), sum(target_counts.values())
    assert gains.tolist() == [math.floor(1000 * math.log((target_counts[b] + 1) * (size + buckets)
                                                         / ((corpus_counts[b] + 1) * (wanted + buckets)))) for b in range(buckets)]
    expected = {}
    for i, text in enumerate(texts):
        held, found = features(text, width)
        weight = sum(int(gains[zlib.crc32(f.encode()) % buckets]) for f in found) // max(len(found), 1)
        chance = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = [len(held), len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    able = sorted((-e[3], i) for i, e in expected.items() if e[0] >= 5)
    for place, (_, i) in enumerate(able[:30 * len(able) // 100]):
        expected[i][4] = place + 1
    rows = draw_by_importance(with_importance(documents, gains, width), percent=30, least_words=5).collect()
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r["rank"]] for r in rows} == expected


def test_measures_equal_a_plain_version(corpus):
    draw = random.Random(4)
    pieces = ["a", "b", "cc", "É", "#", "<p>", "\n", "\n", "\t", "  ", "!", "\x0b", "漢字", " "]
    texts = [None, ""] + [" ".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(400)]
    rows = with_measures(corpus.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_lines, row.n_dup_lines, row.n_repeat_words, row.n_capitals) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(repeated), len(re.findall("[A-Z]", text))), text


def test_allowed_rejections_follow_the_exact_binomial():
    def chance(n, k, p):
        return sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))

    for n in (1, 50, 400, 900):
        for share, risk in ((0.01, 0.01), (0.1, 0.001), (0.3, 0.05)):
            most = most_rejections(n, share, risk)
            assert (most == -1 or chance(n, most, share) <= risk) and chance(n, most + 1, share) > risk
    assert 9_000_000 < most_rejections(10**9, 0.01, 0.001) < 10_000_000


def test_cutoffs_reject_few_good_documents_in_every_stratum(corpus):
    draw = np.random.default_rng(6)

    def rows(n, lang, symbols):
        return [(int(w), int(w * 5), int(s), 10, 0, 0, int(w // 9), int(w // 4), lang)
                for w, s in zip(draw.integers(50, 500, n), draw.poisson(symbols, n))]

    schema = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, " \
             "n_capitals long, n_marks long, lang string"
    good = corpus.createDataFrame(rows(3000, "en", 3) + rows(3000, None, 30) + rows(40, "fr", 3), schema)
    cutoffs = fit_cutoffs(good, "lang")
    found = {r.stratum: r.cutoffs for r in cutoffs.collect()}
    assert set(found) == {"en", None} and set(found["en"]) == set(RULES)  # 40 documents prove nothing
    assert found["en"]["symbols"] < found[None]["symbols"]
    fresh = corpus.createDataFrame(rows(3000, "en", 3) + rows(3000, None, 30) + rows(500, "fr", 900), schema)
    kept = {r.lang: r["avg(kept)"] for r in judge(fresh, cutoffs, "lang").selectExpr("lang", "int(kept) kept").groupBy("lang").avg("kept").collect()}
    assert kept["en"] > 0.95 and kept[None] > 0.95 and kept["fr"] == 1
    junk = judge(corpus.createDataFrame(rows(50, "en", 900), schema), cutoffs, "lang").collect()
    assert all(not r.kept and "symbols" in r.failed_rules for r in junk)


def test_odd_rows(corpus, odd_documents, no_documents):
    """Null, empty, very long, repeated rows and clashing columns: every row comes back once."""
    runs = with_repeated_runs(odd_documents).collect()
    assert len(runs) == 10 and {r.doc_id: [tuple(x) for x in r.runs] for r in runs}[4] == [(0, 40000, 10)]
    assert with_repeated_runs(no_documents).count() == 0
    gains = fit_gains(odd_documents, no_documents)
    drawn = draw_by_importance(with_importance(odd_documents, gains), percent=100).collect()
    assert len(drawn) == 10 and [r.doc_id for r in drawn if r["rank"]] == [4]
    assert draw_by_importance(with_importance(no_documents, gains)).count() == 0
    measured = with_measures(odd_documents)
    judged = judge(measured, fit_cutoffs(measured.where(~basic_failure()), "lang"), "lang").collect()
    assert len(judged) == 10 and not any(r.kept for r in judged)
    assert judge(with_measures(no_documents), fit_cutoffs(with_measures(no_documents), "lang"), "lang").count() == 0
