"""Language, quality and toxicity on small texts made up for the tests."""

import random

import numpy as np
import pytest

from claimscope.llm.language import fit_language_profiles, letter_grams, with_language
from claimscope.llm.quality import fit_quality_model, quality_features, with_quality
from claimscope.llm.text import shingle_hashes, word_hashes
from claimscope.llm.toxicity import ExampleIndex, Vocabulary, fit_example_index, with_toxicity

WORDS = {"en": "the of and to in is that for with was this from have they which one would there their what".split(),
         "de": "der die und das nicht von sie ist des sich mit dem dass er es ein ich auf eine auch".split()}
LABELS = "doc_id long, quality int, toxic int"


def _texts(lang, count, seed, extra=(), length=40):
    draw = random.Random(seed)
    return [" ".join(draw.choice(extra) if extra and draw.random() < 0.15 else draw.choice(WORDS[lang])
                     for _ in range(length)) for _ in range(count)]


def test_words_ignore_case_and_punctuation():
    assert (word_hashes("One, two; THREE") == word_hashes("one two three")).all()
    assert len(word_hashes(None)) == len(word_hashes("?! ")) == 0
    assert len(set(word_hashes("a b ab ba aa bb a").tolist())) == 6


def test_punctuation_and_spaces_of_any_script_separate_words():
    plain = word_hashes("un idiot dit on à 東京 हिन्दी").tolist()
    assert word_hashes("un «idiot»\u00a0dit—on… à\u3000東京。‘हिन्दी’").tolist() == plain and len(plain) == 7


def test_shingles_are_distinct_word_runs():
    assert len(shingle_hashes("a b c d e f g")) == 3
    assert len(shingle_hashes("a b")) == 1
    assert len(shingle_hashes("a " * 100)) == 1
    assert (shingle_hashes("x a b c d e")[:, None] == shingle_hashes("a b c d e y")).sum() == 1


def test_language_of_held_out_texts(corpus):
    rows = [(i, t, lang) for lang in WORDS for i, t in enumerate(_texts(lang, 60, len(lang) + ord(lang[0])))]
    learned = corpus.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = fit_language_profiles(learned)
    new = corpus.createDataFrame([(t, lang) for lang in WORDS for t in _texts(lang, 50, 99)], "text string, lang string")
    found = with_language(new, profiles).collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in found)


def test_language_of_odd_rows(odd_documents, no_documents):
    profiles = fit_language_profiles(odd_documents)
    found = with_language(odd_documents, profiles)
    assert found.columns.count("score") == 1
    by_id = {r.doc_id: r for r in found.collect()}
    assert [by_id[i].lang_pred for i in (1, 2, 3, 7)] == ["und"] * 4
    assert by_id[4].lang_pred == "en" and by_id[9].lang_pred == "fr"
    assert found.count() == 10 and with_language(no_documents, profiles).count() == 0
    assert {r.lang_pred for r in with_language(odd_documents, fit_language_profiles(no_documents)).collect()} == {"und"}


def test_letter_grams_pad_words():
    assert len(letter_grams("ab, c")) == 3 + 5 + 3  # letters, pairs with a space at the ends, triples around a letter
    assert len(letter_grams("12 ?")) == 0


@pytest.fixture(scope="module")
def labelled(corpus):
    texts, rows = [], []
    for i, text in enumerate(_texts("en", 300, 3)):
        bad, rude = i % 3 == 0, i % 5 == 0
        if rude:
            text = _texts("en", 1, i, ["grumpface", "dunderhead", "nitwit"])[0]
        if bad:
            text = " ".join(w + "$$$" for w in text.split())
        texts.append((i, text))
        rows.append((i, int(not bad), int(rude)))
    return corpus.createDataFrame(texts, "doc_id long, text string"), corpus.createDataFrame(rows, LABELS)


def test_quality_of_held_out_texts(labelled):
    documents, labels = labelled
    model = fit_quality_model(documents, labels.where("doc_id < 200"))
    found = with_quality(documents, model).join(labels, "doc_id").where("doc_id >= 200").collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in found)


def test_repetition_is_a_feature_whatever_the_words():
    def repeats(text):
        return set(quality_features(text)[quality_features(text) >= 256 + 65536].tolist())
    assert repeats("a a a a a a a") == repeats("zz zz zz zz zz zz zz") != repeats("a b c d e f g")


def test_toxicity_of_held_out_texts(labelled):
    documents, labels = labelled
    index = fit_example_index(documents, labels.where("doc_id < 200"), documents)
    found = with_toxicity(documents, index).join(labels, "doc_id").where("doc_id >= 200").collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in found)
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    assert all(set(r.evidence) <= toxic and (r.evidence or not r.toxic) for r in found)


def test_few_labels_are_enough_to_find_toxic_texts(labelled):
    documents, labels = labelled
    index = fit_example_index(documents, labels.where("doc_id < 30"), documents)
    found = with_toxicity(documents, index).join(labels, "doc_id").where("doc_id >= 200").collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in found)


def test_every_word_of_the_examples_counts(labelled):
    documents, labels = labelled
    index = fit_example_index(documents, labels, documents)
    words = {w for r in documents.collect() for w in word_hashes(r.text).tolist()}
    assert set(index.vocabulary.words.tolist()) == words and (index.vocabulary.importance > 0).all()


def test_search_with_rare_and_common_words_equals_a_full_scan():
    draw = np.random.default_rng(5)
    size, chance = 900, 1 / np.arange(1, 901)
    vocabulary = Vocabulary(np.arange(size, dtype=np.uint64), np.linspace(0.1, 3, size))
    vectors = [vocabulary.weigh(np.sort(draw.choice(size, 40, False, chance / chance.sum())), draw.integers(1, 4, 40))
               for _ in range(1000)]
    index = ExampleIndex.build(vocabulary, np.arange(1000), draw.integers(0, 2, 1000), vectors)
    dense = np.zeros((1000, size))
    for row, i in enumerate(index.ids):
        dense[row, vectors[i][0]] = vectors[i][1]
    for row in range(0, 1000, 20):
        cosine = np.round(dense @ dense[row], 12)
        cosine[row] = 0
        near, found = index.nearest(*vectors[index.ids[row]], but=row)
        assert near.tolist() == np.lexsort((np.arange(1000), -cosine))[:15].tolist()
        assert found == pytest.approx(cosine[near])


def test_index_search_equals_a_full_scan():
    draw = np.random.default_rng(4)
    vocabulary = Vocabulary(np.arange(40, dtype=np.uint64), np.ones(40))
    vectors = [vocabulary.weigh(np.sort(draw.choice(40, 6, False)), draw.integers(1, 4, 6)) for _ in range(700)]
    index = ExampleIndex.build(vocabulary, np.arange(700), draw.integers(0, 2, 700), vectors)
    dense = np.zeros((700, 40))
    for row, i in enumerate(index.ids):
        dense[row, vectors[i][0]] = vectors[i][1]
    for _ in range(50):
        at, weight = vocabulary.weigh(np.sort(draw.choice(40, 5, False)), np.ones(5))
        cosine = np.round(dense[:, at] @ weight, 12)
        near, found = index.nearest(at, weight)
        assert near.tolist() == np.lexsort((np.arange(700), -cosine))[:15].tolist()
        assert found == pytest.approx(cosine[near])


def test_classifiers_take_odd_rows(corpus, labelled, odd_documents, no_documents):
    labels = corpus.createDataFrame([(1, 1, 0), (4, 0, 1), (4, None, 1), (77, 1, 1), (5, 1, None)], LABELS)
    for documents, known in ((odd_documents, labels), (odd_documents, labels.limit(0)), (no_documents, labels)):
        scored = with_quality(odd_documents, fit_quality_model(documents, known))
        assert scored.count() == 10 and all(0 <= r.score <= 1 for r in scored.collect())
        scored = with_toxicity(odd_documents, fit_example_index(documents, known, documents))
        assert scored.count() == 10 and all(0 <= r.score <= 1 for r in scored.collect())
