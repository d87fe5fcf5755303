"""Toxicity by the nearest labelled examples.

A document is compared with labelled examples by the cosine of their TF-IDF
vectors over all words of the examples.  A word also counts for more the larger
the share of toxic examples among those that hold it, so that an insult
outweighs the topic of a text.

The examples sit in an inverted index.  Words that few examples hold are read
from their postings.  For the most common words, the examples are cut into
blocks with the largest weight of each word in each block.  These and
the vectors' lengths give an upper bound for every example, so a search completes only the examples that can be
among the nearest, and finds exactly those.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.calibration import fit_sigmoid, sigmoid
from claimscope.llm.samples import labelled_sample
from claimscope.llm.text import word_hashes

BLOCK = 64
POSTING = np.dtype([("example", np.int32), ("weight", np.float32)])  # side by side, since both are always read
COMMON = 128  # words that are searched by their block bounds


def _distinct(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words in order, and how often each occurs."""
    words = np.sort(words)
    first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1]))) if len(words) else np.empty(0, np.int64)
    return words[first], np.diff(np.append(first, len(words)))


@dataclass
class Vocabulary:
    """Sorted word hashes and the weight of each word."""

    words: np.ndarray
    importance: np.ndarray

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and unit-length weights of the vocabulary's words in a whole text."""
        return self.weigh(*self.counts(word_hashes(text)))

    def counts(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.words) or not len(words):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        words, count = _distinct(words)  # sorted, so that neighbours are looked up in the same corner
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        return at[known], count[known]

    def weigh(self, at: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = self.importance[at] * (1 + np.log(np.maximum(count, 1)))
        return at, weight / max(np.sqrt(weight @ weight), 1e-12)


@dataclass
class ExampleIndex:
    """Block-max inverted index of labelled examples with the vote's settings."""

    vocabulary: Vocabulary
    ids: np.ndarray
    toxic: np.ndarray
    neighbours: int = 15
    doubt: float = 0.1  # weight of a clean vote that every search gets
    curve: tuple[float, float] = (1.0, 0.0)
    postings: np.ndarray = field(default=None, repr=False)
    starts: np.ndarray = field(default=None, repr=False)  # by word
    column: np.ndarray = field(default=None, repr=False)  # a word's place among the common ones, or -1
    common: np.ndarray = field(default=None, repr=False)  # weights by example and common word
    lengths: np.ndarray = field(default=None, repr=False)  # of each example's vector of common words
    largest: np.ndarray = field(default=None, repr=False)  # by common word and block

    @classmethod
    def build(cls, vocabulary: Vocabulary, ids, toxic, vectors, **settings) -> "ExampleIndex":
        """``vectors`` holds a pair of positions and weights for each example."""
        # examples with the same heaviest words stand together, which keeps the block bounds tight
        order = sorted(range(len(ids)), key=lambda i: (vectors[i][0][np.argsort(-vectors[i][1], kind="stable")[:8]].tolist(), i))
        index = cls(vocabulary, np.asarray(ids)[order], np.asarray(toxic)[order], **settings)
        size = len(vocabulary.words)
        word = np.concatenate([np.empty(0, np.int32)] + [vectors[i][0].astype(np.int32) for i in order])
        example = np.repeat(np.arange(len(order), dtype=np.int32), [len(vectors[i][0]) for i in order])
        # single precision halves what a search reads; sums are taken in double precision
        weight = np.concatenate([np.empty(0)] + [vectors[i][1] for i in order], dtype=np.float32, casting="same_kind")
        held = np.bincount(word, minlength=size)
        top = np.argsort(-held, kind="stable")[:COMMON]
        index.column = np.full(size, -1, np.int32)
        index.column[top] = np.arange(len(top))
        place = index.column[word]
        often = place >= 0
        index.common = np.zeros((len(order), len(top)), np.float32)
        index.common[example[often], place[often]] = weight[often]
        index.lengths = np.sqrt(np.bincount(example[often], weight[often] ** 2, minlength=len(order)))
        index.largest = np.zeros((len(top), -(-len(order) // BLOCK)))
        for block in range(index.largest.shape[1]):
            index.largest[:, block] = index.common[block * BLOCK:(block + 1) * BLOCK].max(axis=0)
        word, example, weight = word[~often], example[~often], weight[~often]
        by = np.argsort(word, kind="stable")
        postings = np.empty(len(by), POSTING)
        postings["example"], postings["weight"] = example[by], weight[by]
        index.postings = postings.view(np.int64)  # plain numbers are joined faster than pairs
        held[top] = 0
        index.starts = np.concatenate(([0], np.cumsum(held)))
        return index

    def nearest(self, at: np.ndarray, weight: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples with a cosine above 0, nearest first, ties in index order; ``but`` is left out."""
        if not len(at) or not len(self.ids):
            return np.empty(0, np.int64), np.empty(0)
        column = self.column[at]
        often = column >= 0
        score = self._read(at[~often], weight[~often])
        column, weight = column[often], weight[often]
        common = np.zeros(self.common.shape[1])
        common[column] = weight
        bound = np.repeat(np.einsum("w,wb->b", weight, self.largest[column]), BLOCK)[:len(score)]
        np.minimum(bound, np.sqrt(weight @ weight) * self.lengths, out=bound)
        bound += score
        if but >= 0:
            bound[but] = 0

        def complete(examples: np.ndarray) -> np.ndarray:
            return score[examples] + np.einsum("ew,w->e", self.common[examples], common)

        # the examples above the highest block peaks give a cosine that the nearest must reach
        peaks = np.maximum.reduceat(bound, np.arange(0, len(bound), BLOCK))
        first = min(4 * self.neighbours, len(peaks))
        likely = np.flatnonzero((bound > 0) & (bound >= np.partition(peaks, -first)[-first]))
        least = 0.0
        if len(likely) >= self.neighbours:
            least = np.partition(complete(likely), -self.neighbours)[-self.neighbours]
        near = np.flatnonzero((bound > 0) & (bound >= least - 1e-11))
        best = complete(near)
        near, best = near[best > 0], best[best > 0]
        keep = np.lexsort((near, -np.round(best, 12)))[:self.neighbours]
        return near[keep], np.minimum(best[keep], 1.0)

    def _read(self, at: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """What the less common words add to the cosine of every example."""
        start, end = self.starts[at], self.starts[at + 1]
        parts = [self.postings[a:b] for a, b in zip(start.tolist(), end.tolist()) if a < b]
        if not parts:
            return np.zeros(len(self.ids))
        found = np.concatenate(parts).view(POSTING)
        pull = np.repeat(weight, end - start)
        pull *= found["weight"]
        return np.bincount(found["example"], pull, minlength=len(self.ids))

    def vote(self, near: np.ndarray, cosine: np.ndarray) -> float:
        """Share of toxic examples, each weighted by the square of its cosine."""
        pull = cosine ** 2
        return float(pull @ self.toxic[near] / (pull.sum() + self.doubt))


def _toxic_share(held: np.ndarray, held_toxic: np.ndarray, average: float, prior: float = 10.0) -> np.ndarray:
    """Share of toxic examples among each word's holders, as if ``prior`` more of the average kind held it."""
    return (held_toxic + prior * average) / (held + prior)


def _document_counts(documents: DataFrame, words: np.ndarray, text_col: str) -> tuple[np.ndarray, int]:
    """In how many of all documents each word occurs, and the number of documents."""
    vocabulary = Vocabulary(words, np.ones(len(words)))

    def count(batches):
        total = np.zeros(len(words) + 1, np.int64)  # the last counts documents
        for batch in batches:
            for start in range(0, len(batch), 64):  # words of many texts in one order are looked up faster
                held = [_distinct(word_hashes(text))[0] for text in batch["text"].iloc[start:start + 64]]
                at, texts = vocabulary.counts(np.concatenate(held))
                total[at] += texts
            total[-1] += len(batch)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"word": at, "n": total[at]})

    sums = (documents.select(F.col(text_col).alias("text")).mapInPandas(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    total = np.zeros(len(words) + 1, np.int64)
    total[sums["word"]] = sums["n"]
    return total[:-1], int(total[-1])


def fit_example_index(documents: DataFrame, labels: DataFrame, corpus: DataFrame, label: str = "toxic",
                      max_examples: int = 16000, id_col: str = "doc_id", text_col: str = "text") -> ExampleIndex:
    """Index at most ``max_examples`` labelled documents; word rarity comes from the whole ``corpus``.

    The probability curve is fitted to each example's vote by the other
    examples.  Without toxic examples every text gets the same low score.
    """
    def split(batches):
        for batch in batches:
            pairs = [_distinct(word_hashes(t)) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"],
                                "words": [w.view(np.int64) for w, _ in pairs],
                                "counts": [c.astype(np.int32) for _, c in pairs]})

    sample = labelled_sample(documents, labels, label, max_examples, id_col, text_col)
    found = sample.mapInPandas(split, f"id {dict(sample.dtypes)['id']}, label int, words array<long>, counts array<int>")
    found = found.toArrow().to_pandas().sort_values("id", ignore_index=True)
    toxic = (found["label"] == 1).to_numpy().astype(float)
    lengths = found["words"].str.len().to_numpy(np.int64)
    # the driver holds every word of the sample, so each array goes as soon as it is used up
    counts = np.concatenate([np.empty(0, np.int32), *found.pop("counts")], dtype=np.int32)
    place = np.concatenate([np.empty(0, np.int64), *found.pop("words")]).view(np.uint64)
    words = np.unique(place)
    place = np.searchsorted(words, place).astype(np.int32)
    holders, documents_in_all = _document_counts(corpus, words, text_col)
    share = _toxic_share(np.bincount(place, minlength=len(words)), np.bincount(place, np.repeat(toxic, lengths), minlength=len(words)),
                         toxic.mean() if len(toxic) else 0.0)
    vocabulary = Vocabulary(words, (np.log((documents_in_all + 1) / (holders + 1)) + 1e-3) * share)
    ends = np.cumsum(lengths)[:-1]
    vectors = [(at, vocabulary.weigh(at, count)[1].astype(np.float32))
               for at, count in zip(np.split(place, ends), np.split(counts, ends))]
    holds = [i for i, (at, _) in enumerate(vectors) if len(at)]
    index = ExampleIndex.build(vocabulary, found["id"].to_numpy()[holds], toxic[holds], [vectors[i] for i in holds])
    spot = {x: k for k, x in enumerate(index.ids)}
    votes = np.zeros(len(found))
    for i in holds:
        at, weight = vectors[i]
        votes[i] = index.vote(*index.nearest(at, weight.astype(float), but=spot[found["id"][i]]))
    index.curve = fit_sigmoid(votes, toxic) if len(found) else (1.0, 0.0)
    return index


def with_toxicity(documents: DataFrame, index: ExampleIndex, text_col: str = "text") -> DataFrame:
    """Add ``score`` (probability of toxicity) and ``evidence`` (ids of the nearest toxic examples).

    Null and empty texts, and texts without any of the index's words, get the
    score of an empty vote.  Columns of these names are replaced.
    """
    id_type = "string" if index.ids.dtype == object else "long"

    @F.pandas_udf(f"score double, evidence array<{id_type}>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        votes, evidence = [], []
        copy_of, distinct = pd.factorize(texts.fillna(""))  # copies in a batch are judged once
        for text in distinct:
            near, cosine = index.nearest(*index.vocabulary.vector(text))
            votes.append(index.vote(near, cosine))
            evidence.append(index.ids[near[index.toxic[near] == 1][:3]])
        scores = sigmoid(np.array(votes), index.curve)
        return pd.DataFrame({"score": scores[copy_of], "evidence": [evidence[i] for i in copy_of]})

    # without this, Spark runs it a second time for a filter on its result
    judge = judge.asNondeterministic()
    judged = documents.withColumn("__judged", judge(F.col(text_col)))
    return (judged.withColumn("score", F.col("__judged.score"))
            .withColumn("evidence", F.col("__judged.evidence")).drop("__judged"))
