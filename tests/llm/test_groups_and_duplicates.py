"""Similar texts and embeddings against brute force, on rows made up for the tests."""

import random

import numpy as np
import pytest

from claimscope.llm.embedding_duplicates import STEPS, near_duplicate_embeddings, nearest_lattice_points
from claimscope.llm.groups import compare_within_groups, connected_components, spanning_edges
from claimscope.llm.nearest_neighbours import nearest_neighbours
from claimscope.llm.similar_texts import fewest_matches, jaccard, similar_texts
from claimscope.llm.text import shingle_hashes
from corpus_pipeline import drop_near_duplicates


def components_of(ids, pairs):
    name = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_components_of_chains_stars_and_loops(corpus):
    pairs = [(i, i + 1) for i in range(20, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 9), (9, 3)]
    found = connected_components(corpus.createDataFrame(pairs, "a long, b long")).collect()
    expected = components_of({i for p in pairs for i in p} - {7}, pairs[:-3] + [(3, 9)])
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
    assert connected_components(corpus.createDataFrame([], "a long, b long")).count() == 0


def test_every_pair_of_a_group_meets_once(corpus):
    members = corpus.createDataFrame([(g, i) for g, n in ((1, 90), (2, 2), (3, 1)) for i in range(n)], "g long, i long")

    def pairs(left, right):
        import pandas as pd
        a = left["i"].tolist()
        met = [(x, y) for k, x in enumerate(a) for y in (a[k + 1:] if right is None else right["i"])]
        return pd.DataFrame([(int(left["g"].iat[0]), min(p), max(p)) for p in met], columns=["g", "a", "b"])

    every = sorted([(1, a, b) for a in range(90) for b in range(a + 1, 90)] + [(2, 0, 1)])
    schema = "g long, a long, b long"
    found = [tuple(r) for r in compare_within_groups(members, "g", "i", pairs, schema, block=16).collect()]
    assert sorted(found) == every

    def small_pairs(left, right):
        assert len(left) < 40 and (right is None or len(right) < 40)
        return pairs(left, right)

    found = compare_within_groups(members, "g", "i", small_pairs, schema, loads=members.selectExpr("*", "10 AS load"), most=100)
    assert sorted(map(tuple, found.collect())) == every


def test_spanning_edges_connect_what_links_connect():
    draw = np.random.default_rng(1)
    left, right = np.arange(50) * 3, np.arange(50) * 3
    rows, columns = draw.integers(0, 50, 40), draw.integers(0, 50, 40)
    edges = spanning_edges(left, right, rows, columns)
    links = list(zip(left[rows], right[columns]))
    nodes = {int(i) for p in links for i in p}
    assert components_of(nodes, edges.to_numpy().tolist()) == components_of(nodes, links)
    assert len(edges) < max(1, len(nodes))


def test_similar_texts_equal_brute_force(corpus):
    draw, texts = random.Random(8), []
    for group in range(40):
        words = [f"w{draw.randint(0, 5000)}" for _ in range(draw.choice([3, 60, 200]))]
        for _ in range(draw.choice([1, 2, 6])):
            copy = list(words)
            for _ in range(draw.choice([0, 0, 1, 3])):
                copy[draw.randrange(len(copy))] = f"new{draw.randint(0, 99)}"
            texts.append(" ".join(copy))
    texts += [None, "", "", "!!", texts[0]]
    sets = [set(shingle_hashes(t).tolist()) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(len(texts)) if i != j and sets[i] and sets[j]
             and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    name = components_of(range(len(texts)), links)
    found = similar_texts(corpus.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == name and len(found) == len(texts)
    assert all(r.n_links == sum(i == r.doc_id for i, _ in links) and r.kept == (r.doc_id == r.class_id) for r in found)


def test_similar_texts_take_odd_rows(odd_documents, no_documents):
    found = {r.doc_id: r for r in similar_texts(odd_documents).collect()}
    assert found[6].class_id == 5 and found[6].n_links == 2 and found[1].n_links == found[2].n_links == 0
    assert similar_texts(odd_documents).count() == 10 and similar_texts(no_documents).count() == 0


def test_null_ids_among_copies(corpus):
    copied, near, alone = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(3, copied), (None, copied), (5, copied), (2 ** 60 + 1, copied + " more"), (None, near), (None, near),
            (None, near + " more"), (None, alone), (None, None)]
    found = similar_texts(corpus.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    first = [r for r in found if r.class_id == 3]
    assert sorted(r.doc_id or 0 for r in first) == [0, 3, 5, 2 ** 60 + 1]
    assert all(r.n_links == 3 and r.kept == (r.doc_id == 3) for r in first)
    nameless = [r for r in found if r.class_id is None]
    assert sorted(r.n_links for r in nameless) == [0, 0, 2, 2, 2]
    assert len({r.row_key for r in nameless if r.kept}) == 3  # one of the near copies and the two lone rows


def test_the_corpus_keeps_one_document_of_a_class_with_null_ids(corpus):
    copied, alone = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    rows = [(3, copied), (None, copied), (5, copied), (None, alone), (None, alone)]
    kept = drop_near_duplicates(corpus, corpus.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, alone), (3, copied)]


def test_different_texts_that_share_an_id(corpus):
    first, second = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    rows = [(7, first), (7, second), (8, first + " more"), (9, second + " more"), (7, first + " and more")]
    found = similar_texts(corpus.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_links) for r in found) == [(7, 1), (7, 2), (7, 2), (8, 2), (9, 1)]
    assert sum(r.kept for r in found) == 2


def test_pruning_keeps_pairs_at_the_threshold():
    needed = fewest_matches(0.8, 1e-4)
    match = np.random.default_rng(0).random((20000, 192)) < 0.8 + 0.2 / 256
    dropped = np.zeros(20000, bool)
    for step, fewest in enumerate(needed):
        dropped |= match[:, :32 * (step + 1)].sum(axis=1) < fewest
    assert dropped.mean() < 0.002 and needed[-1] > 100


def test_jaccard_is_exact():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 9000, n).astype(np.uint64)) for n in (1, 5, 4000, 6000, 6000)]
    found = jaccard(sets, sets[1:])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[1:]):
            assert found[i, j] == pytest.approx(len(np.intersect1d(a, b)) / len(np.union1d(a, b)), abs=1e-6)


def test_lattice_points_are_the_nearest():
    points = np.random.default_rng(2).standard_normal((300, 8)) * 2
    doubled = nearest_lattice_points(points)
    whole = (doubled % 2 == 0).all(axis=1)
    assert (whole | (doubled % 2 != 0).all(axis=1)).all() and (doubled.sum(axis=1) % 4 == 0).all()
    own = ((2 * points - doubled) ** 2).sum(axis=1)
    around = ((2 * points[:, None] - doubled[:, None] - STEPS) ** 2).sum(axis=2)
    assert len(STEPS) == 240 and (own <= around.min(axis=1) + 1e-9).all()


EMBEDDING = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(corpus):
    """Clusters of near copies, equal copies, lone vectors and vectors without a direction."""
    draw, rows = np.random.default_rng(6), []
    for _ in range(60):
        center = draw.standard_normal(32)
        for _ in range(draw.integers(1, 7)):
            rows.append((center + draw.standard_normal(32) * draw.choice([0, 0.1, 0.3])).tolist())
    rows += [rows[0]] * 30 + [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32]
    return corpus.createDataFrame([(i, r, 0) for i, r in enumerate(rows)], EMBEDDING)


def _usable(frame):
    rows = [(r.vec_id, np.array(r.embedding, np.float32).astype(float)) for r in frame.collect() if r.embedding]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and v.any()]
    return np.array([i for i, _ in rows]), np.stack([v for _, v in rows])


def test_embedding_links_equal_brute_force(vectors):
    ids, x = _usable(vectors)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = [(int(ids[i]), int(ids[j])) for i, j in np.argwhere(unit @ unit.T >= 0.9) if i != j]
    found = near_duplicate_embeddings(vectors).collect()
    name = components_of([r.vec_id for r in found], links)
    assert {r.vec_id: r.component_id for r in found} == name and len(found) == vectors.count()
    assert all(r.n_links == sum(i == r.vec_id for i, _ in links) for r in found)


def test_vectors_of_other_lengths_hide_no_links(corpus):
    draw = np.random.default_rng(9)
    rows = [(i, draw.standard_normal(8 if i % 3 else 12).tolist(), 0) for i in range(40)]
    rows += [(i + 100, [2.0 * x + 0.001 for x in r], 0) for i, r, _ in rows]
    # at this scale all vectors of one length lie in one cell
    found = near_duplicate_embeddings(corpus.createDataFrame(rows, EMBEDDING), threshold=0.999, scale=1e-6).collect()
    assert all(r.n_links == 1 and r.component_id == r.vec_id % 100 for r in found)


def test_neighbours_equal_brute_force(vectors):
    ids, x = _usable(vectors)
    found = nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), leaf_rows=20, block_rows=50)
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(by_query) == {i for i in ids.tolist() if i % 10 == 0}
    right = 0
    for query, near in by_query.items():
        far = np.sqrt(((x - x[ids == query]) ** 2).sum(axis=1))
        far[ids == query] = np.inf
        best = np.lexsort((ids, far))[:10]
        right += len(set(ids[best].tolist()) & {i for i, _ in near})
        assert all(score == far[ids == i][0] for i, score in near) and near == sorted(near, key=lambda n: (n[1], n[0]))
    assert right >= 0.9 * 10 * len(by_query)


def test_neighbours_have_the_length_of_the_query(corpus):
    draw = np.random.default_rng(4)
    rows = [(i, draw.standard_normal(8 if i % 3 else 12).tolist(), 0) for i in range(40)]
    frame = corpus.createDataFrame(rows, EMBEDDING)
    found = nearest_neighbours(frame, frame, k=5).collect()
    assert len(found) == 5 * len(rows)
    for i, vector, _ in rows:
        far = sorted((np.sqrt(((np.array(v) - np.array(vector)) ** 2).sum()), j)
                     for j, v, _ in rows if j != i and len(v) == len(vector))
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == i] == [j for _, j in far[:5]]


def test_embedding_jobs_take_empty_tables(vectors):
    none = vectors.limit(0)
    assert near_duplicate_embeddings(none).count() == 0
    assert nearest_neighbours(none, none).count() == nearest_neighbours(vectors, none).count() == 0
    assert nearest_neighbours(none, vectors).count() == 0
