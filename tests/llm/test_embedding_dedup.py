import numpy as np
import pytest

from storelens.llm import embedding_dedup
from storelens.llm.embedding_dedup import near_duplicates


def plain(vectors, similarity=0.9):
    """All pairs by cosine in double precision."""
    good = [k for k, v in vectors.items() if v and None not in v and np.isfinite(v).all() and np.any(v)]
    x = np.array([vectors[k] for k in good], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= similarity
    out = {k: (0, k) for k in vectors}
    left = set(range(len(good)))
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            k = todo.pop()
            group.add(k)
            new = {j for j in np.flatnonzero(near[k]).tolist() if j in left}
            left -= new
            todo += new
        for k in group:
            out[good[k]] = (int(near[k].sum()) - 1, min(good[j] for j in group))
    return out


@pytest.mark.parametrize("cell_rows, block_rows", [(20_000, 4096), (60, 50)])
def test_equals_all_pairs(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 8))
    rows = np.concatenate([base, *[base + rng.normal(size=base.shape) * s for s in (0.1, 0.3, 0.5)], np.repeat(base[:1], 70, 0)])
    vectors = {k: v.astype("f4").tolist() for k, v in enumerate(rows)}
    nan, inf = float("nan"), float("inf")
    vectors |= {900: None, 901: [], 902: [0.0] * 8, 903: [1.0, None, *[0.0] * 6], 904: [nan] * 8, 905: [inf] * 8}
    df = spark.createDataFrame([(k, v, 1, 1) for k, v in vectors.items()], "vec_id long, embedding array<float>, node int, cell int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(df).collect()}
    assert found == plain(vectors)


def test_blocks_without_any_link(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 3)
    df = spark.createDataFrame([(k, [float(j == k) for j in range(12)]) for k in range(12)], "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in near_duplicates(df).collect()} == {(k, 0, k, True) for k in range(12)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_huge_and_tiny_vectors_link_by_direction(spark):
    df = spark.createDataFrame([(1, [1e200, 2e200]), (2, [1e-200, 2e-200]), (3, [1.0, 2.0]), (4, [-1e200, 2e200])], "vec_id long, embedding array<double>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(df).collect()} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4)}


def test_rows_sent_grow_with_the_blocks_and_not_with_their_square(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 50)
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 100)
    sent = spark.sparkContext.accumulator(0)
    unit = embedding_dedup._unit

    def counted(vectors):
        sent.add(len(vectors))
        return unit(vectors)

    monkeypatch.setattr(embedding_dedup, "_unit", counted)
    rng = np.random.default_rng(5)
    vectors = {k: v.tolist() for k, v in enumerate(rng.normal(size=(400, 64)))}  # no clusters: every cell may hold partners
    found = near_duplicates(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == plain(vectors)
    assert sent.value < 400 * 20
