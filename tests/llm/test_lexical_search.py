import math
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from storelens.llm import lexical_search
from storelens.llm.lexical_search import RANKED_DOCUMENTS_SQL, ItemBlock, rank_documents, rank_documents_for_benchmark


def brute_force(items, docs, top=20):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(k, Counter(split(t))) for k, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(term for _, c in counted for term in c)
    rows = []
    for item, text in items:
        scores = []
        for (doc, c), size in zip(counted, sizes, strict=True):
            m = 75 + 25 * size * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text) if t in c)
            scores += [(-score, doc is None, doc)] if score else []
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranks_equal_the_sql(spark, data_dir, folder):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, folder, table)}.parquet')")
    want = sorted(con.execute(RANKED_DOCUMENTS_SQL).fetchall())
    assert want and sorted(map(tuple, rank_documents_for_benchmark(spark, os.path.join(data_dir, folder)).collect())) == want


def test_odd_rows_ties_and_blocks_of_items(spark, monkeypatch):
    docs = [(k, f"red shirt {'blue' * (k % 3)} Ärmel") for k in range(60)]
    docs += [(None, "red shirt"), (7, "red shirt"), (7, "red shirt"), (100, None), (101, ""), (102, "... !"), (103, "red " * 30_000), (104, "x" * 50_000)]
    items = [(1, "RED shirt"), (2, None), (3, "nothing here"), (4, "blue ärmel Ärmel"), (5, "red " * 5000), (6, "x" * 50_000), (None, "blue")]
    df = spark.createDataFrame([(k, t, 1, 2) for k, t in docs], "doc_id long, text string, score int, terms int").repartition(5)
    wanted = spark.createDataFrame([(k, t, 1) for k, t in items], "item_id long, text string, rank int")
    order = lambda rows: sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    want = order(brute_force([i for i in items if i[0]], docs) + brute_force([(0, "blue")], docs))
    want = order([(k or None, *rest) for k, *rest in want])
    assert order(rank_documents(wanted, df).collect()) == want
    monkeypatch.setattr(lexical_search, "BLOCK_CHARACTERS", 30_000)
    monkeypatch.setattr(lexical_search, "TILE_DOCS", 7)
    assert order(rank_documents(wanted, df).collect()) == want


def test_tiles_add_up_to_the_whole_product():
    rng = np.random.default_rng(3)
    weights, impacts = rng.integers(0, 50_000, (600, 2500)), rng.integers(0, 10**6, (2500, 40))
    rows, columns = np.nonzero(weights)
    block = ItemBlock(rows, columns, weights[rows, columns], 600)
    terms, docs = np.nonzero(impacts)
    found = [block.scores(first, docs, terms, impacts[terms, docs], 40) for first in (0, 512)]
    assert (np.vstack(found) == weights @ impacts).all()


def test_products_stay_exact_beyond_float_precision():
    weights = np.array([2**40 + 1, 2**45 + 3, 5], np.int64)
    block = ItemBlock(np.array([0, 0, 1]), np.array([0, 1500, 1]), weights, 2)
    scores = block.scores(0, np.array([0, 0, 1]), np.array([0, 1500, 1]), np.array([999_999, 1, 7]), 2)
    assert scores.tolist() == [[(2**40 + 1) * 999_999 + 2**45 + 3, 0], [0, 35]]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "id long, text string")
    assert rank_documents(items, docs).collect() == []
    assert rank_documents(some.withColumnRenamed("id", "item_id"), docs).collect() == []
    assert rank_documents(items, some.withColumnRenamed("id", "doc_id")).collect() == []
