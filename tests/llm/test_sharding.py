import zlib

import numpy as np

from storelens.llm.sharding import place, shard_documents
from storelens.sources.tables import load_table


def check(rows, texts, shards=8):
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
    by_shard = [[r for r in rows if r.shard == k] for k in range(shards)]
    for own in by_shard:
        assert sorted(r.slot for r in own) == list(range(len(own)))
    return np.array([[sum(r.size for r in own), sum(r.tokens for r in own), len(own)] for own in by_shard], float)


def test_documents_are_balanced_in_all_measures(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    texts = {r.doc_id: r.text for r in load_table(spark, folder, "documents").collect()}
    rows = shard_documents(spark, folder).collect()
    loads = check(rows, texts)
    spread = loads.max(0) / loads.min(0)
    assert spread[0] < 1.01 and spread[1] < 1.03 and spread[2] < 1.1
    homes = {}
    for r in rows:
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert all(len(found) == 1 for found in homes.values())


def test_hot_and_odd_texts(spark, tmp_path):
    texts = {k: "the same text " * 9 if k % 3 == 0 else f"text {k} " * (k % 17) for k in range(3000)} | {3000: None, 3001: "x" * 20_000, 3002: ""}
    spark.createDataFrame([(k, t, 1, 2) for k, t in texts.items()], "doc_id long, text string, shard int, bytes int").write.parquet(
        f"{tmp_path}/documents.parquet")
    loads = check(shard_documents(spark, str(tmp_path)).collect(), texts)
    assert loads[:, 0].max() / loads[:, 0].min() < 1.05


def test_copies_that_fit_into_a_shard_stay_together(spark, tmp_path):
    short, long, most = "short", "a longer text " * 40, "more than one shard holds"
    texts = {k: f"text {k} " * (k % 17 + 1) for k in range(6000)}
    texts |= {k: short for k in range(0, 6000, 20)} | {k: long for k in range(1, 6000, 60)} | {k: most for k in range(2, 6000, 5)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = shard_documents(spark, str(tmp_path)).collect()
    loads = check(rows, texts)
    assert loads[:, 0].max() / loads[:, 0].min() < 1.05
    shards = {text: len({r.shard for r in rows if texts[r.doc_id] == text}) for text in (short, long, most)}
    assert shards == {short: 1, long: 1, most: 2}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert shard_documents(spark, str(tmp_path)).collect() == []


def test_placing_prefers_the_roomiest_fit():
    room = np.array([[1.0, 0.2], [0.2, 1.0]])
    assert place(np.array([[0.5, 0.0], [0.0, 0.4]]), room).tolist() == [0, 1]
    assert np.allclose(room, [[0.5, 0.2], [0.2, 0.6]])
