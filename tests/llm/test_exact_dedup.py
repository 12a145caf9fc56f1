import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from storelens.llm.exact_dedup import deduplicate, deduplicate_documents, land_fingerprints, update_state
from storelens.sources.tables import load_table


def expected(texts):
    groups = defaultdict(list)
    for k, t in texts.items():
        groups[t or ""].append(k)
    return {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}


def found(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_documents(spark, sf_small):
    texts = {r.doc_id: r.text for r in load_table(spark, sf_small, "documents").collect()}
    rows = deduplicate_documents(spark, sf_small)
    assert found(rows) == expected(texts)
    assert all(r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows.collect())


def test_colliding_digests_are_told_apart_by_their_bytes(spark):
    texts = {1: "ab", 2: "ba", 3: "ab", 4: None, 5: "", 6: "ba", 7: "AB", 8: "x" * 100_000, 9: "x" * 100_000, 10: "cc"}
    df = spark.createDataFrame([(k, t, 0, "z") for k, t in texts.items()], "doc_id long, text string, digest int, keep_id string")
    assert found(deduplicate(df)) == expected(texts)
    assert found(deduplicate(df, digest=lambda text: F.length(text).cast("string"))) == expected(texts)


def test_state_remembers_earlier_batches(spark, tmp_path):
    landing, state = f"{tmp_path}/landing", f"{tmp_path}/state"
    batch = lambda *ids: spark.createDataFrame([(i, f"text {i % 3}") for i in ids], "doc_id long, text string")
    land_fingerprints(batch(1, 2, 3, 4), landing)
    update_state(spark, landing, state)
    land_fingerprints(batch(7, 5), landing)
    groups = update_state(spark, landing, state)
    assert sorted((r.keep.doc_id, r.copies) for r in groups.collect()) == [(3, 1), (5, 2), (7, 3)]
    assert update_state(spark, landing, state).count() == 3


def test_empty_table(spark):
    assert deduplicate(spark.createDataFrame([], "doc_id long, text string")).collect() == []
