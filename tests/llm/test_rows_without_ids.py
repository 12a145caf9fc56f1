"""Rows without an id, repeated rows and ids that two texts share, with extra columns whose names the operators use themselves."""

import os

import pytest

from storelens.llm.embedding_dedup import near_duplicates
from storelens.llm.exact_dedup import deduplicate
from storelens.llm.jaccard_join import similar_groups
from storelens.llm.license_scan import scan_licences
from storelens.llm.packing import pack_examples, word_vocabulary
from storelens.llm.subwords import encode_texts
from storelens.llm.token_counts import edited_token_counts

LONG = " ".join(f"word{k}" for k in range(60))
ROWS = [  # Texts made up for the test.
    (1, LONG), (2, LONG + " end"), (2, LONG + " end"), (3, "alone in the world of texts"), (3, "another text under the same id"),
    (None, LONG), (None, "no id and no copy of this text"), (None, None), (4, None), (5, ""), (6, LONG),
]


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, digest string, set_id int, n int, kept_id int, part int"
    return spark.createDataFrame([(k, t, "x", 1, 2, 3, 4) for k, t in ROWS], schema)


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_exact_copies(docs):
    rows = deduplicate(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert ordered(rows) == ordered([
        (1, 6, 3, False), (2, 2, 2, True), (2, 2, 2, True), (3, 3, 1, True), (3, 3, 1, True), (None, 6, 3, False), (None, None, 1, True),
        (None, 5, 3, False), (4, 5, 3, False), (5, 5, 3, True), (6, 6, 3, True),
    ])


def test_near_copies(docs):
    rows = similar_groups(docs).collect()
    assert ordered(rows) == ordered([
        (1, 56, 1), (2, 57, 1), (2, 57, 1), (3, 2, 3), (3, 2, 3), (None, 56, None), (None, 4, None), (None, 0, None), (4, 0, 4), (5, 0, 5), (6, 56, 1),
    ])


def test_every_row_is_counted_encoded_and_packed(spark, docs):
    ids = sorted((k for k, _ in ROWS), key=str)
    edited = docs.selectExpr("*", "cast(null as array<struct<start: int, stop: int, insert: string>>) as edits")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for found in (edited_token_counts(edited), encode_texts(docs, model), pack_examples(docs, word_vocabulary()).where("start = 0")):
        assert sorted((r.doc_id for r in found.collect()), key=str) == ids


def test_embeddings(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (None, [1.0, 0.0]), (2, [1.0, 0.1]), (None, None), (3, [0.0, 1.0])]
    found = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert ordered(found) == ordered([
        (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (None, 0, None, True), (None, 0, None, True), (3, 0, 3, True)])


def test_files_that_share_a_path_are_read_apart(spark):
    files = [("a/x", "Released under the MIT"), ("a/x", "License dog cat bird fish"), ("b/x", "Released under the MIT License.")]
    found = scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert sorted((r.path, r.licence) for r in found if r.path == "b/x") == [("b/x", "MIT")] and len(found) == 3


def test_pipeline_stages(spark, docs, sf_small):
    stages = dict(pytest.importorskip("corpus_pipeline").STAGES)
    once = stages["exact dedup"](spark, docs, sf_small)
    assert once.columns == docs.columns
    assert ordered(once.select("doc_id", "text").collect()) == ordered([
        (2, LONG + " end"), ROWS[3], ROWS[4], ROWS[6], (5, ""), (6, LONG)])
    unlike = stages["n-gram Jaccard join"](spark, once, sf_small)
    assert ordered(unlike.select("doc_id", "text").collect()) == ordered([(2, LONG + " end"), ROWS[3], ROWS[4], ROWS[6], (5, "")])
    assert stages["toxicity"](spark, docs, sf_small).count() == len(ROWS)
