import numpy as np
from pyspark.sql import functions as F

from storelens.llm.toxicity import ToxicityModel, fit_toxicity, maximal_segments, score_documents, toxicity
from storelens.sources.tables import load_table


def plain_segments(scores, shift=0):
    """The definition: take the best segment, shortest first among equals, then both sides of it."""
    n = len(scores)
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(n) for j in range(i + 1, n + 1)), default=(0,))
    if best[0] <= 0:
        return []
    total, _, i, j = best
    return [*plain_segments(scores[:i], shift), (total, shift + i, shift + j), *plain_segments(scores[j:], shift + j)]


def test_segments_equal_their_definition():
    rng = np.random.default_rng(0)
    for n in [0, 1, 2, *range(3, 30)]:
        scores = rng.normal(-0.2, 2, n)
        fast = maximal_segments(scores)
        assert [(a, b) for _, a, b in fast] == [(a, b) for _, a, b in plain_segments(scores.tolist())]
        assert np.allclose([s for s, _, _ in fast], [s for s, _, _ in plain_segments(scores.tolist())])


def test_accuracy_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = score_documents(spark, folder).where("held_out").join(load_table(spark, folder, "labels"), "doc_id")
    english = rows.join(load_table(spark, folder, "documents").where("lang = 'en'").select("doc_id"), "doc_id")
    n = {(r.toxic, r.predicted): r["count"] for r in english.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.85
    assert n[1, 1] / (n[1, 1] + n.get((0, 1), 0)) > 0.85


def test_finds_the_passage_and_handles_odd_rows(spark):
    rng = np.random.default_rng(5)
    plain = [f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"]

    def text(insults):  # insults made up for the test
        words = list(rng.choice(plain, 80))
        words[40:40 + insults] = ["grumblefool", "snarkwit", "grumblefools"][:insults]
        return " ".join(words)

    rows = [(k, text(3 * (k % 4 == 0)), int(k % 4 == 0)) for k in range(600)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([(k, x) for k, _, x in rows] + [(1, None), (9999, 1)], "doc_id long, toxic int"))
    odd = [(0, text(3), 1), (1, text(0), 0), (2, None, 0), (3, "", 0), (4, "wordz " * 50_000, 0), (5, "12 %% ,", 0)]
    df = spark.createDataFrame(odd, "doc_id long, text string, score int").withColumn("found", toxicity(model)("text"))
    for row in df.collect():
        assert (row.found.score >= 0.7) == bool(row.score), row.doc_id
        if row.score:
            (passage,) = row.found.passages
            assert row.text[passage.start:passage.stop] == "grumblefool snarkwit grumblefools"


def test_without_labels_every_text_is_clean(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model == ToxicityModel()
    one = spark.range(1).select(toxicity(model)(F.lit("any text"))["score"].alias("s")).first()
    assert one.s < 0.7
