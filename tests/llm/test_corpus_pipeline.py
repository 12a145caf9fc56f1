import pytest

from storelens.sources.tables import load_table

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_unlike_clean_documents(spark, sf_small):
    docs = load_table(spark, sf_small, "documents")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns
        docs = corpus_pipeline.stored(kept, "stage")
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == counts[-1]
