import re

import numpy as np
import pytest

from storelens.llm.jaccard_join import similar_documents, similar_groups
from storelens.llm.shingles import shingle_sets
from storelens.sources.tables import load_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    """Every pair compared: {doc_id: (set size, smallest reachable doc_id)}."""
    sets = {k: plain_shingles(t) for k, t in texts.items()}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= 80 * (len(x) + len(y) - both):
                    p, q = sorted((find(a), find(b)))
                    root[q] = p
    return {k: (len(sets[k]), find(k)) for k in ids}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_equals_comparison_of_all_pairs(spark, sf_small):
    docs = load_table(spark, sf_small, "documents")
    assert found(similar_documents(spark, sf_small)) == plain_groups({r.doc_id: r.text for r in docs.collect()})


def test_chains_passages_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(4000)])
    passage = " ".join(rng.choice(words, 60))
    base = rng.choice(words, 120)
    texts = {}
    for k in range(40):  # a family whose members drift apart, so that links form chains
        base = base.copy()
        base[rng.integers(0, 120, 2)] = rng.choice(words, 2)
        texts[k] = " ".join(base)
    for k in range(40, 90):  # unlike texts around one shared passage, some of little else
        texts[k] = passage + " " + " ".join(rng.choice(words, int(rng.integers(1, 80))))
    texts |= {90: None, 91: "", 92: " \t\n", 93: "One two", 94: "one  TWO", 95: "one two three four five", 96: "É é x", 97: texts[3],
              98: " ".join(["again"] * 5000), 99: "again " * 9}
    df = spark.createDataFrame([(k, t, "x", 0) for k, t in texts.items()], "doc_id long, text string, n string, root int")
    assert found(similar_groups(df)) == plain_groups(texts)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("text", ["a b c d e f a b c d e", "x", "", "Ünï cödé words Über alles here"])
def test_set_sizes_and_context(text):
    alone = next(iter(shingle_sets([text])))
    among = list(shingle_sets(["other words come first in this one", text, "z"]))[1]
    assert len(alone) == len(plain_shingles(text)) and (alone == among).all()
