import os
import random
from collections import defaultdict

import numpy as np

from storelens.llm.subwords import WordIds, combine, decode_parts, encode_texts, subwords

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_chunked_ids_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(7)
    alphabet = ["e", "in", "the ", " ", "  ", "ation", "\n", "é", "中文", "🙂", "0", "1", "!", "un", "s"]
    texts = {k: "".join(rng.choices(alphabet, k=rng.choice([3, 60, 400, 1500]))) for k in range(40)}
    texts |= {40: None, 41: "", 42: "x" * 900, 43: "nospacesatallinthistext" * 40, 44: " " * 700, 45: "same", 46: "same"}
    df = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, part int")
    rows = decode_parts(encode_texts(df, MODEL, giant=100, chunk=64), MODEL).collect()
    parts = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.part):
        parts[r.doc_id].append(r)
    library = subwords(MODEL).model
    for k, text in texts.items():
        assert [i for r in parts[k] for i in r.ids] == library.encode(text or "")
        assert "".join(r.text for r in parts[k]) == (text or "")


def test_combining_is_associative():
    rng = np.random.default_rng(0)
    a, b, c = (np.where(rng.random(s) < 0.5, rng.integers(-9, 9, s), -np.inf) for s in ((3, 4), (4, 5), (5, 2)))
    assert np.array_equal(combine(combine(a, b), c), combine(a, combine(b, c)))


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), MODEL).collect() == []


def test_remembered_words_stay_bounded():
    class Model:
        def encode(self, word):
            return [len(word)]

    words = WordIds(Model())
    for k in range(600):  # made-up words, none of them twice
        words.encode("".join(f" w{k}x{i}" for i in range(1000)))
    assert len(words) <= 401_000
