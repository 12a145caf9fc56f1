import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from storelens.llm.packing import pack_documents, pack_examples, word_vocabulary
from storelens.sources.tables import load_table


def check_pieces(pieces, ids, max_tokens, max_segments, max_loss):
    """Every id of every example lies in one piece, and every sequence keeps its limits."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_doc.keys() == ids.keys()
    for doc, parts in by_doc.items():
        parts.sort(key=lambda p: p.start)
        assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts[:-1]]]).tolist()
        assert sum(p.length for p in parts) == len(ids[doc]) == parts[0].doc_tokens
        for p in parts:
            assert zlib.crc32(np.array(ids[doc][p.start:p.start + p.length], "<u4").tobytes()) == p.ids_crc32
    padding = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *[p.length for p in parts[:-1]]]).tolist()
        total = sum(p.length for p in parts)
        assert total <= max_tokens and len(parts) <= max_segments and sum(p.loss_tokens for p in parts) <= max_loss
        padding += 0 if total & (total - 1) == 0 else max_tokens - total
    return padding / sum(map(len, ids.values()))


def encode(texts):
    t = Tokenizer.from_file(word_vocabulary())
    return {k: [*t.encode(text or "", add_special_tokens=False).ids, 2] for k, text in texts.items()}


def test_whole_documents_with_little_padding(spark, sf_small):
    texts = {r.doc_id: r.text for r in load_table(spark, sf_small, "documents").collect()}
    assert check_pieces(pack_documents(spark, sf_small).collect(), encode(texts), 4096, 4096, 4096) < 0.01


def test_odd_texts_keep_their_ids(spark):
    texts = dict(enumerate([None, "", "  ", "Don't we'll   STOP'S", "a b\x1cc\td\r\ne", "<|endoftext|> x<|endoftext|>y", "naïve É é 100km/h it's2",
                            "word " * 9000, "Ünï%%% the,and", "same", "same", "ΑΣ ΣΑΣ.", "x́ ́y"]))
    df = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, length int")
    check_pieces(pack_examples(df, word_vocabulary()).collect(), encode(texts), 4096, 4096, 4096)


def test_three_limits_bind_together(spark):
    rng = np.random.default_rng(1)
    # Prompts and answers made up for the test.
    rows = [(k, "go " * int(rng.integers(0, 60)), "ask " * int(rng.integers(0, 90))) for k in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, prompt string").repartition(3)
    pieces = pack_examples(df, word_vocabulary(), max_tokens=256, max_segments=5, max_loss=90).collect()
    asked, answered = encode({k: p for k, _, p in rows}), encode({k: t for k, t, _ in rows})
    ids = {k: asked[k][:-1] + answered[k] for k in asked}
    check_pieces(pieces, ids, 256, 5, 90)
    loss = defaultdict(int)
    for p in pieces:
        loss[p.doc_id] += p.loss_tokens
    assert loss == {k: len(v) for k, v in answered.items()}


def test_empty_table(spark):
    assert pack_examples(spark.createDataFrame([], "doc_id long, text string"), word_vocabulary()).collect() == []
