import os
import random

from storelens.llm.token_counts import PreTokenCounts, TokenTree, edited_token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_counts_after_edits_equal_a_fresh_count():
    counts, rng = PreTokenCounts(RANKS), random.Random(4)
    alphabet = ["a", "be", " ", "  ", "\n", "'", "'re", "s", "'ll", "9", "12", "é", "!", "?!", "\t", "the ", " word", "x" * 9]
    make = lambda n: "".join(rng.choices(alphabet, k=n))
    for size in [0, 1, 5, 60, 400, 3000] * 12:
        tree = TokenTree(make(size), counts)
        for _ in range(12):
            start = rng.randint(0, len(tree.text))
            tree.edit(start, start + rng.choice([0, 1, 7, 200]), make(rng.choice([0, 1, 2, 30])))
            assert tree.tokens == len(counts._encode(tree.text)) and tree.sums[1, 0] == len(tree.text)


def test_only_the_neighbourhood_is_encoded_again():
    tree = TokenTree("some plain words " * 20_000, PreTokenCounts(RANKS))
    tree.edit(100_000, 100_004, "other")
    assert tree.encoded < 200 < tree.pieces


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", [(0, 5, "hi there")]), (3, "abc def", [None, (4, None, "x"), (3, 99, None)]), (4, "same", []), (4, "same", [])]
    df = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, stop: int, insert: string>>")
    found = sorted((r.doc_id, r.tokens_before, r.tokens_after) for r in edited_token_counts(df, RANKS).collect())
    assert found == [(1, 0, 0), (2, 0, 2), (3, 2, 1), (4, 1, 1), (4, 1, 1)]
    assert edited_token_counts(df.limit(0), RANKS).collect() == []
