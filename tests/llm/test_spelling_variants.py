import random
import re
from collections import Counter

from storelens.llm.spelling_variants import group_variants, word_occurrences


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def brute_force(words, min_length=7, min_count=2, ratio=10):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else 0) for w in counts)


def found(spark, words, **settings):
    df = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n long, form string").repartition(5)
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in group_variants(df, **settings).collect())


def test_all_pairs_of_random_words(spark):
    rng, words = random.Random(4), []
    for _ in range(60):
        word = "".join(rng.choices("aabcé", k=rng.randint(6, 12)))
        words += [word] * rng.choice([1, 2, 5, 40, 500])
        for _ in range(6):
            i, letter = rng.randrange(len(word)), rng.choice("abcé")
            words += [rng.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]])] * rng.randint(1, 4)
    want = brute_force(words)
    assert sum(r[4] for r in want) > 400  # the words do have neighbours
    assert found(spark, words) == want


def test_forms_are_followed_to_the_last_and_ties_go_to_the_smallest(spark):
    # Words made up for the test: each is one letter from the next and ten times as rare.
    chain = ["shirtaaaa", "shirtaaab", "shirtaabb", "shirtabbb", "shirtbbbb"]
    words = [w for k, w in enumerate(chain) for _ in range(2 * 10**k)] + ["trouserx"] * 2 + ["trousery", "trousers"] * 20
    rows = found(spark, words)
    assert rows == brute_force(words)
    assert {r[0]: r[2] for r in rows}["shirtaaaa"] == "shirtbbbb" and {r[0]: r[1] for r in rows}["trouserx"] == "trousers"


def test_very_long_short_and_missing_words(spark):
    long = "ab" * 20_000
    edited = [long, long + "a", long[:-1], "b" + long[1:], long[:9000] + "c" + long[9001:], long[:9000] + "cd" + long[9002:], long[::-1], "a" + long]
    words = [None, "", "short", None, ""] + edited * 2 + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa"] * 3
    assert found(spark, words) == brute_force(words)
    assert found(spark, ["ab", "abc"], min_length=2, min_count=1) == [("ab", "", "ab", 1, 1, 0), ("abc", "", "abc", 1, 1, 0)]
    assert found(spark, []) == []


def test_words_of_texts(spark):
    texts = [(1, "Trousers, TROUSERS\nÀrmelloß×÷é shirtshirtshirt's 1longword2"), (2, None), (3, ""), (None, "longest_longest")]
    rows = word_occurrences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = [(k, w) for k, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(small)) if len(w) >= 7]
    assert Counter((r.doc_id, r.word) for r in rows) == Counter(want)
