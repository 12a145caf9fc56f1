"""Group spelling variants: words one letter apart, joined on exact signatures.

A word is cut into parts of near-equal length, and the letters of each part are
a set: its first ``a``, its second ``a`` and so on. All of them together are a
binary vector. Words one edit apart differ in at most two members, and those lie
in one part: a replaced letter takes one out and puts one in, a letter more adds
one. The vectors without that part are equal, so leaving out each part in turn
gives signatures of which two such words share at least one. An equi-join on
signatures finds every candidate, and the edit distance decides.

Words are counted before anything else, so how often a word occurs costs nothing
later. The most frequent neighbour that is far more frequent than the word
itself is the form it probably stands for.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import stored

MIN_LENGTH, MIN_COUNT, RATIO = 7, 2, 10
PARTS = 4
LONG = 1000


def word_occurrences(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` of every maximal run of Latin letters of some length, A-Z in lower case. Null texts have none."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(text, F.lit(f"[a-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def signatures(word: Column, length: Column, shift: int) -> Column:
    """One signature per part left out.

    ``length`` is that of the shorter word of a pair. With ``shift`` 1 the word
    has one letter more, which lies in the part left out, so the parts after it
    begin one letter later.
    """
    border = [F.floor(length * i / PARTS).cast("int") for i in range(PARTS + 1)]

    def letters(i: int, moved: int) -> Column:
        part = word.substr(border[i] + (1 + moved), border[i + 1] - border[i])
        return F.array_join(F.array_sort(F.split(part, "")), "")

    return F.array(*[
        F.xxhash64(length, F.lit(out), *[letters(i, shift if i > out else 0) for i in range(PARTS) if i != out]) for out in range(PARTS)
    ])


def one_edit() -> Column:
    """Whether ``a.word`` becomes ``b.word``, which is as long or one letter longer, by one edit.

    The usual edit distance takes time with the square of the length, so very
    long words are compared from the end of their common beginning, which is
    found by halving.
    """
    beginning = (
        "aggregate(transform(sequence(0, 30), k -> shiftleft(1, 30 - k)), 0, (p, k) -> "
        "if(k <= length(a.word) - p and substr(a.word, p + 1, k) = substr(b.word, p + 1, k), p + k, p))"
    )
    ends_equal = f"substr(a.word, {beginning} + if(length(a.word) = length(b.word), 2, 1)) = substr(b.word, {beginning} + 2)"
    return F.expr(f"if(length(a.word) > {LONG}, a.word != b.word and {ends_equal}, levenshtein(a.word, b.word, 1) = 1)")


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of distinct words one edit apart: word, near, near_n. ``words`` has ``word`` and its count ``n``."""
    length = F.length("word")
    own, longer = signatures(F.col("word"), length, 0), signatures(F.col("word"), length - 1, 1)
    signed = words.select("word", "n", F.explode(own).alias("signature"), F.lit(False).alias("longer")).unionByName(
        words.select("word", "n", F.explode(longer).alias("signature"), F.lit(True).alias("longer"))
    )
    a, b = signed.where("not longer").alias("a"), signed.alias("b")
    candidates = a.join(b, "signature").where("b.longer or a.word < b.word").where(one_edit())
    one_way = lambda x, y: F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n"))
    return candidates.select(F.inline(F.array(one_way("a", "b"), one_way("b", "a")))).repartition("word").distinct()


def follow_forms(forms: DataFrame, most_frequent: int, ratio: int) -> DataFrame:
    """The last form that each word leads to: word, root.

    Every step multiplies the count by ``ratio`` at least, which bounds the
    steps; each join doubles how many are taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for k in range(math.ceil(math.log2(max(1, math.log(max(most_frequent, 1), ratio))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"roots-{k}")
    return roots


def group_variants(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """One row per distinct word: word, form, root, n, n_near, form_n.

    ``occurrences`` has a row with ``word`` for every time a word occurs. Words
    shorter than ``min_length`` or rarer than ``min_count`` are left out. A
    word's ``form`` is its most frequent near word, of equally frequent ones the
    smallest, if that occurs at least ``ratio`` (2 or more) times as often; else
    null. ``root`` follows forms to the last. Null words are left out, an empty
    table gives no rows, and other columns are ignored.
    """
    counted = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = stored(counted.where(F.col("n") >= min_count), "words")
    nearest = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best")
    )
    frequent = -F.col("best.minus_n") >= ratio * F.col("n")
    found = stored(
        words.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
            F.when(frequent, -F.col("best.minus_n")).alias("form_n"),
        ), "forms",
    )
    most_frequent = words.agg(F.max("n")).first()[0] or 0
    roots = follow_forms(found.where("form is not null"), most_frequent, ratio)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
