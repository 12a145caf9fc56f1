"""Allow or block page URLs by rules, and by a naive Bayes model where no rule fits.

Host names run words together, so each distinct host label is cut into its most
probable words: every substring is looked up in the word counts of all pages by
a join, and a unigram Viterbi pass picks the best cut. A multinomial naive
Bayes model over host words and path tokens then scores the URL. It learns from
the URLs that the rules decide, counted over the whole table.

Hosts and paths repeat, so words and scores are worked out once per distinct
host and once per distinct path shape (digits written as ``0``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import stored
from storelens.sources.tables import load_table

#: (host, path, verdict); a rule holds for the host and its subdomains, and the longest that fits wins.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
LONGEST_WORD = 24
LONGEST_LABEL = 63
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = LETTERS.upper()
    return F.translate(host, upper, LETTERS), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in ordered
    ]
    return F.coalesce(*fits)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, logp) of all words of up to ``LONGEST_WORD`` letters in column ``text``."""
    words = texts.select(F.explode(F.split(F.lower(F.coalesce("text", F.lit(""))), "[^a-z]+")).alias("word"))
    counts = stored(words.where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 1
    return counts.where("count > 1").select("word", F.log(F.col("count") / total).alias("logp"))


def best_cut(length: int, words: list[tuple[int, int, float]], unknown: float) -> list[tuple[int, int]]:
    """Viterbi: the cut of ``length`` letters with the highest sum over known words; other letters stand alone at ``unknown``."""
    by_end: dict[int, list[tuple[int, float]]] = {}
    for start, stop, logp in words:
        by_end.setdefault(stop, []).append((start, logp))
    best = [(0.0, 0)]
    for stop in range(1, length + 1):
        ways = [(best[start][0] + logp, start) for start, logp in [*by_end.get(stop, []), (stop - 1, unknown)]]
        best.append(max(ways))
    cuts, stop = [], length
    while stop:
        cuts.append((best[stop][1], stop))
        stop = best[stop][1]
    return cuts[::-1]


def segment_labels(labels: DataFrame, counts: DataFrame) -> DataFrame:
    """(label, words) for distinct ``label`` values of letters; one longer than a host label may be stays whole."""
    short = labels.where(F.length("label").between(1, LONGEST_LABEL))
    spans = short.select("label", F.explode(F.expr(
        f"flatten(transform(sequence(1, length(label)), i -> transform(sequence(1, least({LONGEST_WORD}, length(label) - i + 1)), "
        "n -> struct(i - 1 as start, i - 1 + n as stop, substring(label, i, n) as word))))")).alias("at")).select("label", "at.*")
    known = spans.join(counts, "word").groupBy("label").agg(F.collect_list(F.struct("start", "stop", "logp")).alias("known"))

    @F.pandas_udf("array<string>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for names, found in batches:
            yield pd.Series([
                [name[a:b] for a, b in best_cut(len(name), [(w["start"], w["stop"], w["logp"]) for w in ([] if words is None else words)], -20.0)]
                for name, words in zip(names, found, strict=True)
            ])

    whole = labels.where(F.length("label") > LONGEST_LABEL).select("label", F.array("label").alias("words"))
    return short.join(known, "label", "left").select("label", cut("label", "known").alias("words")).unionByName(whole)


def _token_scores(parts: DataFrame) -> DataFrame:
    """(token, score): log-odds of block against allow with add-one smoothing, from (tokens, allow, block) rows."""
    counts = stored(
        parts.where("allow + block > 0").select(F.explode("tokens").alias("token"), "allow", "block")
        .groupBy("token").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")), "token-counts")
    size = counts.agg(F.count(F.lit(1)), F.sum("allow"), F.sum("block")).first()
    allow, block = (size[0] + (size[1] or 0) or 1), (size[0] + (size[2] or 0) or 1)
    return counts.select("token", (F.log((F.col("block") + 1) / block) - F.log((F.col("allow") + 1) / allow)).alias("score"))


def _scored(parts: DataFrame, scores: DataFrame, key: str) -> DataFrame:
    """Sum of the token scores of each distinct key; unseen tokens count as even."""
    tokens = parts.select(key, F.explode("tokens").alias("token"))
    return stored(tokens.join(scores, "token").groupBy(key).agg(F.sum("score").alias(f"{key}_score")), f"{key}-scores")


def judge_urls(pages: DataFrame, counts: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score) for every row of ``pages`` (page_id, url).

    Null URLs and those without ``://`` have an empty host and path and get the
    verdict of the prior alone; a score of exactly even allows. Repeated rows
    are judged alike; an empty table gives no rows.
    """
    host, path = split_url(F.col("url"))
    urls = stored(
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("shape", F.regexp_replace(F.lower("path"), "[0-9]+", "0")),
        "urls",
    )
    votes = [F.count(F.when(F.col("hit.verdict") == v, 1)).alias(v) for v in ("allow", "block")]
    hosts = stored(urls.groupBy("host").agg(*votes), "hosts")
    shapes = stored(urls.groupBy("shape").agg(*votes), "shapes")

    named = hosts.select("host", "allow", "block", F.posexplode(F.split("host", "[^a-z]+")).alias("at", "label")).where("label != ''")
    words = segment_labels(named.select("label").distinct(), counts)
    host_parts = stored(
        named.join(words, "label").groupBy("host", "allow", "block").agg(
            F.transform(F.flatten(F.collect_list("words")), lambda w: F.concat(F.lit("host:"), w)).alias("tokens")), "host-words")
    tokens = F.filter(F.split("shape", "[^a-z0-9]+"), lambda t: t != "")
    shape_parts = shapes.select("shape", "allow", "block", F.transform(tokens, lambda t: F.concat(F.lit("path:"), t)).alias("tokens"))

    scores = stored(_token_scores(reduce(DataFrame.unionByName, [host_parts.drop("host"), shape_parts.drop("shape")])), "token-scores")
    total = hosts.agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).first()
    prior = math.log(((total.block or 0) + 1) / ((total.allow or 0) + 1))
    judged = urls.join(_scored(host_parts, scores, "host"), "host", "left").join(_scored(shape_parts, scores, "shape"), "shape", "left")
    score = F.lit(prior) + F.coalesce("host_score", F.lit(0.0)) + F.coalesce("shape_score", F.lit(0.0))
    return judged.select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"),
        F.coalesce("hit.verdict", F.when(score > 0, "block").otherwise("allow")).alias("verdict"), score.alias("block_score"),
    )


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the folder, with word counts from the text of all pages."""
    pages = load_table(spark, folder, "pages")
    return judge_urls(pages, word_counts(pages.select(F.regexp_replace("html", "<[^>]*>", " ").alias("text"))))
