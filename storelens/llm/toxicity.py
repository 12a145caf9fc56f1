"""Find toxic passages as maximum-scoring segments of word log-odds.

A word's score is its log-odds of occurring in toxic against clean documents.
Words are rare, so every count has a Dirichlet prior: the estimate for a word
starts from that of its longest known beginning, which lets inflected and
unseen forms share what is known of their stem. A linear-time scan finds all
maximal segments of a document; a Gumbel distribution fitted to clean documents
tells how high the best segment of a clean text of that length scores, and thus
which passages are significant. A logistic curve turns their total into a
probability.

The model is fitted on a bounded sample of labelled documents: word scores on
two thirds of it, both calibrations on the rest.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import stored
from storelens.sources.tables import load_table

MAX_EXAMPLES = 20_000
MIN_DOCUMENTS = 3
PRIOR = 2.0
DRIFT = 0.7
SHORTEST_STEM, LONGEST_STEM = 3, 16
THRESHOLD = 0.7
SIGNIFICANT = 0.01
CACHED_WORDS = 250_000
WORDS = re.compile(r"[^\W\d_]+")


def beginnings(word: str) -> list[str]:
    """The beginnings of a word that have a score of their own, shortest first, the whole word last."""
    found = [word[:k] for k in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1)]
    return [*found, word] if len(word) > LONGEST_STEM else found


class WordScores(dict):
    """Score of any word: that of its longest known beginning. Remembers a bounded number of words."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems = stems

    def __missing__(self, word: str) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = score = next((self.stems[s] for s in reversed(beginnings(word)) if s in self.stems), 0.0) - DRIFT
        return score


def maximal_segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, start, stop) in one pass (Ruzzo and Tompa, 1999)."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int]] = []  # sum before, sum after, start, stop
    for i in np.flatnonzero(scores > 0).tolist():
        left, right, start = float(sums[i]), float(sums[i + 1]), i
        while found:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= left:
                j -= 1
            if j < 0 or found[j][1] >= right:
                break
            left, start = found[j][0], found[j][2]
            del found[j:]
        found.append((left, right, start, i + 1))
    return [(right - left, start, stop) for left, right, start, stop in found]


@dataclass
class ToxicityModel:
    """Stem scores, the Gumbel parameters of clean texts and the logistic curve over the evidence."""

    stems: dict[str, float] = field(default_factory=dict)
    scale: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    offset: float = -3.0

    def evidence(self, segments: list[tuple[float, int, int]], words: int) -> float:
        """Sum over segments of how far each rises above what a clean text of this length shows."""
        base = math.log(self.rate * max(words, 1))
        above = [self.scale * score - base for score, _, _ in segments]
        return sum(x for x in above if x > 0)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, self.offset + self.slope * math.log1p(evidence)))))

    def passages(self, text: str, segments: list[tuple[float, int, int]], words: int) -> list[dict]:
        """Character spans of the significant segments with their p-values."""
        chance = [-math.expm1(-self.rate * words * math.exp(-self.scale * score)) for score, _, _ in segments]
        kept = [(p, a, b) for p, (_, a, b) in zip(chance, segments, strict=True) if p < SIGNIFICANT]
        if not kept:
            return []
        spans = [m.span() for m in WORDS.finditer(text)]
        return [{"start": spans[a][0], "stop": spans[b - 1][1], "p_value": p} for p, a, b in kept]


def _scan(scores: WordScores, text: str | None) -> tuple[list[tuple[float, int, int]], int]:
    words = WORDS.findall(text or "")
    found = np.fromiter((scores[w.lower()] for w in words), float, len(words))
    return maximal_segments(found), len(words)


def toxicity(model: ToxicityModel) -> Callable[[str], Column]:
    """A column function: text to its probability of being toxic and its toxic passages. Null texts count as empty."""

    @F.pandas_udf("score double, passages array<struct<start: int, stop: int, p_value: double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model.stems)
        for texts in batches:
            rows = []
            for text in texts:
                segments, words = _scan(scores, text)
                rows.append((model.probability(model.evidence(segments, words)), model.passages(text, segments, words)))
            yield pd.DataFrame(rows, columns=["score", "passages"])

    return score


def _stem_counts(examples: DataFrame) -> DataFrame:
    """Toxic and clean documents per beginning of a word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = {w.lower() for w in WORDS.findall(text)}
                seen[toxic].update({stem for w in words for stem in beginnings(w)})
        stems = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"stem": stems, "clean": [seen[0][s] for s in stems], "toxic": [seen[1][s] for s in stems]})

    found = examples.select("text", "toxic").mapInPandas(count, "stem string, clean long, toxic long")
    return found.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def stem_scores(counts: list[tuple[str, int, int]], clean: int, toxic: int) -> dict[str, float]:
    """Log-odds per stem, each smoothed towards the stem one letter shorter."""
    share: dict[str, float] = {}
    for stem, in_clean, in_toxic in sorted(counts):
        parent = next((share[s] for s in reversed(beginnings(stem[:-1])) if s in share), 0.5)
        estimate = (in_toxic + PRIOR * parent) / (in_toxic + in_clean * toxic / clean + PRIOR)
        share[stem] = min(max(estimate, 1e-4), 1 - 1e-4)
    return {stem: math.log(p / (1 - p)) for stem, p in share.items()}


def fit_gumbel(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Maximum-likelihood scale and rate of the best segment score of clean texts."""

    def slope(scale: float) -> float:
        weight = words * np.exp(-scale * best)
        return 1 / scale - best.mean() + (weight * best).sum() / weight.sum()

    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return low, 1 / float(np.mean(words * np.exp(-low * best)))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve, by Newton steps."""
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta = beta + np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * beta)
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Fit on at most ``max_examples`` rows of ``labels`` (doc_id, toxic), picked by a hash of the id.

    Repeated texts count once; rows without a text or a label are left out.
    Without examples of both kinds the model calls every text clean.
    """
    picked = (
        labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_examples)
    )
    examples = stored(
        docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
        .groupBy("text").agg(F.max("toxic").alias("toxic"), (F.min(F.pmod(F.xxhash64("doc_id"), F.lit(3))) == 0).alias("calibrate")),
        "toxicity-examples",
    )
    size = {(r.calibrate, r.toxic): r["count"] for r in examples.groupBy("calibrate", "toxic").count().collect()}
    if not all(size.get((part, kind)) for part in (True, False) for kind in (0, 1)):
        return ToxicityModel()
    counts = _stem_counts(examples.where("not calibrate")).where(F.col("clean") + F.col("toxic") >= MIN_DOCUMENTS)
    model = ToxicityModel(stem_scores([tuple(r) for r in counts.collect()], size[False, 0], size[False, 1]))

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model.stems)
        for batch in batches:
            found = [_scan(scores, text) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [n for _, n in found], "scores": [[s for s, _, _ in x] for x, _ in found]})

    rows = examples.where("calibrate").mapInPandas(segments, "toxic int, words int, scores array<double>").where("words > 0").toPandas()
    toxic, words = rows["toxic"].to_numpy(float), rows["words"].to_numpy(float)
    best = np.array([max(s, default=0.0) for s in rows["scores"]])
    model.scale, model.rate = fit_gumbel(best[toxic == 0], words[toxic == 0])
    evidence = [model.evidence([(s, 0, 0) for s in found], n) for found, n in zip(rows["scores"], words, strict=True)]
    model.slope, model.offset = fit_logistic(np.log1p(evidence), toxic)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of fitting, a third of all by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def fit_on_folder(spark: SparkSession, folder: str) -> ToxicityModel:
    return fit_toxicity(load_table(spark, folder, "documents"), load_table(spark, folder, "labels").where(~held_out()))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the folder, learned from its labelled documents that are not held out."""
    found = toxicity(fit_on_folder(spark, folder))("text")
    scored = load_table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), found.alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), "found.passages"
    )
