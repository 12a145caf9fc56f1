"""Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

An exact set-similarity join that uses the relations between sets:

1. Texts with the same set are one set from here on.
2. A fixed-size table of counts over the whole corpus orders shingles from rare
   to common. Two similar sets must share one of their rarest fifth, so only
   those go into the index lists; lists with a single set are dropped.
3. Each set is first compared with one other set: the most central one, by the
   length of its lists, among those it shares most lists with. The overlaps found tell most other answers: two
   sets already in one group need no comparison, and the overlaps of two sets
   with a third bound their own from both sides.
4. What is left is looked up in the index lists in blocks by set size. Blocks
   whose sizes cannot match are skipped, and so are pairs whose positions in
   the list leave too few shingles to share. The rest are compared in full.

The order of shingles and the bounds only save work: every link is found.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import group_roots, id_mask, in_mask, stored
from storelens.llm.shingles import mixed, shingle_sets
from storelens.sources.tables import load_table

COUNT_BITS = 21
SLICE_BITS = 13
BLOCK = math.log(1.25)
FAMILY_STEPS = 2


def _signatures(docs: DataFrame) -> DataFrame:
    """Per document its set size and fingerprint; beside them rows with slices of the shingle counts."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            sizes: list[int] = []
            set_ids: list[int | None] = []
            for low in range(0, len(batch), 512):
                sets = list(shingle_sets(batch["text"].iloc[low: low + 512].tolist()))
                counts += np.bincount((np.concatenate(sets) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=1 << COUNT_BITS)
                sizes += map(len, sets)
                set_ids += map(fingerprint, sets)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": sizes, "set_id": pd.array(set_ids, "Int64"), "slice": None, "counts": None})
        parts = np.minimum(counts, 65535).astype("<u2").reshape(-1, 1 << SLICE_BITS)
        used = np.flatnonzero(parts.any(1))
        yield pd.DataFrame({"doc_id": None, "n": None, "set_id": None, "slice": used, "counts": [zlib.compress(parts[k].tobytes(), 1) for k in used]})

    return docs.mapInPandas(sign, "doc_id long, n long, set_id long, slice long, counts binary")


def fingerprint(shingles: np.ndarray) -> int | None:
    """A 64-bit id of a set; none for the empty set."""
    return int(mixed(mixed(shingles).sum(keepdims=True)).astype(np.int64)[0]) if len(shingles) else None


def _commonness(signatures: DataFrame) -> np.ndarray:
    """How common the shingles of each hash bucket are, on a logarithmic scale; two megabytes for any corpus."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["slice"].tolist(), batch["counts"], strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts), "<u2").astype(np.int64)
        if sums:
            yield pd.DataFrame({"slice": list(sums), "counts": [_level(x).tobytes() for x in sums.values()]})

    level = np.zeros((1 << (COUNT_BITS - SLICE_BITS), 1 << SLICE_BITS), np.uint8)
    slices = signatures.where("slice is not null").select("slice", "counts").repartition("slice")
    for part, counts in slices.mapInPandas(add, "slice long, counts binary").collect():
        level[part] = np.frombuffer(counts, np.uint8)
    return level.ravel()


def _level(counts: np.ndarray) -> np.ndarray:
    return np.minimum(255, np.log2(1 + counts) * 8).astype(np.uint8)


def _postings(docs: DataFrame, level: np.ndarray) -> DataFrame:
    """Index entries of the rarest fifth of every set: shingle, set, set size and position in the order."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for low in range(0, len(batch), 512):
                out: list[tuple[np.ndarray, ...]] = []
                for shingles in shingle_sets(batch["text"].iloc[low: low + 512].tolist()):
                    set_id, n = fingerprint(shingles), len(shingles)
                    if set_id is None or set_id in seen:
                        continue
                    seen.add(set_id)
                    prefix = n - (4 * n + 4) // 5 + 1
                    common = level[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64)
                    rare = np.argsort((common << np.uint64(56)) | (shingles >> np.uint64(8)), kind="stable")[:prefix]
                    out.append((shingles[rare], np.full(prefix, set_id), np.full(prefix, n), np.arange(prefix)))
                if out:
                    columns = [np.concatenate(x) for x in zip(*out, strict=True)]
                    yield pd.DataFrame(dict(zip(("shingle", "set_id", "n", "at"), [columns[0].astype(np.int64), *columns[1:]], strict=True)))

    return docs.select("text").mapInPandas(index, "shingle long, set_id long, n int, at int")


def _required(n: Column, m: Column) -> Column:
    """The least overlap of two sets of these sizes with 100 * intersection >= 80 * union."""
    return F.ceil((n + m) * 4 / 9)


def _may_match(shared: Column, n: Column, m: Column) -> Column:
    """Whether sets that share so many of their rarest fifths can reach the required overlap.

    Past the fifth that ends first, at most the rest of that set can be shared.
    """
    return shared + F.greatest(F.ceil(n * 4 / 5), F.ceil(m * 4 / 5)) - 1 >= _required(n, m)


def _sets_of(docs: DataFrame, owners: DataFrame) -> DataFrame:
    """(set_id, shingles) computed from the texts of ``owners`` and, rarely, of a few other documents."""
    mask = id_mask(owners, "doc_id")

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wanted = batch["text"][in_mask(mask, batch["doc_id"].to_numpy())].tolist()
            for low in range(0, len(wanted), 256):
                sets = [s for s in shingle_sets(wanted[low: low + 256]) if len(s)]
                yield pd.DataFrame({"set_id": [fingerprint(s) for s in sets], "shingles": [s.astype(np.int64) for s in sets]})

    return docs.mapInPandas(compute, "set_id long, shingles array<long>")


def _overlaps(docs: DataFrame, owners: DataFrame, pairs: DataFrame) -> DataFrame:
    """Adds the exact overlap to pairs of sets (a, n_a, b, n_b)."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = stored(_sets_of(docs, stored(owners.join(used, "set_id"), "owners")), "sets")
    first = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(first, "a").join(second, "b")
    return both.select("a", "n_a", "b", "n_b", F.size(F.array_intersect("of_a", "of_b")).alias("overlap")).distinct()


def _linked(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("overlap") >= _required(F.col("n_a"), F.col("n_b"))).select("a", "b")


def similar_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Null and
    empty texts have no shingles and link with nothing, nor do documents without
    an id, whose ``component_id`` is null; repeated texts are one set; an empty
    table gives no rows; other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signatures = stored(_signatures(docs), "signatures")
    documents = signatures.where("slice is null").select("doc_id", "n", "set_id")
    docs = docs.where("doc_id is not null")
    linkable = F.col("doc_id").isNotNull() & F.col("set_id").isNotNull()
    owners = stored(documents.where(linkable).groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "owners")

    one_list = "over (partition by shingle)"
    lists = stored(
        _postings(docs, _commonness(signatures))
        .selectExpr("*", f"min(set_id) {one_list} as low", f"max(set_id) {one_list} as high", f"count(*) {one_list} as length")
        .where("low != high").drop("low", "high"),
        "lists",
    )
    central = lists.groupBy("set_id").agg((F.sum("length") / F.max("n")).alias("central"))
    near = (
        lists.join(central, "set_id").selectExpr("*", f"max(struct(central, set_id, n)) {one_list} as pivot").where("set_id != pivot.set_id and 5 * n >= 4 * pivot.n and 5 * pivot.n >= 4 * n")
        .groupBy("set_id", "n", "pivot").agg(F.count(F.lit(1)).alias("shared"))
        .groupBy("set_id", "n").agg(F.max(F.struct("shared", "pivot")).alias("best"))
        .select(F.col("best.pivot.set_id").alias("a"), F.col("best.pivot.n").alias("n_a"), F.col("set_id").alias("b"), F.col("n").alias("n_b"), "best.shared")
    )
    near = stored(near, "near")
    likely = near.where(_may_match(F.col("shared"), F.col("n_a"), F.col("n_b"))).drop("shared")
    first = stored(_overlaps(docs, owners, likely), "first-answers")
    links = _linked(first)
    rest = stored(_open_pairs(lists, near, first, group_roots(links)), "open-pairs")
    links = links.unionByName(_linked(_overlaps(docs, owners, rest)))

    roots = group_roots(links).withColumnRenamed("node", "set_id").join(owners, "set_id")
    smallest = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = roots.join(smallest, "root").select("set_id", "component_id")
    groups = stored(  # as a table of its own, so that Spark can split the rows of a hot set when it joins them
        owners.join(linked, "set_id", "left").select("set_id", F.coalesce("component_id", "doc_id").alias("component_id")), "groups"
    )
    without = documents.where(~linkable).select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return documents.where(linkable).join(groups, "set_id").select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(without)


def _families(near: DataFrame, first: DataFrame) -> DataFrame:
    """(set_id, family, third, overlap): the most central set reached over first comparisons, and what is known of them."""
    family = near.select(F.col("b").alias("set_id"), F.col("a").alias("family"))
    tops = near.select(F.col("a").alias("set_id"), F.col("a").alias("family")).distinct().join(family, "set_id", "left_anti")
    for _ in range(FAMILY_STEPS):
        above = family.select(F.col("set_id").alias("family"), F.col("family").alias("above"))
        family = stored(family.join(above, "family", "left").select("set_id", F.coalesce("above", "family").alias("family")), "families")
    answers = first.select(F.col("b").alias("set_id"), F.col("a").alias("third"), "overlap")
    own = first.select(F.col("a").alias("set_id"), F.col("n_a").alias("overlap")).distinct().join(answers, "set_id", "left_anti")
    known = answers.unionByName(own.select("set_id", F.col("set_id").alias("third"), "overlap"))
    return family.unionByName(tops).join(known, "set_id", "left")


def _open_pairs(lists: DataFrame, near: DataFrame, first: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of sets that share an index list, are in different groups and are not ruled out by what is known."""
    entries = stored(
        lists.drop("length").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
        .selectExpr("*", "min(root) over (partition by shingle) as low", "max(root) over (partition by shingle) as high")
        .where("low != high").drop("low", "high")
        .join(_families(near, first), "set_id", "left")
        .withColumn("block", F.floor(F.log("n") / BLOCK).cast("int")),
        "entries",
    )
    n_a, n_b = F.col("n_a"), F.col("n_b")
    open_pair = (
        ((n_a < n_b) | ((n_a == n_b) & (F.col("set_id_a") < F.col("set_id_b"))))
        & (F.col("root_a") != F.col("root_b")) & (5 * n_a >= 4 * n_b)
    )

    # Within a family: one row per set, the shared part of the index counted in place.
    members = entries.where("family is not null").groupBy("family", "set_id", "n", "root", "third", "overlap", "block").agg(
        F.collect_list("shingle").alias("rare"))
    by_third = F.least("overlap_a", "overlap_b") + F.least(n_a - F.col("overlap_a"), n_b - F.col("overlap_b"))
    unknown = F.coalesce(F.col("third_a") != F.col("third_b"), F.lit(True))
    shared = F.size(F.array_intersect("rare_a", "rare_b"))
    within = _matched(stored(members, "members"), "family").where(
        open_pair & (unknown | (by_third >= _required(n_a, n_b))) & (shared > 0) & _may_match(shared, n_a, n_b))

    # All others: through the index lists, by position.
    by_position = F.least("at_a", "at_b") + F.least(n_a - F.col("at_a"), n_b - F.col("at_b"))
    apart = F.coalesce(F.col("family_a") != F.col("family_b"), F.lit(True))
    across = _matched(entries.drop("third", "overlap"), "shingle").where(open_pair & apart & (by_position >= _required(n_a, n_b)))

    columns = [F.col("set_id_a").alias("a"), "n_a", F.col("set_id_b").alias("b"), "n_b"]
    counted = across.groupBy(*columns).agg(F.count(F.lit(1)).alias("shared")).where(_may_match(F.col("shared"), n_a, n_b))
    return within.select(*columns).unionByName(counted.drop("shared"))


def _matched(rows: DataFrame, key: str) -> DataFrame:
    """Rows with the same key joined with those of the same or the next block of set sizes; blocks further off are skipped."""
    others = [c for c in rows.columns if c not in (key, "block")]
    a = rows.select(key, "block", *[F.col(c).alias(f"{c}_a") for c in others])
    b = rows.select(key, F.explode(F.array(F.col("block"), F.col("block") - 1)).alias("block"), *[F.col(c).alias(f"{c}_b") for c in others])
    return a.join(b, [key, "block"])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with the group of near copies it belongs to."""
    return similar_groups(load_table(spark, folder, "documents"))
