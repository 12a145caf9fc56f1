"""Rank documents for every query item by the words they share, with blocked matrix products.

An item's terms carry a weight that falls with the number of documents that hold
them; a document's term has an impact that rises with its count and falls with
the document's length. A score is the sum of weight times impact over the item's
terms, so the scores of a block of items and a block of documents are one dense
matrix product. Both are cut into tiles of the items' compact vocabulary.

All numbers are whole. Weights are split into digits small enough that no sum of
a tile reaches 2^53, where float64 stops being exact; tiles and digits are added
as 64-bit integers. Every task keeps the best documents of each item, ties broken
by the smaller id, and the tasks' lists are merged level by level.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import stored
from storelens.sources.tables import load_table

TOP = 20
#: About how many characters of items one task can hold; each block of items takes a pass over the documents.
BLOCK_CHARACTERS = 4_000_000
TILE_DOCS, TILE_ITEMS, TILE_TERMS = 512, 512, 1024
#: 2^10 terms x 2^23 per digit x impacts under 2^20 stay below 2^53.
DIGIT = 23

#: Bytes of a term stay, capitals become small, all other ASCII becomes a blank.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Maximal runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: its length in terms, and the number and count of each term that the vocabulary has."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, sizes, places, counts = [], [0], [], []
            for text in batch.column("text").to_pylist():
                found = terms(text)
                known = Counter(map(number, found))
                known.pop(None, None)
                lengths.append(len(found))
                sizes.append(len(known))
                places += known.keys()
                counts += known.values()
            ends = pa.array(np.cumsum(sizes), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int64())) for values in (places, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<long>, counts array<long>")


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class ItemBlock:
    """Terms and weights of a block of items, handed out as dense tiles of one digit of the weights."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, items: int):
        order = np.argsort(columns, kind="stable")
        self.rows, self.columns, self.weights, self.items = rows[order], columns[order], weights[order], items
        self.digits = range(0, max(1, int(weights.max(initial=0)).bit_length()), DIGIT)

    def tile(self, first_item: int, first_term: int, digit: int) -> np.ndarray:
        low, high = np.searchsorted(self.columns, [first_term, first_term + TILE_TERMS])
        rows = self.rows[low:high] - first_item
        inside = (rows >= 0) & (rows < TILE_ITEMS)
        tile = np.zeros((min(TILE_ITEMS, self.items - first_item), TILE_TERMS))
        tile[rows[inside], self.columns[low:high][inside] - first_term] = self.weights[low:high][inside] >> digit & ((1 << DIGIT) - 1)
        return tile

    def scores(self, first_item: int, docs: np.ndarray, columns: np.ndarray, impacts: np.ndarray, n_docs: int) -> np.ndarray:
        """Exact scores of a tile of items (rows) and documents (columns)."""
        total = np.zeros((min(TILE_ITEMS, self.items - first_item), n_docs), np.int64)
        tiles = columns // TILE_TERMS
        for t in np.unique(tiles).tolist():
            here = tiles == t
            dense = np.zeros((TILE_TERMS, n_docs))
            dense[columns[here] - t * TILE_TERMS, docs[here]] = impacts[here]
            for digit in self.digits:
                total += (self.tile(first_item, t * TILE_TERMS, digit) @ dense).astype(np.int64) << digit
        return total


def best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest positive scores, equal ones by ascending id."""
    places = np.flatnonzero(scores > 0)
    if len(places) > top:
        places = places[scores[places] >= np.partition(scores[places], -top)[-top]]  # keeps all ties of the last place
    return places[np.lexsort((ids[places], -scores[places]))][:top]


def score_block(counted: DataFrame, block: ItemBlock, documents: int, all_terms: int, top: int) -> DataFrame:
    """The best documents of each task for each item of the block: item (its place in the block), doc_id, score."""
    shared = counted.sparkSession.sparkContext.broadcast(block)
    last = np.iinfo(np.int64).max

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * items.items
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(start, TILE_DOCS)
                ids = part.column("doc_id").fill_null(last).to_numpy(zero_copy_only=False)
                lengths = part.column("n").to_pylist()
                damping = np.array([75 + 25 * n * documents // all_terms for n in lengths], np.int64)
                docs = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy(zero_copy_only=False))
                columns, counts = (part.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
                impacts = 1_000_000_000 * counts // (1000 * counts + 12 * damping[docs])
                for first in range(0, items.items, TILE_ITEMS):
                    for i, row in enumerate(items.scores(first, docs, columns, impacts, part.num_rows), first):
                        found = np.flatnonzero(row > (kept[i][1][-1] - 1 if len(kept[i][1]) == top else 0))
                        if len(found):
                            all_ids, all_scores = np.concatenate([kept[i][0], ids[found]]), np.concatenate([kept[i][1], row[found]])
                            chosen = best(all_scores, all_ids, top)
                            kept[i] = all_ids[chosen], all_scores[chosen]
        for i, (ids, scores) in enumerate(kept):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), i)), pa.array(ids, mask=ids == last), pa.array(scores)], ["place", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(rank, "place long, doc_id long, score long")


def top_rows(found: DataFrame, top: int) -> DataFrame:
    """Rank the tasks' lists per item: first within groups of tasks, then over all."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    salted = found.withColumn("part", F.spark_partition_id() % 64)
    first = salted.withColumn("rank", F.row_number().over(Window.partitionBy("place", "part").orderBy(*order))).where(F.col("rank") <= top)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy(*order))).where(F.col("rank") <= top).drop("part")


def rank_block(rows: list[tuple[int, str]], docs: DataFrame, top: int) -> DataFrame:
    """The ``top`` documents of a block of items that one task can hold."""
    spark = docs.sparkSession
    wanted = [Counter(terms(text)) for _, text in rows]
    vocabulary = {term: k for k, term in enumerate(dict.fromkeys(term for item in wanted for term in item))}
    counted = stored(count_terms(docs, vocabulary), "term-counts")
    documents, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    cells = [(i, vocabulary[term], times * term_weight(documents, holding.get(vocabulary[term], 0)))
             for i, item in enumerate(wanted) for term, times in item.items()]
    found = score_block(counted, ItemBlock(*np.array(cells, np.int64).reshape(-1, 3).T, len(rows)), documents, all_terms, top)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(rows)], "place long, item_id long")
    return top_rows(found, top).join(F.broadcast(names), "place").select("item_id", "rank", "doc_id", "score")


def rank_documents(items: DataFrame, docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of each item: item_id, rank, doc_id, score.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and
    ``text``. Null texts have no terms; an item without terms, or without a
    document that shares one, has no rows. Rows that repeat an id are ranked one
    by one; a null id comes after all others of its score. Empty tables give no
    rows; other columns are ignored.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARACTERS
    numbered = items.select(F.col("item_id").cast("long"), "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    found = [rank_block(numbered.where(F.col("block") == b).drop("block").collect(), docs, top) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def rank_documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents of the folder closest to each benchmark item."""
    return rank_documents(load_table(spark, folder, "benchmark"), load_table(spark, folder, "documents"))


#: The same ranking over tables ``benchmark`` and ``documents``, in DuckDB's dialect.
RANKED_DOCUMENTS_SQL = """
WITH docs AS (SELECT row_number() OVER () AS row, doc_id, text FROM documents),
words AS (
    SELECT row, doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                  '[0-9a-z\\x{80}-\\x{10FFFF}]+')) AS term
    FROM docs),
sizes AS (SELECT row, count(*) AS n FROM words GROUP BY row),
corpus AS (SELECT count(*) AS documents, sum(n)::BIGINT AS terms FROM sizes),
counts AS (SELECT row, doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, corpus GROUP BY term),
impacts AS (
    SELECT doc_id, row, term, w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * documents) // terms))) AS impact
    FROM counts JOIN sizes USING (row) JOIN weights USING (term), corpus),
wanted AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[0-9a-z\\x{80}-\\x{10FFFF}]+')) AS term
    FROM benchmark),
scores AS (SELECT item_id, row, doc_id, sum(impact)::BIGINT AS score FROM wanted JOIN impacts USING (term) GROUP BY ALL HAVING sum(impact) > 0)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 20
"""
