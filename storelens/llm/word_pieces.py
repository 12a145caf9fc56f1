"""Encode and decode texts with a byte-pair vocabulary, merging through segment trees.

A word starts as the letters of its bytes. The leaves of a segment tree hold the
merge rank of every two neighbours, each inner node the least of its two
children, so the root names the leftmost pair of lowest rank. Joining a pair
changes three leaves, each in logarithmic time, until no pair can be merged. A
word of n letters therefore takes n log n steps: a megabyte without a blank is
no harder, letter for letter, than ordinary words.

Merges never cross white space, so a text is encoded word by word. The new short
words of a batch stand side by side, a tree in each column, and take their steps
together; long words get a tree of their own. Each worker remembers a bounded
number of short words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import by_bytes
from storelens.llm.packing import BYTE_LETTERS, word_vocabulary
from storelens.sources.tables import load_table

CACHED_WORDS = 600_000
#: Longest word that shares its steps with others, and that is remembered.
SHORT = 64
TOGETHER = 8192
NO_PAIR = 1 << 62


class Merges:
    """Merge rules of a vocabulary: the rank of a pair of ids, and the id that each rank makes."""

    def __init__(self, ids: dict[str, int], merges: list[list[str]]):
        self.made = np.array([ids[a + b] for a, b in merges])
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges])
        self.pairs, self.ranks = np.unique(pairs, return_index=True)
        self.rank = dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))

    def alone(self, word: list[int]) -> list[int]:
        """Join the leftmost pair of lowest rank of one word until none is left."""
        n, rank = len(word), self.rank.get
        leaves = 1 << (n - 1).bit_length()
        tree = [NO_PAIR] * (2 * leaves)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))

        def leaf(i: int) -> int:
            found = rank(word[i] << 32 | word[after[i]]) if after[i] < n else None
            return NO_PAIR if found is None else found << 32 | i

        tree[leaves: leaves + n] = map(leaf, range(n))
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(i: int, value: int) -> None:
            node = leaves + i
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        while tree[1] != NO_PAIR:
            i, rank_of_root = tree[1] & 0xFFFFFFFF, tree[1] >> 32
            gone = after[i]
            word[i], after[i] = int(self.made[rank_of_root]), after[gone]
            if after[i] < n:
                before[after[i]] = i
            update(gone, NO_PAIR)
            update(i, leaf(i))
            if before[i] >= 0:
                update(before[i], leaf(before[i]))
        kept, i = [], 0
        while i < n:
            kept.append(word[i])
            i = after[i]
        return kept

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of pairs; ``right`` is -1 beyond the end of a word."""
        pair = left << 32 | right
        k = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((right >= 0) & (self.pairs[k] == pair), self.ranks[k] << 32 | place, NO_PAIR)

    def together(self, ids: np.ndarray) -> np.ndarray:
        """The same for many words, one per column, each padded with -1; what a merge removes becomes -1 too."""
        n, words = ids.shape
        leaves = 1 << (n - 1).bit_length()
        ids = np.vstack([ids, np.full((1, words), -1)])
        after, before = (np.repeat(np.arange(n + 1)[:, None] + step, words, 1) for step in (1, -1))
        tree = np.full((2 * leaves, words), NO_PAIR)
        tree[leaves: leaves + n] = self._leaves(ids[:-1], ids[1:], np.arange(n)[:, None])
        level = leaves
        while level > 1:
            tree[level // 2: level] = np.minimum(tree[level: 2 * level: 2], tree[level + 1: 2 * level: 2])
            level //= 2
        word = np.arange(words)
        while True:
            word = word[tree[1, word] != NO_PAIR]
            if not len(word):
                return ids[:-1]
            root = tree[1, word]
            i = root & 0xFFFFFFFF
            gone = after[i, word]
            right = after[gone, word]
            ids[i, word], ids[gone, word] = self.made[root >> 32], -1
            after[i, word], before[right, word] = right, i
            left = np.where(before[i, word] < 0, i, before[i, word])  # the first letter has no pair before it: its own leaf is set twice
            tree[leaves + gone, word] = NO_PAIR
            for place in (left, i):
                tree[leaves + place, word] = self._leaves(ids[place, word], ids[after[place, word], word], place)
            node, column = leaves + np.concatenate([gone, left, i]), np.concatenate([word, word, word])
            for _ in range(leaves.bit_length() - 1):
                node >>= 1
                tree[node, column] = np.minimum(tree[2 * node, column], tree[2 * node + 1, column])


class WordPieces:
    """Ids of texts for a vocabulary file of the tokenizers library.

    The library's own rules normalise words and cut them into pre-tokens; the
    merges are made here.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        rules = Tokenizer.from_file(path)
        self._normalise, self._library_cut = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self._plain_cut = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+").findall  # the file's pattern for printable ASCII
        self.ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.merges = Merges(self.ids, spec["model"]["merges"])
        letters = [c for c in self.ids if len(c) == 1]
        self.first, self.last = np.full((2, 1 + max(map(ord, letters))), -1)
        for c in letters:
            self.first[ord(c)], self.last[ord(c)] = self.ids[c], self.ids[c + end]
        self.names = [name for name, _ in sorted((self.ids | {t["content"]: t["id"] for t in spec["added_tokens"]}).items(), key=lambda x: x[1])]
        self.special = {token["content"]: np.int32(token["id"]).tobytes() for token in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.words: dict[str, bytes] = {}
        self.parts = dict(self.special)

    def _cut(self, word: str) -> list[str]:
        """Pre-tokens of a word, written in the letters of their bytes."""
        if word.isascii() and word.isprintable() and "<" not in word:
            return self._plain_cut(word.lower())
        if word.isalpha() and is_normalized("NFC", word) and word == word.lower():
            return [word.encode().decode("latin-1").translate(BYTE_LETTERS)]
        found = []
        for part in self._special.split(word):
            found += [part] if part in self.special else [letters for letters, _ in self._library_cut(self._normalise(part))] if part else []
        return found

    def _encode(self, parts: list[str]) -> Iterator[bytes]:
        """Ids of pre-tokens; ones of similar length, at best sorted, share their steps."""
        sizes = np.array([len(p) for p in parts])
        codes = np.frombuffer("".join(parts).encode("utf-16-le"), np.uint16)
        ids, ends = self.first[codes], np.cumsum(sizes)
        ids[ends - 1] = self.last[codes[ends - 1]]
        n = int(sizes.max())
        if n > SHORT:
            yield from (np.array(self.merges.alone(word.tolist()), np.int32).tobytes() for word in np.split(ids, ends[:-1]))
            return
        table = np.full((len(parts), n), -1)
        table[np.arange(n) < sizes[:, None]] = ids
        table = self.merges.together(np.ascontiguousarray(table.T)).T
        flat, ends = table[table >= 0].astype(np.int32).tobytes(), 4 * np.cumsum((table >= 0).sum(1))
        yield from (flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True))

    def _learn(self, words: set[str]) -> None:
        cut = {word: self._cut(word) for word in words}
        new = sorted({part for parts in cut.values() for part in parts} - self.parts.keys(), key=len)
        for low in range(0, len(new), TOGETHER):
            some = new[low: low + TOGETHER]
            self.parts.update(zip(some, self._encode(some), strict=True))
        self.words.update((word, b"".join(map(self.parts.__getitem__, parts))) for word, parts in cut.items())

    def _forget(self, words: set[str]) -> None:
        """Drop the long ones of the words, and everything once there is too much."""
        if len(self.words) + len(self.parts) > CACHED_WORDS:
            self.words, self.parts = {}, dict(self.special)
        elif any(len(word) > SHORT for word in words):
            self.words, self.parts = ({w: ids for w, ids in known.items() if len(w) <= SHORT} for known in (self.words, self.parts))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as 32-bit integers."""
        for some in by_bytes(texts):
            split = [text.replace("\n", " ").split(" ") for text in texts[some]]
            new = set().union(*split) - self.words.keys()
            self._learn(new)
            yield from (b"".join(map(self.words.__getitem__, words)) for words in split)
            self._forget(new)

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.names.__getitem__, ids.tolist()))


_LOADED: dict[str, WordPieces] = {}


def vocabulary(path: str) -> WordPieces:
    """The worker's copy of a vocabulary, kept between tasks."""
    if path not in _LOADED:
        _LOADED[path] = WordPieces(path)
    return _LOADED[path]


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` text of every row.

    The decoded text is that of ``decode_ids``. Null texts count as empty: no
    ids and an empty decoded text. Rows with equal or null ids are encoded one
    by one, an empty table gives no rows, and other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for some in by_bytes(texts):
                found = list(words.encode(texts[some]))
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))])
                decoded = pa.array([words.decode(np.frombuffer(one, np.int32)) for one in found], pa.string())
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[some], lists, decoded], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def decode_ids(path: str) -> Callable[[str], Column]:
    """A column function from ids to the written forms of their pieces, joined by blanks. Null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(path)
        for lists in batches:
            yield pa.array([words.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in lists], pa.string())

    return decode


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of the ids and the decoded text of every document of the folder."""
    found = encode_texts(load_table(spark, folder, "documents"), word_vocabulary())
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
