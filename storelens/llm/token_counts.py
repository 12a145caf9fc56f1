"""Keep exact token counts of documents up to date while they are edited.

A document's pre-tokens are kept as the leaves of a segment tree whose nodes
hold sums of characters and tokens. An edit re-encodes only the leaves that it
touches plus the little context on which the split into pre-tokens depends, up
to the first old leaf border that the new split meets again; then the sums on
the way to the root are mended.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF = 32
CONTEXT = 2
CACHED_WORDS = 1_000_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PreTokenCounts(dict):
    """Number of tokens of each pre-token; remembers a bounded number of them."""

    def __init__(self, ranks: str):
        super().__init__()
        import regex
        import tiktoken

        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}).encode_ordinary
        self.split = regex.compile(PATTERN).finditer
        self.pieces = regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[piece] = count = len(self._encode(piece))
        return count


class TokenTree:
    """Segment tree over runs of pre-tokens; ``sums[1]`` is (characters, tokens) of the document."""

    def __init__(self, text: str, counts: PreTokenCounts):
        self.text, self.counts, self.encoded = text, counts, 0
        pieces = counts.pieces(text)
        sizes = np.array([list(map(len, pieces)), list(map(counts.__getitem__, pieces))], np.int64).reshape(2, -1)
        leaves = max(1, -(-len(pieces) // LEAF))
        self.width = 1 << (leaves - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        if pieces:
            self.sums[self.width: self.width + leaves] = np.add.reduceat(sizes, np.arange(0, len(pieces), LEAF), 1).T
        level = self.width
        while level > 1:
            self.sums[level // 2: level] = self.sums[level: 2 * level: 2] + self.sums[level + 1: 2 * level: 2]
            level //= 2
        self.pieces = len(pieces)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where it starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node, start

    def _set(self, leaf: int, characters: int, tokens: int) -> None:
        change = np.array([characters, tokens]) - self.sums[leaf]
        while leaf:
            self.sums[leaf] += change
            leaf //= 2

    def edit(self, start: int, stop: int, insert: str) -> None:
        """Replace the characters from ``start`` to ``stop``; places beyond the end mean the end."""
        start = min(max(start, 0), len(self.text))
        stop = min(max(stop, start), len(self.text))
        first, low = self._leaf_at(min(max(0, start - CONTEXT), max(0, len(self.text) - 1)))
        last, border = first, low + int(self.sums[first, 0])
        self.text = self.text[:start] + insert + self.text[stop:]
        shift = len(insert) - (stop - start)
        ends, tokens, place = [], [], low
        for found in self.counts.split(self.text, low):
            place = found.end()
            ends.append(place)
            tokens.append(self.counts[found[0]])
            while last < 2 * self.width - 1 and (border < stop or border + shift < place):
                last += 1
                border += int(self.sums[last, 0])
            if border >= stop and border + shift == place:
                break
        self.encoded += len(ends)
        share = -(-len(ends) // (last - first + 1)) or 1
        for k, leaf in enumerate(range(first, last + 1)):
            own = ends[k * share: (k + 1) * share]
            before = ends[k * share - 1] if k and own else low
            self._set(leaf, own[-1] - before if own else 0, sum(tokens[k * share: (k + 1) * share]))


def edited_token_counts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Token counts of documents before and after their edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of (start, stop,
    insert) that are applied in order, each to the text that the one before it
    left. A null text counts as empty, a null array or edit as none, a null
    insert as a deletion. Repeated rows are counted one by one; an empty table
    gives no rows.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = PreTokenCounts(path)
        for batch in batches:
            rows = []
            for doc_id, text, edits in zip(batch["doc_id"], batch["text"], batch["edits"], strict=True):
                tree = TokenTree(text or "", counts)
                before = tree.tokens
                for edit in edits:
                    tree.edit(edit["start"], edit["stop"], edit["insert"])
                rows.append((doc_id, before, tree.tokens, tree.pieces, tree.encoded))
            yield pd.DataFrame(rows, columns=["doc_id", "tokens_before", "tokens_after", "pre_tokens", "encoded_again"])

    whole = F.filter(F.coalesce("edits", F.array()), lambda e: e["start"].isNotNull() & e["stop"].isNotNull())
    edits = F.transform(whole, lambda e: F.struct(
        e["start"].alias("start"), e["stop"].alias("stop"), F.coalesce(e["insert"], F.lit("")).alias("insert")))
    return docs.select("doc_id", "text", edits.alias("edits")).mapInPandas(
        count, "doc_id long, tokens_before long, tokens_after long, pre_tokens long, encoded_again long")
