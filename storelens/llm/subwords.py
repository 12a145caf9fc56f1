"""Encode and decode texts with a SentencePiece BPE model, giant documents in parallel.

A sequence of pieces is the model's own encoding of a text exactly when every
two neighbours are the encoding of their joined characters, and each text has
one such sequence. That turns encoding into a path search whose steps score 0
for a lawful neighbour and minus infinity for any other.

Giant documents are split into chunks. For every piece that may lie across a
chunk's left border, a pass over the chunk finds which pieces across its right
border it can lead to: a transfer matrix. Matrices combine by the max-plus
product, whatever the grouping, so one cheap pass over a document's matrices
fixes the piece at every border, and each chunk is then traced back on its own.
No piece goes on past the end of a word, so only a chunk's first and last words
need the search; the words between, and all of shorter documents, are looked up
one by one. The ids are the same either way.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import stored
from storelens.sources.tables import load_table

GIANT = 50_000
CHUNK = 8_192
CACHED_WORDS = 400_000
SPACE = "▁"
CODED = "doc_id long, part long, ids array<int>"

#: A piece across a border: how many characters of it lie beyond, and its text. The start of a document is (0, "").
State = tuple[int, str]


class Subwords:
    """Pieces of a model and the law of neighbours."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        whole = [i for i in range(self.model.get_piece_size()) if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        self.ids = {self.model.id_to_piece(i): i for i in whole}
        self.rank = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.words = WordIds(self.model)
        self.raw = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode() if p in self.ids else b""
                    for i, p in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]
        self.lawful = lru_cache(1_000_000)(lambda a, b: self.merged(a + b) == [x for x in (a, b) if x])

    def merged(self, text: str) -> list[str]:
        """Join the neighbours with the best-ranked union, leftmost first, until none is a piece."""
        parts = list(text)
        while True:
            joins = [(-self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.rank]
            if not joins:
                return parts
            i = min(joins)[1]
            parts[i: i + 2] = [parts[i] + parts[i + 1]]

    def pieces_at(self, text: str, start: int) -> Iterator[str]:
        """Pieces that begin at ``start``; a character outside the model is one by itself."""
        for stop in range(start + 1, min(start + self.longest, len(text)) + 1):
            piece = text[start:stop]
            if (piece in self.rank or stop == start + 1) and self.lawful("", piece):
                yield piece

    def ids_of(self, piece: str) -> list[int]:
        return [self.ids[piece]] if piece in self.ids else [self.model.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]

    def border_states(self, before: str, after: str) -> list[State]:
        """Every piece that starts before a border and reaches it."""
        text, border = before + after, len(before)
        return [(start + len(p) - border, p) for start in range(max(0, border - self.longest), border)
                for p in self.pieces_at(text, start) if start + len(p) >= border] if before else [(0, "")]

    def reach(self, body: str, after: str, entries: list[State]) -> list[dict[str, tuple[int, str | None]]]:
        """Per place, the pieces that end there with the entries (as bits) that lead to them and one piece before each."""
        text = body + after
        ends: list[dict[str, tuple[int, str | None]]] = [{} for _ in range(len(text) + 1)]
        for bit, (place, piece) in enumerate(entries):
            ends[place][piece] = (1 << bit, None)
        for place in range(len(body)):
            if ends[place]:
                for piece in self.pieces_at(text, place):
                    lawful = [(u, bits) for u, (bits, _) in ends[place].items() if self.lawful(u, piece)]
                    if lawful:
                        bits = 0
                        for _, more in lawful:
                            bits |= more
                        ends[place + len(piece)][piece] = (bits, lawful[0][0])
        return ends

    def transfer(self, before: str, body: str, after: str) -> tuple[list[State], list[State], np.ndarray]:
        """Entry states, exit states and the max-plus matrix between them."""
        entries, (first, last) = self.border_states(before, body), word_starts(body)
        ends = self.reach(body[last:], after, [(0, "")] if last else entries)
        exits = [(place - len(body) + last, piece, bits) for place in range(len(body) - last, len(ends)) for piece, (bits, _) in ends[place].items()]
        arriving = (1 << len(entries)) - 1
        if last:
            arriving = 0
            for bits, _ in self.reach(body[:first], "", entries)[first].values():
                arriving |= bits
            exits = [(place, piece, arriving) for place, piece, _ in exits]
        matrix = np.array([[0.0 if bits >> i & 1 else -np.inf for _, _, bits in exits] for i in range(len(entries))])
        return entries, [(place, piece) for place, piece, _ in exits], matrix.reshape(len(entries), len(exits))

    def trace(self, body: str, after: str, entry: State, leave: State) -> list[int]:
        """Ids of the pieces that start in the chunk, on the path between two states."""
        first, last = word_starts(body)
        if not last:
            return self._path(self.reach(body, after, [entry]), entry, len(body) + leave[0], leave[1])
        head = self.reach(body[:first], "", [entry])
        ids = self._path(head, entry, first, next(iter(head[first])))
        ids += np.frombuffer(self.words.encode(body[first:last].replace(SPACE, " ")), "i4").tolist()
        tail = self.reach(body[last:], after, [(0, "")])
        return ids + self._path(tail, (0, ""), len(body) - last + leave[0], leave[1])

    def _path(self, ends: list[dict[str, tuple[int, str | None]]], entry: State, place: int, piece: str) -> list[int]:
        path = []
        while (place, piece) != entry:
            path.append(piece)
            place, piece = place - len(piece), ends[place][piece][1]
        return [i for piece in reversed(path) for i in self.ids_of(piece)]


class WordIds(dict):
    """Ids of words with the spaces before them; remembers a bounded number of words."""

    def __init__(self, model):
        super().__init__()
        self._encode, self._split = model.encode, re.compile(" *[^ ]+| +").findall

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = array("i", self._encode(word[1:])).tobytes()  # the library puts the first space back
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text that begins with a space, as 32-bit integers."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, self._split(text)))


def word_starts(body: str) -> tuple[int, int]:
    """First and last place within the chunk where a space follows another character; zeros if there is none."""
    first = next((m.start() + 1 for m in re.finditer(f"[^{SPACE}]{SPACE}", body)), 0)
    last = next((k for k in range(len(body) - 1, 0, -1) if body[k] == SPACE != body[k - 1]), 0)
    return first, last


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Max-plus product."""
    return (left[:, :, None] + right[None]).max(1, initial=-np.inf)


def border_path(chunks: list[tuple[list[State], list[State], np.ndarray]]) -> list[State]:
    """The state at every border of a document, from its chunks' matrices."""
    so_far, rows = np.zeros((1, 1)), []
    for (_, exits, matrix), (entries, _, _) in zip(chunks, [*chunks[1:], (None, None, None)], strict=True):
        so_far = combine(so_far, matrix)
        order = range(len(exits)) if entries is None else [exits.index(e) if e in exits else -1 for e in entries]
        so_far = np.array([[so_far[0, k] if k >= 0 else -np.inf for k in order]])
        rows.append(so_far[0])
    states = [int(np.argmax(rows[-1]))]
    path = [chunks[-1][1][states[0]]]
    for k in range(len(chunks) - 1, 0, -1):
        column = chunks[k][1].index(path[0])
        path.insert(0, chunks[k][0][int(np.argmax(rows[k - 1] + chunks[k][2][:, column]))])
    return [(0, ""), *path]


_MODELS: dict[str, Subwords] = {}


def subwords(path: str) -> Subwords:
    """The worker's copy of a model, kept between tasks."""
    if path not in _MODELS:
        _MODELS[path] = Subwords(path)
    return _MODELS[path]


def encode_texts(docs: DataFrame, model: str, giant: int = GIANT, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, part, ids): the ids of every text of ``docs`` (doc_id, text), those of giant texts in several parts.

    Null and empty texts have one part without ids. ``doc_id`` must be unique
    among giant texts. An empty table gives no rows; other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = subwords(model).words.encode
        for batch in batches:
            for low in range(0, len(batch), 512):
                part = batch.iloc[low: low + 512]
                ids = [np.frombuffer(encode(f" {text}") if text else b"", "i4") for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "part": 0, "ids": ids})

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = subwords(model)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                text = own.model.normalize(text)
                at = list(range(0, len(text), chunk))
                yield pd.DataFrame({
                    "doc_id": doc_id, "part": range(len(at)), "before": [text[max(0, i - own.longest): i] for i in at],
                    "body": [text[i: i + chunk] for i in at], "after": [text[i + chunk: i + chunk + own.longest] for i in at]})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = subwords(model)
        for batch in batches:
            found = [own.transfer(*x) for x in zip(batch["before"], batch["body"], batch["after"], strict=True)]
            pack = lambda states: [{"place": place, "piece": piece} for place, piece in states]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "part": batch["part"], "entries": [pack(a) for a, _, _ in found],
                                "exits": [pack(b) for _, b, _ in found], "matrix": [m.ravel() for _, _, m in found]})

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        unpack = lambda states: [(s["place"], s["piece"]) for s in states]
        chunks = [(unpack(a), unpack(b), np.reshape(m, (len(a), len(b)))) for a, b, m in zip(rows["entries"], rows["exits"], rows["matrix"], strict=True)]
        path = [{"place": place, "piece": piece} for place, piece in border_path(chunks)]
        return pd.DataFrame({"doc_id": rows["doc_id"], "part": rows["part"], "entry": path[:-1], "leave": path[1:]})

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = subwords(model)
        for batch in batches:
            ids = [own.trace(body, after, (a["place"], a["piece"]), (b["place"], b["piece"]))
                   for body, after, a, b in zip(batch["body"], batch["after"], batch["entry"], batch["leave"], strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "part": batch["part"], "ids": ids})

    state = "struct<place: int, piece: string>"
    large = docs.where(F.length("text") > giant).mapInPandas(split, "doc_id long, part long, before string, body string, after string")
    chunks = stored(large.repartition("doc_id", "part"), "chunks")
    matrices = chunks.mapInPandas(scan, f"doc_id long, part long, entries array<{state}>, exits array<{state}>, matrix array<double>")
    borders = matrices.groupBy("doc_id").applyInPandas(connect, f"doc_id long, part long, entry {state}, leave {state}")
    traced = chunks.join(borders, ["doc_id", "part"]).mapInPandas(trace, CODED)
    return docs.where(F.length("text") <= giant).mapInPandas(whole, CODED).unionByName(traced)


def decode_parts(coded: DataFrame, model: str) -> DataFrame:
    """Adds ``text`` to coded parts; a document's texts joined in the order of its parts give the document."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw = subwords(model).raw
        for batch in batches:
            for low in range(0, len(batch), 512):
                part = batch.iloc[low: low + 512]
                texts = [b"".join(map(raw.__getitem__, ids.tolist())).decode("utf-8", "replace") for ids in part["ids"]]
                # The encoder puts one space before a document.
                yield part.assign(text=[text if k else text[1:] for k, text in zip(part["part"], texts, strict=True)])

    return coded.mapInPandas(decode, f"{CODED}, text string")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document of the folder, with a checksum of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_parts(encode_texts(load_table(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", "part", F.size("ids").alias("tokens"), "ids", F.crc32("text").alias("text_crc32"))
