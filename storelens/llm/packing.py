"""Pack tokenised examples into training sequences by vector bin packing.

Every sequence has three limits: tokens, segments (pieces of examples) and
loss-bearing tokens. An example goes to the open sequence, among those it fits
in, whose remaining room has the largest dot product with the example's own
needs. When it fits nowhere and no more sequences may be open, the roomiest one
is filled up with a piece of it and closed.

Each task packs its own rows, so nothing is shuffled, a task holds only one
batch of texts and a bounded number of open sequences, and a task that runs
again yields the same pieces. What is open at the end of a task is poured into
as few sequences as possible; the last one is cut at powers of two, the lengths
that trainers take without padding.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.common import long
from storelens.sources.tables import load_table

MAX_TOKENS = 4096
MAX_SEGMENTS = 2048
OPEN_SEQUENCES = 32
END_ID = 2
CACHED_WORDS = 400_000

PIECES = T.StructType(
    [long("doc_id"), long("start"), long("length"), long("ids_crc32"), long("doc_tokens"), long("sequence_id"),
     long("offset"), long("loss_tokens")]
)


#: Byte-level vocabularies write a byte without a printable Latin-1 character as one from 256 on, in order.
BYTE_LETTERS = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}


class WordTokenizer(dict):
    """Token ids of whole texts, looked up word by word.

    The vocabulary never joins characters across white space, nor letters with
    the sign or digit after them, so the ids of a text are the joined ids of its
    words, and each distinct word is encoded once. Only the cache is bounded.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._encode, self._pieces = tokenizer.encode, tokenizer.model.tokenize
        self._split = re.compile(r"([^\W\d_]+)([!-;=-@\[-`{-~][^<]*)?").fullmatch

    def __missing__(self, word: str) -> bytes:
        plain = word.lower() if word.isascii() else word
        found = self._split(plain)
        if found and found[2] and found[1].isalpha():
            ids = self[found[1]] + self[found[2]]
        elif plain != word:
            ids = self[plain]
        elif word.isalpha() and word == word.lower() and is_normalized("NFC", word):  # nothing to normalise or to split
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = array("I", [token.id for token in self._pieces(letters)]).tobytes()
        else:
            ids = array("I", self._encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return [b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) for text in texts]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a vocabulary file, kept between tasks."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


class Packer:
    """Places examples in sequences and hands back the pieces of each closed sequence."""

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int, first_id: int):
        self.limits = np.array([max_tokens, max_segments, max_loss], float)
        self.room = np.zeros((0, 3))
        self.pieces: list[list[tuple[int, int, int, int]]] = []
        self.next_id = first_id

    def _close(self, k: int) -> Iterator[tuple[int, ...]]:
        offset = 0
        for row, start, length, loss in self.pieces.pop(k):
            yield row, start, length, self.next_id, offset, loss
            offset += length
        self.next_id += 1
        self.room = np.delete(self.room, k, 0)

    def _put(self, k: int, row: int, start: int, length: int, loss: int) -> None:
        self.pieces[k].append((row, start, length, loss))
        self.room[k] -= (length, 1, loss)

    def _open(self) -> int:
        self.room = np.vstack([self.room, self.limits])
        self.pieces.append([])
        return len(self.pieces) - 1

    def add(self, row: int, start: int, stop: int, loss_from: int, most_open: int = OPEN_SEQUENCES) -> Iterator[tuple[int, ...]]:
        """Place tokens ``start`` to ``stop`` of an example; tokens from ``loss_from`` on bear loss."""
        while start < stop:
            need = np.array([stop - start, 1, max(0, stop - max(start, loss_from))], float)
            fits = np.flatnonzero((self.room >= need).all(1))
            if len(fits):
                k = int(fits[np.argmax((self.room[fits] / self.limits**2) @ need)])
                length = stop - start
            else:
                k = self._open() if len(self.pieces) < most_open else int(np.argmax(self.room[:, 0]))
                tokens, _, loss = self.room[k]
                length = int(min(stop - start, tokens, max(0, loss_from - start) + loss))
            self._put(k, row, start, length, max(0, start + length - max(start, loss_from)))
            start += length
            if self.room[k].min() < 1:
                yield from self._close(k)

    def finish(self, loss_from: dict[int, int]) -> Iterator[tuple[int, ...]]:
        """Pour what is still open into as few sequences as possible, the last cut at powers of two."""
        left = [piece for pieces in self.pieces for piece in pieces]
        self.room, self.pieces = np.zeros((0, 3)), []
        for row, start, length, _ in left:
            yield from self.add(row, start, start + length, loss_from[row], most_open=1)
        left = [piece for pieces in self.pieces for piece in pieces]
        total = sum(length for _, _, length, _ in left)
        self.room, self.pieces = np.zeros((0, 3)), []
        while total:
            size, k = 1 << (total.bit_length() - 1), self._open()
            total -= size
            while size:
                row, start, length, _ = left.pop(0)
                taken = min(size, length)
                self._put(k, row, start, taken, max(0, start + taken - max(start, loss_from[row])))
                if taken < length:
                    left.insert(0, (row, start + taken, length - taken, 0))
                size -= taken
            yield from self._close(k)


def pack_examples(examples: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS,
                  max_loss: int | None = None) -> DataFrame:
    """Pack examples ``(doc_id, text[, prompt])`` into sequences; one row per piece.

    An example's ids are those of its prompt, its text and one end id; the
    prompt bears no loss. A null prompt or text counts as empty, so every row
    yields at least its end id. Repeated rows and ties are packed one by one;
    an empty table gives no pieces; other columns are ignored.
    """
    prompt = F.coalesce("prompt", F.lit("")) if "prompt" in examples.columns else F.lit("")
    rows = examples.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), prompt.alias("prompt"))
    loss_limit = max_loss or max_tokens
    end = array("I", [END_ID]).tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(tokenizer_path).encode
        packer = Packer(max_tokens, max_segments, loss_limit, TaskContext.get().partitionId() << 33)
        held: dict[int, tuple[int, bytes, int]] = {}
        number = 0

        def frame(found: list[tuple[int, ...]]) -> pd.DataFrame:
            out = []
            for row, start, length, sequence, offset, loss in found:
                doc_id, ids, _ = held[row]
                out.append((doc_id, start, length, zlib.crc32(memoryview(ids)[4 * start: 4 * (start + length)]), len(ids) // 4,
                            sequence, offset, loss))
            return pd.DataFrame(out, columns=PIECES.names)

        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.iloc[low: low + 256]
                found: list[tuple[int, ...]] = []
                texts, prompts = encode(part["text"].tolist()), encode(part["prompt"].tolist())
                for doc_id, before, ids in zip(part["doc_id"].tolist(), prompts, texts, strict=True):
                    held[number] = (doc_id, before + ids + end, len(before) // 4)
                    found += packer.add(number, 0, len(held[number][1]) // 4, len(before) // 4)
                    number += 1
                yield frame(found)
                waiting = {piece[0] for pieces in packer.pieces for piece in pieces}
                held = {row: value for row, value in held.items() if row in waiting}
        yield frame(list(packer.finish({row: value[2] for row, value in held.items()})))

    return rows.mapInPandas(pack, PIECES)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder packed into sequences of at most 4,096 tokens."""
    return pack_examples(load_table(spark, folder, "documents"), word_vocabulary())


def word_vocabulary() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
