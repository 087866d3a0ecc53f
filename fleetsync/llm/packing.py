"""Packing of tokenized documents into sequences of one length, balanced by attention cost.

A task tokenizes its documents and packs them in groups of bounded size, so nothing is
shuffled. Within a group the number of sequences is the least that can hold all tokens.
Pieces go in descending length to the sequence of lowest estimated cost that still has
room; a piece that fits nowhere whole is cut, so a group wastes less than one sequence.
"""

from __future__ import annotations

import functools
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
GROUP_TOKENS = 1 << 22
END_ID = 2
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordTokens(dict):
    """Token ids of words as bytes of little-endian 32-bit numbers, tokenized when first asked for.

    Serves tokenizers that drop white space, so that a text's ids are its words' ids in a
    row. Lower-case words of letters alone skip the normalizer, which would not change
    them; closing punctuation is a token group of its own.
    """

    SIZE = 1_200_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        # The byte-level alphabet: printable Latin-1 bytes stand for themselves, others follow from 256.
        self.letters = {b: 256 + i for i, b in enumerate(rest)}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.SIZE:
            self.clear()
        text = word.decode("utf-8", "replace")
        if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            ids = [t.id for t in self.tokenizer.model.tokenize(word.decode("latin-1").translate(self.letters))]
            found = np.array(ids, "<u4").tobytes()
        elif word[-1:] in b".,;:!?" and text[:-1].isalpha():
            found = self[word[:-1]] + self[word[-1:]]
        else:
            found = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        # Special tokens are matched before case is folded, so such texts keep their case.
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


@functools.lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One table for each Python worker."""
    return WordTokens(path)


def pack(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every token once.

    A piece of n tokens costs ``linear * n + quadratic * n * n``. Ties go to the earlier
    document and the earlier sequence.
    """
    pieces, sequence = [], 0
    rest = []
    for doc, n in enumerate(lengths.tolist()):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if n % capacity:
            rest.append((n % capacity, doc))
    count = -(-sum(n for n, _ in rest) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    for n, doc in sorted(rest, key=lambda x: (-x[0], x[1])):
        start = int(lengths[doc]) - n
        while n:
            fits = room >= n
            to = int(np.argmin(np.where(fits, cost, np.inf))) if fits.any() else int(np.argmax(room))
            part = min(n, int(room[to]))
            pieces.append((doc, start, part, sequence + to, capacity - int(room[to])))
            room[to] -= part
            cost[to] += linear * part + quadratic * part * part
            start, n = start + part, n - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, group_tokens: int = GROUP_TOKENS, linear: float = 1.0, quadratic: float = 1 / 4096) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every row's text is tokenized whole and closed by ``end_id``; a null or empty text is
    that id alone. ``tokenizer`` is the path of a tokenizer file that every executor can
    open. Repeated rows are packed each on its own. ``sequence_id`` is unique over all
    tasks and the same when a task is repeated.
    """
    end = np.array([end_id], "<u4").tobytes()

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size, base = word_tokens(tokenizer), [], 0, TaskContext.get().partitionId() << 33

        def rows() -> pa.RecordBatch:
            nonlocal base
            lengths = np.array([len(ids) // 4 for _, ids in held])
            out = []
            for doc, start, n, sequence, offset in pack(lengths, capacity, linear, quadratic):
                out.append((held[doc][0], start, n, zlib.crc32(held[doc][1][4 * start : 4 * (start + n)]), int(lengths[doc]), base + sequence, offset))
            base += 1 + max(x[5] for x in out) - base
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py() or b"") + end
                held.append((doc_id, ids))
                size += len(ids) // 4
                if size >= group_tokens:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(tasks, SCHEMA)


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents of a folder of tables, packed into sequences of 4,096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(folder, TOKENIZER))
