"""SentencePiece encoding as a max-plus scan, and decoding.

The best segmentation of a text is the path of highest total score through its pieces. No
piece runs from a word into the next, so ordinary texts are solved word by word, each
distinct word once. A giant document is split into chunks anywhere, even inside words. How
far a piece reaches over a chunk's edge is the edge's state. Each chunk yields a matrix of
best scores from entry to exit state; these combine associatively in the max-plus sense
into the scores at every edge, after which each chunk finds its pieces on its own. All
chunks of a stretch advance together, one character a step.

Of segmentations with equal scores the one with the shortest last piece wins, then the
shortest before it, and so on, so the ids do not depend on where a text was cut.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetsync.llm.text import mix

VOCABULARY = "piece_bpe_32k.model"
CHUNK_CHARS = 512
STRETCH_CHUNKS = 256
GIANT_CHARS = 65_536
SPACE, LITERAL_SPACE_MARK, PAD = 0x2581, 0x110000, 0x110001
BYTE_SCORE = -12.0
SCORE_STEP = 2.0**-20  # sums of multiples of this are exact, whatever their order
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SIEVE = np.uint64((1 << 20) - 1)


class Pieces:
    """Piece scores by hash. A vocabulary of merge ranks has no probabilities; a piece then scores minus ln of its rank."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        text = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {int(text[i][3:5], 16): i for i in range(len(text)) if model.is_byte(i)}
        ids = [i for i in range(len(text)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        score = np.array([model.get_score(i) for i in ids])
        if np.all(score == np.round(score)):
            score = -np.log(np.arange(len(ids)) + 2.0)
        self.score = np.round(score / SCORE_STEP) * SCORE_STEP
        self.ids, self.longest = np.array(ids, np.int32), max(len(text[i]) for i in ids)
        self.spelled = [t.replace(chr(SPACE), " ").encode() for t in text]
        for b, i in self.bytes.items():
            self.spelled[i] = bytes([b])
        hashes = np.zeros(len(ids), np.uint64)
        for k, i in enumerate(ids):
            h = np.zeros(1, np.uint64)
            for c in text[i]:
                h = mix(h * _BASE + np.uint64(ord(c)))
            hashes[k] = h[0]
        self.index = pd.Index(hashes)
        self.likely = np.zeros(int(_SIEVE) + 1, bool)
        self.likely[hashes & _SIEVE] = True


@functools.lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def piece_gains(codes: np.ndarray, vocabulary: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Score and number of the piece of each length that ends at each place of each column of ``codes``.

    Both are indexed by place, length - 1 and column; the score is -inf where no piece fits.
    A character can always be spelled in bytes, which counts as piece -1.
    """
    height, columns = codes.shape
    gain = np.full((height + 1, vocabulary.longest, columns), -np.inf)
    which = np.full(gain.shape, -1, np.int32)
    h = np.zeros(codes.shape, np.uint64)
    for n in range(1, min(vocabulary.longest, height) + 1):
        h = mix(h[: height - n + 1] * _BASE + codes[n - 1 :])
        at = np.flatnonzero(vocabulary.likely[h & _SIEVE])
        found = vocabulary.index.get_indexer(h.ravel()[at])
        at, found = at[found >= 0], found[found >= 0]
        gain[at // columns + n, n - 1, at % columns] = vocabulary.score[found]
        which[at // columns + n, n - 1, at % columns] = found
    spelled = (codes != PAD) & (gain[1:, 0] < BYTE_SCORE)
    gain[1:, 0][spelled], which[1:, 0][spelled] = BYTE_SCORE, -1
    return gain, which


def chunk_matrices(gain: np.ndarray, size: int) -> np.ndarray:
    """Best scores of each chunk by entry and exit state, indexed by chunk, entry and exit."""
    states = gain.shape[1]
    best = np.full((states + len(gain), gain.shape[2], states), -np.inf)
    best[np.arange(states, 2 * states), :, np.arange(states)] = 0.0
    for t in range(1, len(gain)):
        reached = (best[t : t + states][::-1] + gain[t][:, :, None]).max(0)
        np.maximum(best[states + t], reached, out=best[states + t])
    return best[states + size :].transpose(1, 2, 0)


def best_pieces(gain: np.ndarray, which: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Last piece of the best path to each place, its length, and the place where that path entered.

    ``entry`` holds the scores with which paths enter at the first places. The length is 0
    where the best path enters at the place itself.
    """
    reach, columns = gain.shape[1], np.arange(gain.shape[2])
    best = np.full((reach + max(len(gain), len(entry)), len(columns)), -np.inf)
    best[reach : reach + len(entry)] = entry
    piece, length = np.full((len(gain), len(columns)), -1, np.int32), np.zeros((len(gain), len(columns)), np.int8)
    origin = np.zeros(piece.shape, np.int16)
    for t in range(1, len(gain)):
        reached = best[t : t + reach][::-1] + gain[t]
        n = reached.argmax(0)
        top = reached[n, columns]
        inside = (top >= best[reach + t]) & (top > -np.inf)
        best[reach + t] = np.maximum(top, best[reach + t])
        piece[t], length[t] = which[t, n, columns], np.where(inside, n + 1, 0)
        origin[t] = np.where(inside, origin[t - n - 1, columns], t)
    return piece, length, origin


def trace(codes: np.ndarray, piece: np.ndarray, length: np.ndarray, end: np.ndarray, vocabulary: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best path of every column back from its ``end``, in reading order, and their number by column."""
    column, at = np.arange(len(end)), end
    steps = [(column[:0], at[:0], piece[0, :0])]
    while len(column):
        n = length[at, column]
        column, at, n = column[n > 0], at[n > 0], n[n > 0]
        took, at = piece[at, column], at - n
        steps.append((column, at, took))
    column, at, took = (np.concatenate(x) for x in zip(*steps))
    order = np.lexsort((at, column))
    column, at, took = column[order], at[order], took[order]
    ids, width, spelled = np.where(took >= 0, vocabulary.ids[took], -1), np.ones(len(took), np.int64), []
    for k in np.flatnonzero(took < 0):
        c = int(codes[at[k], column[k]])
        own = chr(SPACE if c == LITERAL_SPACE_MARK else c).encode()
        width[k] = len(own)
        spelled += [vocabulary.bytes[b] for b in own]
    ids = np.repeat(ids, width)
    ids[ids < 0] = spelled
    return ids.astype(np.int32), np.bincount(column, width, len(end)).astype(np.int64)


def text_codes(text: str) -> np.ndarray:
    """Code points with a mark for each space; a mark in the text itself is kept apart."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
    codes[codes == SPACE] = LITERAL_SPACE_MARK
    codes[codes == 32] = SPACE
    return codes


def encode_by_chunks(text: str, vocabulary: Pieces, size: int = CHUNK_CHARS) -> np.ndarray:
    """Ids of one text by chunks of ``size`` characters, at least as many as the longest piece has."""
    codes, states = text_codes(text), vocabulary.longest
    chunks = -(-len(codes) // size)
    padded = np.full(chunks * size + states, PAD, np.uint32)
    padded[: len(codes)] = codes
    columns = np.lib.stride_tricks.sliding_window_view(padded, size + states - 1)[::size][:chunks].T

    def stretches() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for a in range(0, chunks, STRETCH_CHUNKS):
            gain, which = piece_gains(columns[:, a : a + STRETCH_CHUNKS], vocabulary)
            for over in range(1, states):  # pieces that begin after the edge belong to the next chunk
                gain[size + over, :over] = -np.inf
            yield a, gain, which

    entry = np.full((chunks + 1, states), -np.inf)
    entry[0, 0] = 0.0
    for a, gain, _ in stretches():
        for k, matrix in enumerate(chunk_matrices(gain, size), a):
            entry[k + 1] = (entry[k][:, None] + matrix).max(0)
    solved = [best_pieces(gain, which, entry[a : a + gain.shape[2]].T) for a, gain, which in stretches()]
    piece, length, origin = (np.concatenate(x, 1) for x in zip(*solved))
    end = np.zeros(chunks, np.int64)
    end[-1] = len(codes) - (chunks - 1) * size
    for k in range(chunks - 1, 0, -1):
        end[k - 1] = size + origin[end[k], k]
    return trace(columns, piece, length, end, vocabulary)[0]


class WordEncoder(dict):
    """Ids of words, solved together for all new words of a batch."""

    SIZE = 300_000
    CELLS = 100_000

    def learn(self, words: set[str], vocabulary: Pieces) -> None:
        if len(self) > self.SIZE:
            self.clear()
        new = sorted(words - self.keys(), key=len)
        while new and len(new[-1]) > CHUNK_CHARS:
            word = new.pop()
            self[word] = encode_by_chunks(word, vocabulary).tobytes()
        at = 0
        while at < len(new):  # words of about one length, so that little is padding
            longest = len(new[at]) * 5 // 4 + 1
            to = bisect.bisect_right(new, longest, at, min(len(new), at + self.CELLS // longest), key=len)
            some, at = new[at:to], to
            codes = np.full((len(some[-1]), len(some)), PAD, np.uint32)
            ends = np.array([len(word) for word in some])
            codes.T[np.arange(len(codes)) < ends[:, None]] = text_codes("".join(some))
            piece, length, _ = best_pieces(*piece_gains(codes, vocabulary), np.zeros((1, len(some))))
            ids, counts = trace(codes, piece, length, ends, vocabulary)
            for word, own in zip(some, np.split(ids, np.cumsum(counts)[:-1])):
                self[word] = own.tobytes()


def decode(ids: list[int], vocabulary: Pieces) -> str:
    """The text that was encoded, exactly."""
    return b"".join(map(vocabulary.spelled.__getitem__, ids)).decode()[1:]


def encode_documents(docs: DataFrame, path: str, giant: int = GIANT_CHARS) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids, decoded_sha256 (of the text decoded from the ids).

    ``path`` names a SentencePiece model that every executor can open. A null text counts
    as empty and has a single space mark. Texts over ``giant`` characters go by chunks.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = pieces(path), WordEncoder()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                texts = [t or "" for t in rows.column("text").to_pylist()]
                split = [None if len(t) > giant else _words(t) for t in texts]
                known.learn({w for words in split if words for w in words}, vocabulary)
                ids = [encode_by_chunks(" " + t, vocabulary) if words is None else np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for t, words in zip(texts, split)]
                digests = [hashlib.sha256(decode(x.tolist(), vocabulary).encode()).hexdigest() for x in ids]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(digests, pa.string())], ["doc_id", "n_tokens", "ids", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(tasks, "doc_id long, n_tokens long, ids array<int>, decoded_sha256 string")


def _words(text: str) -> list[str]:
    """The text with a space in front, cut before each run of spaces."""
    words, spaces = [], ""
    for part in text.split(" "):
        spaces += " "
        if part:
            words.append(spaces + part)
            spaces = ""
    return words + [spaces] if spaces else words


def encoded_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents of a folder of tables as piece ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), os.path.join(folder, VOCABULARY))
