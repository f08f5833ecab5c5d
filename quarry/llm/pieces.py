"""SentencePiece encoding and decoding by suffix-array matching.

The different words of a batch of texts are joined to one text, whose positions are
sorted by what follows them. Each vocabulary piece is found there by binary
search: all its occurrences are one range of the sorted positions. The occurrences are edges
from their start to their end. Sorted by end, they are relaxed in that order: every
position learns the last piece of the encoding that leads to it.

For the byte-pair models that are read here, an edge may follow another if merging
by rank would never have joined characters across their border. This gives the ids
of the reference implementation. Characters without a piece become byte pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.word_hashes import Places

SPACE = "▁"
#: No piece goes on from another character to a space mark, or from a letter to a comma, full stop or
#: line end. A text can be cut there, and fewer different words are left to encode.
CROSSING = re.compile(f"[^{SPACE}]{SPACE}|[A-Za-zÀ-ÿ][,.\n]")
WORD = re.compile(f"{SPACE}*[A-Za-zÀ-ÿ]+(?![^{SPACE},.\n])|{SPACE}*[^{SPACE}]+|{SPACE}+")
MODEL_FILE = "piece_bpe_32k.model"
KNOWN_WORDS = 300_000
BATCH = 500
NONE = np.int64(1) << 40


@dataclass
class PieceModel:
    """Pieces of a byte-pair model with byte fallback, with the order in which they are merged."""

    pieces: list[str]
    scores: list[float]
    matched: list[bool]
    byte_ids: list[int]
    dummy_prefix: bool = True

    @classmethod
    def load(cls, path: str) -> PieceModel:
        p = sentencepiece.SentencePieceProcessor(model_file=path)
        n = p.vocab_size()
        special = [p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i) for i in range(n)]
        pieces = [p.id_to_piece(i) for i in range(n)]
        bytes_ = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(p.is_byte(i) for i in bytes_):
            raise ValueError("the model has no byte pieces")
        if any(CROSSING.search(x) for x, s in zip(pieces, special) if not s):
            raise ValueError("the model has pieces that go on over the end of a word")
        return cls(pieces, [p.get_score(i) for i in range(n)], [not s for s in special], bytes_,
                   p.encode("a") != p.encode(" a") or p.encode("a", out_type=str)[0].startswith(SPACE))

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, (p, use) in enumerate(zip(self.pieces, self.matched)) if use}

    @cached_property
    def rank(self) -> np.ndarray:
        """Merge order of each piece; single characters exist from the start. One more entry stands for unknown ones."""
        _, rank = np.unique(-np.array(self.scores), return_inverse=True)
        return np.where([len(p) > 1 for p in self.pieces] + [False], np.append(rank, 0), -1)

    def merge(self, word: str) -> tuple[list[str], int]:
        """Byte-pair merging step by step, and where the last merge joined its two parts."""
        parts, last = list(word), 0
        while len(parts) > 1:
            ranked = [(self.rank[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not ranked:
                break
            k = min(ranked)[1]
            last = len(parts[k])
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts, last

    @cached_property
    def halves(self) -> np.ndarray:
        """The two pieces that merge last into each piece; -1 for pieces that merging never makes."""
        out = np.full((len(self.pieces) + 1, 2), -1)
        for piece, i in self.ids.items():
            if len(piece) > 1:
                parts, cut = self.merge(piece)
                if len(parts) == 1 and piece[:cut] in self.ids and piece[cut:] in self.ids:
                    out[i] = self.ids[piece[:cut]], self.ids[piece[cut:]]
        return out

    @cached_property
    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of the pairs that are a piece together, and that piece's rank."""
        found = {(self.ids[p[:k]] << 32) | self.ids[p[k:]]: self.rank[i]
                 for p, i in self.ids.items() for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids}
        keys = np.array(sorted(found), np.int64)
        return keys, np.array([found[k] for k in keys.tolist()], np.int64)

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between each piece of ``a`` and of ``b``.

        The merges that made both are undone from the latest on. At each moment the two
        pieces at the border must not merge before either goes on without the other.
        """
        keys, ranks = self.merged
        fine, open_ = np.ones(len(a), bool), np.arange(len(a))
        left_end, right_end = np.full(len(a), NONE), np.full(len(a), NONE)
        while len(open_):
            key = (a << 32) | b
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            crossing = np.where(keys[at] == key, ranks[at], NONE)
            # Of equal merges the leftmost comes first.
            broken = (crossing < left_end) & (crossing <= right_end) & (crossing < NONE)
            fine[open_[broken]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            on = ~broken & ((rank_a >= 0) | (rank_b >= 0))
            undo_a = rank_a > rank_b
            left_end, right_end = np.where(undo_a, rank_a, left_end)[on], np.where(undo_a, right_end, rank_b)[on]
            a, b, open_ = np.where(undo_a, self.halves[a, 1], a)[on], np.where(undo_a, b, self.halves[b, 0])[on], open_[on]
        return fine

    @cached_property
    def encoder(self) -> Encoder:
        """Kept with the model, so that tasks that follow in one Python process know its words."""
        return Encoder(self)

    @cached_property
    def as_bytes(self) -> list[bytes]:
        """What each id stands for in a decoded text."""
        out = [p.replace(SPACE, " ").encode() if use else b"" for p, use in zip(self.pieces, self.matched)]
        for b, i in enumerate(self.byte_ids):
            out[i] = bytes([b])
        return out


def sorted_positions(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of the next ``depth`` characters or more.

    Three neighbouring characters are one number to sort by. The ranks that come out
    are combined in the same way, so each sort looks three times as far. In a text too
    long for ranks of 21 bits, two are combined.
    """
    rank, size = text, 1
    width, bits = (3, 21) if len(text) < 1 << 21 else (2, 31)
    while True:
        key = np.zeros(len(rank), np.int64)
        for k in range(width):
            key = (key << bits) | np.append(rank[k * size:], np.zeros(min(k * size, len(rank)), np.int64))
        order = np.argsort(key)
        size *= width
        if size >= depth:
            return order
        key = key[order]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], key[1:] != key[:-1]]))


def occurrences(text: np.ndarray, order: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range in ``order`` that begins with each piece, a row of ``chars`` with zeros after its end.

    All pieces are searched at once, character by character.
    """
    low, high = np.zeros(len(chars), np.int64), np.full(len(chars), len(order))
    padded = np.append(text, np.zeros(chars.shape[1] + 1, text.dtype))

    def bound(low: np.ndarray, high: np.ndarray, depth: int, char: np.ndarray, after: int) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            right = open_ & (padded[order[np.minimum(middle, len(order) - 1)] + depth] < char + after)
            low = np.where(right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        return low

    for depth in range(chars.shape[1]):
        on = np.flatnonzero((chars[:, depth] > 0) & (low < high))
        first = bound(low[on], high[on], depth, chars[on, depth], 0)
        low[on], high[on] = first, bound(first, high[on], depth, chars[on, depth], 1)
    return low, high


#: Characters that are indexed together; a longer word is indexed alone.
INDEXED = 300_000


class Encoder:
    """Encodes batches of texts and remembers the ids of words seen before."""

    def __init__(self, model: PieceModel):
        self.model = model
        made = {p: i for p, i in model.ids.items() if len(p) == 1 or model.halves[i, 0] >= 0}
        self.pieces, self.piece_ids = list(made), np.array(list(made.values()), np.int64)
        self.lengths = np.array([len(p) for p in self.pieces])
        self.chars = np.zeros((len(self.pieces), self.lengths.max()), np.int64)
        for row, p in zip(self.chars, self.pieces):
            row[:len(p)] = [ord(c) for c in p]
        self.forget()

    def forget(self) -> None:
        self.places = Places()
        self.flat, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode new words together and keep their ids."""
        line = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes + 1) - sizes - 1
        order = sorted_positions(line, self.chars.shape[1])
        low, high = occurrences(line, order, self.chars)
        n = high - low
        begin = order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        end = begin + np.repeat(self.lengths, n)
        piece = np.repeat(self.piece_ids, n)
        unknown = len(self.model.pieces)
        covered = np.zeros(len(line), bool)
        covered[begin[end - begin == 1]] = True
        covered[starts + sizes] = True
        lone = np.flatnonzero(~covered)
        begin, end = np.append(begin, lone), np.append(end, lone + 1)
        piece = np.append(piece, np.full(len(lone), unknown))

        word_start = np.repeat(starts, sizes + 1)
        offset = end - word_start[begin]
        sort = np.argsort(offset, kind="stable")
        begin, end, piece, offset = begin[sort], end[sort], piece[sort], offset[sort]
        last = np.full(len(line) + 1, -1)
        cuts = np.flatnonzero(np.diff(offset, prepend=0, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            before = last[begin[a:b]]
            first = begin[a:b] == word_start[begin[a:b]]
            fits = first | (before >= 0)
            check = np.flatnonzero(fits & ~first)
            fits[check] = self.model.may_follow(before[check], piece[a:b][check])
            last[end[a:b][fits]] = piece[a:b][fits]

        lengths = np.append(np.fromiter(map(len, self.model.pieces), np.int64, unknown), 1)
        at, own, found = starts + sizes, np.arange(len(words)), []
        while len(own):
            found.append((own, at, last[at]))
            at = at - lengths[last[at]]
            on = at > starts[own]
            own, at = own[on], at[on]
        own, at, piece = (np.concatenate(x) for x in zip(*found))
        sort = np.lexsort((at, own))
        own, at, piece = own[sort], at[sort], piece[sort]
        if (lost := np.flatnonzero(piece == unknown)).size:
            spelled = [[self.model.byte_ids[b] for b in chr(c).encode()] for c in line[at[lost] - 1].tolist()]
            width = np.ones(len(piece), np.int64)
            width[lost] = [len(s) for s in spelled]
            own, piece = np.repeat(own, width), np.repeat(piece, width)
            piece[piece == unknown] = np.concatenate(spelled)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.bincount(own, minlength=len(words))))
        self.flat = np.append(self.flat, piece.astype(np.int32))

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text ends in it."""
        mark = SPACE if self.model.dummy_prefix else ""
        if len(self.places) > KNOWN_WORDS:
            self.forget()
        found = []
        for text in texts:
            words = WORD.findall(mark + text.replace(" ", SPACE)) if text else []
            found.append(np.fromiter(map(self.places.__getitem__, words), np.int32, len(words)))
        if new := self.places.new:
            self.places.new = []
            block = np.cumsum([len(w) + 1 for w in new]) // INDEXED
            cuts = (np.flatnonzero(np.diff(block)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(new)]):
                self.learn(new[a:b])
        places = np.concatenate([np.empty(0, np.int32), *found])
        n = self.ends[places + 1] - self.ends[places]
        after = np.concatenate([[0], np.cumsum(n)])
        ids = self.flat[np.repeat(self.ends[places] - after[:-1], n) + np.arange(after[-1])]
        return ids, after[np.cumsum([len(f) for f in found], dtype=np.int64)]


def decode(model: PieceModel, ids: list[int]) -> str:
    """The text of some ids, without the space that encoding puts first."""
    text = b"".join(map(model.as_bytes.__getitem__, ids)).decode(errors="replace")
    return text[1:] if model.dummy_prefix and text.startswith(" ") else text


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", model_file: str | None = None) -> DataFrame:
    """Per row of ``docs``: id, ``n_tokens``, ``token_ids`` and ``restored``, whether decoding gives the text again.

    Null and empty texts have no tokens; a null text counts as restored. The model cannot tell
    U+2581 from a space, so texts with that character come back with spaces.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel.load(model_file or default_model()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = model.value.encoder
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                texts = batch.column(1).to_pylist()
                ids, ends = encoder(texts)
                starts = np.concatenate([[0], ends])
                same = [decode(model.value, ids[a:b].tolist()) == (t or "") for a, b, t in zip(starts, ends, texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids)),
                     pa.array(same, pa.bool_())], [id_col, "n_tokens", "token_ids", "restored"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, "text").mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens long, token_ids array<int>, restored boolean")


def decode_ids(docs: DataFrame, model_file: str | None = None) -> Column:
    """Column with the text of ``docs.token_ids``."""
    model = docs.sparkSession.sparkContext.broadcast(PieceModel.load(model_file or default_model()))

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: decode(model.value, x.tolist()), na_action="ignore")

    return text(docs["token_ids"])


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subword ids of every document, checked by decoding them."""
    return encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"))
