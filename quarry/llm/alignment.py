"""Alignment of two tokenizers over the same texts.

A byte-level BPE (A) and a byte-pair model with space marks (B) cut a text into
tokens that cover the same bytes. Where a token of each ends at the same byte, the
text is cut into groups; inside a group, tokens whose bytes overlap are linked.

The texts of a batch are merged in lockstep: one array holds the next A and the next
B token of every text. Each step links these pairs, notes a cut where both end
together, and moves on whichever ends first. Texts that are through leave the array.
Long texts enter as several stretches, so that one of them doesn't take many steps alone.

Both tokenizers cut before a space between two other characters. The words between such
spaces are therefore encoded once and remembered.

How often a pair of tokens is linked across the corpus is counted in documents. The
counts go back to the texts in parts of a bounded size.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.slices import text_slices
from quarry.llm.word_hashes import Places
from quarry.session import stored

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPACE = "▁"
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: How the byte-level tokenizer cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 250_000
#: New words that are encoded as one text.
JOINED = 1000
#: Words of a text that enter the merge as one stretch.
STRETCH = 256
#: Pairs of tokens whose counts are broadcast together: 17 bytes each.
PART = 4_000_000
LINKS = "array<struct<a: int, b: int, times: int>>"


def byte_of_char() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for.

    Visible characters of Latin-1 stand for themselves; the other bytes follow from U+0100 on.
    """
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class TokenizerPair:
    """The contents of both tokenizer files; the tokenizers themselves are made where they are used."""

    byte_json: str
    piece_model: bytes

    @classmethod
    def load(cls, folder: str | None = None) -> TokenizerPair:
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
            return cls(a.read(), b.read())

    @cached_property
    def encoder(self) -> PairEncoder:
        """Kept with the files, so that tasks that follow in one Python process know its words."""
        return PairEncoder(self)


def byte_tokens(byte_json: str) -> dict[bytes, int]:
    """Id of each token of a byte-level BPE, whose ids must follow the order of its merges."""
    model = json.loads(byte_json)["model"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = [model["vocab"][left + right] for left, right in merges]
    merged = set(made)
    if made != sorted(made):
        raise ValueError("the ids of the byte-level vocabulary don't follow its merges")
    chars = byte_of_char()
    return {bytes(chars[c] for c in t): i for t, i in model["vocab"].items() if i in merged or len(t) == 1}


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes that each piece stands for. No piece may go on over the end of a word."""
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        raise ValueError("the model has pieces that go on over the end of a word")
    return [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
            else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]


class Side:
    """One tokenizer with the tokens of all words seen so far."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.forget()

    def forget(self) -> None:
        self.ids, self.starts, self.counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def read(self, text: str) -> tuple[np.ndarray, bool]:
        """The ids of a text, and whether their bytes are a space and the text."""
        ids = self.encode(text)
        return np.array(ids, np.int32), b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode()

    def add(self, ids: list[np.ndarray], counts: list[np.ndarray], order: np.ndarray) -> None:
        """Append words in the given ``order``."""
        counts = np.concatenate(counts)
        starts = len(self.ids) + np.cumsum(counts) - counts
        back = np.argsort(order)
        self.ids = np.concatenate([self.ids, *ids])
        self.starts, self.counts = np.append(self.starts, starts[back]), np.append(self.counts, counts[back])

    def tokens_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, one after another, and where each word starts and the last one ends."""
        n = self.counts[words]
        bounds = np.append(0, np.cumsum(n))
        return self.ids[np.repeat(self.starts[words] - bounds[:-1], n) + np.arange(bounds[-1])], bounds


class PairEncoder:
    """Encodes texts with both tokenizers and remembers the tokens of words seen before."""

    def __init__(self, files: TokenizerPair):
        ranks = byte_tokens(files.byte_json)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        bpe = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        pieces = sentencepiece.SentencePieceProcessor(model_proto=files.piece_model)
        self.a = Side(lambda text: bpe.encode_ordinary(" " + text), tokens)
        self.b = Side(lambda text: pieces.encode(text, num_threads=1), piece_tokens(pieces))
        # How each token is written in a group: with what follows it inside the group, or at the end of its side.
        self.names = [f"{i}{end}" for side, ends in ((self.a, ",|"), (self.b, ",;"))
                      for end in ends for i in range(len(side.tokens))]
        self.forget()

    def forget(self) -> None:
        self.places, self.exact = Places(), np.empty(0, bool)
        self.a.forget()
        self.b.forget()

    def learn(self, words: list[str]) -> None:
        """Encode new words, many in one text; a word is exact if both sides give its bytes again."""
        alone = np.array([w != w.strip() for w in words])
        order = np.argsort(alone, kind="stable")
        joined = len(words) - alone.sum()
        cuts = [*range(0, joined, JOINED), *range(joined, len(words) + 1)]
        blocks = [[words[i] for i in order[a:b]] for a, b in zip(cuts, cuts[1:])][::-1]
        exact, ids, counts = [], ([], []), ([], [])
        while blocks:
            block = blocks.pop()
            text = " ".join(block)
            found = [side.read(text) for side in (self.a, self.b)]
            same = all(fits for _, fits in found)
            if not same and len(block) > 1:
                half = len(block) // 2
                blocks += [block[half:], block[:half]]
                continue
            exact += [same] * len(block)
            ends = np.cumsum([len(w.encode()) + 1 for w in block])
            for k, (side, (new, _)) in enumerate(zip((self.a, self.b), found)):
                ids[k].append(new)
                counts[k].append(np.diff(np.searchsorted(np.cumsum(side.sizes[new]), ends, "right"), prepend=0)
                                 if same else np.array([len(new)]))
        self.a.add(ids[0], counts[0], order)
        self.b.add(ids[1], counts[1], order)
        self.exact = np.append(self.exact, np.array(exact)[np.argsort(order)])

    def words_of(self, texts: list[str | None]) -> list[np.ndarray]:
        """Numbers of the words of each text; none for a text that the tokens don't give again."""
        if len(self.places) > KNOWN_WORDS:
            self.forget()
        found = []
        for text in texts:
            words = BETWEEN_WORDS.split(text) if text else []
            found.append(np.array(list(map(self.places.__getitem__, words)), np.int64))
        if self.places.new:
            new, self.places.new = self.places.new, []
            self.learn(new)
        return [f if self.exact[f].all() else f[:0] for f in found]


def lockstep(end_a: np.ndarray, end_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray,
             stop_a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the tokens of many texts: position in A, position in B, and whether both end together.

    ``end_a`` and ``end_b`` say at which byte each token ends; a text has the A tokens from its
    ``first_a`` to before its ``stop_a``.
    """
    at_a, at_b, stop, out = first_a, first_b, stop_a, []
    while len(at_a):
        a, b = end_a[at_a], end_b[at_b]
        out.append((at_a, at_b, a == b))
        at_a, at_b = at_a + (a <= b), at_b + (b <= a)
        on = at_a < stop
        if not on.all():
            at_a, at_b, stop = at_a[on], at_b[on], stop[on]
    if not out:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    return tuple(map(np.concatenate, zip(*out)))


def aligned(encoder: PairEncoder, texts: list[str | None]) -> list[pa.Array]:
    """The columns of ``align_texts`` after the id."""
    words = encoder.words_of(texts)
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.concatenate([np.empty(0, np.int64), *words])
    ids_a, after_a = encoder.a.tokens_of(flat)
    ids_b, after_b = encoder.b.tokens_of(flat)
    last = np.cumsum(n_words)
    bound = np.append(0, last)
    doc_a, doc_b = after_a[bound], after_b[bound]

    pieces = -(-n_words // STRETCH)
    start = np.repeat(bound[:-1] - STRETCH * (np.cumsum(pieces) - pieces), pieces) + STRETCH * np.arange(pieces.sum())
    stop = np.minimum(start + STRETCH, np.repeat(last, pieces))
    at_a, at_b, cut = lockstep(np.cumsum(encoder.a.sizes[ids_a]), np.cumsum(encoder.b.sizes[ids_b]),
                               after_a[start], after_b[start], after_a[stop])

    cut_a, cut_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
    cut_a[at_a[cut]] = cut_b[at_b[cut]] = True
    last_a, last_b = np.flatnonzero(cut_a) + 1, np.flatnonzero(cut_b) + 1
    # A group lists its A tokens, then its B tokens: each token moves back by what the other side has before it.
    line = np.empty(len(ids_a) + len(ids_b), np.int64)
    size_a, size_b = len(encoder.a.tokens), len(encoder.b.tokens)
    line[np.arange(len(ids_a)) + np.append(0, last_b)[np.cumsum(cut_a) - cut_a]] = ids_a + size_a * cut_a
    line[np.arange(len(ids_b)) + last_a[np.cumsum(cut_b) - cut_b]] = 2 * size_a + ids_b + size_b * cut_b
    name, at = encoder.names.__getitem__, (doc_a + doc_b).tolist()
    groups = ["".join(map(name, line[a:b].tolist()))[:-1] for a, b in zip(at, at[1:])]

    doc = np.repeat(np.arange(len(texts)), np.diff(doc_a))
    keys, times = np.unique((doc[at_a] * size_a + ids_a[at_a]) * size_b + ids_b[at_b], return_counts=True)
    ends = np.searchsorted(keys, np.arange(len(texts) + 1) * (size_a * size_b))
    links = pa.StructArray.from_arrays(
        [pa.array((keys // size_b % size_a).astype(np.int32)), pa.array((keys % size_b).astype(np.int32)),
         pa.array(times.astype(np.int32))], ["a", "b", "times"])

    def per_doc(at: np.ndarray) -> pa.Array:
        return pa.array(np.bincount(at, minlength=len(texts)).astype(np.int64))

    return [pa.array(np.diff(doc_a)), pa.array(np.diff(doc_b)), per_doc(doc[last_a - 1]), per_doc(doc[at_a]),
            pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), links)]


def align_texts(docs: DataFrame, id_col: str = "doc_id", folder: str | None = None) -> DataFrame:
    """Per row of ``docs``: id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links``.

    The tokenizers' files are in ``folder``. ``groups`` lists the token ids as ``a1,a2|b1;a3|b2,b3``;
    ``links`` has each linked pair of ids once, with how often the text links it. Texts that are
    null, empty, or whose tokens don't give back a space and the text have no tokens: zeros, an
    empty string and an empty array. Repeated rows are aligned like any others.
    """
    pair = docs.sparkSession.sparkContext.broadcast(TokenizerPair.load(folder))
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1, 4 << 20):
            found = aligned(pair.value.encoder, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], [id_col, *columns])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, "text").mapInArrow(
        run, f"`{id_col}` {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links {LINKS}")


def link_counts(texts: DataFrame) -> DataFrame:
    """``(a, b, n_docs, best)``: how many rows of ``texts`` link a pair, and whether no other pair of its A id has more."""
    counts = texts.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count("*").alias("n_docs"))
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))


def weigh_links(texts: DataFrame, most: int = PART) -> DataFrame:
    """``texts`` with ``n_best`` and ``count_sum`` instead of ``links``.

    ``count_sum`` adds up, over all links, how many documents link the same pair; ``n_best`` counts
    the links to the pair that most documents have for its A id, ties included. ``texts`` is read several
    times and should be stored. At most ``most`` pairs are broadcast together; each part adds its share.
    """
    counts = stored(link_counts(texts), "link_counts")
    n_parts = max(1, -(-counts.count() // most))
    kept = [c for c in texts.columns if c != "links"]
    out = texts.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"), "links")

    def adder(part):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, n_docs, best = part.value
            for batch in batches:
                links = batch.column(batch.num_columns - 1)
                a, b, times = (links.flatten().field(k).to_numpy() for k in range(3))
                key = a.astype(np.int64) << 32 | b
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                times = times * (keys[at] == key)
                ends = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
                sums = [np.diff(np.append(0, np.cumsum(x))[ends]) for x in (times * best[at], times * n_docs[at])]
                own = [pa.array(batch.column(len(kept) + k).to_numpy() + s) for k, s in enumerate(sums)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *own, links], batch.schema.names)
        return run

    for k in range(n_parts):
        rows = counts.where(F.pmod(F.xxhash64("a", "b"), F.lit(n_parts)) == k).toArrow()
        a, b, n_docs, best = (c.to_numpy() for c in rows.columns)
        if len(a):
            key = a.astype(np.int64) << 32 | b
            order = np.argsort(key)
            part = texts.sparkSession.sparkContext.broadcast((key[order], n_docs[order], best[order]))
            out = out.mapInArrow(adder(part), out.schema)
    return out.drop("links")


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, with a digest of the groups."""
    texts = align_texts(spark.read.parquet(f"{base_dir}/documents.parquet"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    texts = texts.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "links")
    return weigh_links(stored(texts, "alignment"))
