"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring bytes that no vocabulary token holds side by side can never
end up in one token, so a word may be cut between them before any merge is
tried. Each piece is merged on its own and the pieces' ids are concatenated.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.llm.common import slices, table, texts_of

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stretches that WORDS never reaches across: white space is shared out as there. Python's own
#: white space holds four separators more than Unicode's, which are taken out.
STRETCHES = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
CACHED = 500_000
SHORT = 256
NEVER = 1 << 30


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class BytePairCoder:
    """Ids of texts and texts of ids for one byte-level vocabulary.

    ``tokens`` holds each id's bytes, ``merges`` the rank of each pair of
    ids that merges, ``products`` the id that each rank makes, and ``special`` the texts that are one token
    wherever they stand.
    """

    tokens: list[bytes]
    merges: dict[tuple[int, int], int]
    products: list[int]
    special: dict[str, int]
    joined: set[tuple[int, int]] = field(init=False)
    seen: dict[str, tuple[int, ...]] = field(init=False, default_factory=dict)
    merged: dict[bytes, tuple[int, ...]] = field(init=False, default_factory=dict)

    def __post_init__(self) -> None:
        self.single = {t[0]: i for i, t in enumerate(self.tokens) if len(t) == 1 and i not in self.special.values()}
        self.joined = {pair for t in self.tokens for pair in zip(t, t[1:])}
        self.words = regex.compile(WORDS)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    @classmethod
    def from_file(cls, path: str) -> BytePairCoder:
        """Read a vocabulary in the JSON form of the ``tokenizers`` library."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, added = spec["model"]["vocab"], spec["added_tokens"]
        byte = byte_characters()
        tokens = [b""] * (1 + max([*vocab.values(), *(a["id"] for a in added)]))
        for text, i in vocab.items():
            tokens[i] = bytes(byte[c] for c in text)
        for a in added:
            tokens[a["id"]] = a["content"].encode()
        merges = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(spec["model"]["merges"])}
        products = [vocab[a + b] for a, b in spec["model"]["merges"]]
        return cls(tokens, merges, products, {a["content"]: a["id"] for a in added})

    def pieces(self, word: bytes) -> Iterator[bytes]:
        """The word, cut wherever no token can span the two bytes."""
        start = 0
        for i, pair in enumerate(zip(word, word[1:]), 1):
            if pair not in self.joined:
                yield word[start:i]
                start = i
        yield word[start:]

    def merge(self, piece: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        ids = [self.single[b] for b in piece]
        if len(ids) > SHORT:
            return self.merge_long(ids)
        rank = [self.merges.get(p, NEVER) for p in zip(ids, ids[1:])]
        while rank and (lowest := min(rank)) < NEVER:
            at = rank.index(lowest)
            ids[at : at + 2] = [self.products[lowest]]
            del rank[at]
            for i in (at - 1, at):
                if 0 <= i < len(rank):
                    rank[i] = self.merges.get((ids[i], ids[i + 1]), NEVER)
        return ids

    def merge_long(self, ids: list[int | None]) -> list[int]:
        """The same with a queue of pairs, so that time stays in proportion to the length."""
        left, right = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        waiting = [(self.merges[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heapq.heapify(waiting)
        while waiting:
            rank, i, a, b = heapq.heappop(waiting)
            j = right[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j], right[i] = self.products[rank], None, right[j]
            if right[i] < len(ids):
                left[right[i]] = i
            for at in (left[i], i):
                if at >= 0 and right[at] < len(ids) and (pair := (ids[at], ids[right[at]])) in self.merges:
                    heapq.heappush(waiting, (self.merges[pair], at, *pair))
        return [i for i in ids if i is not None]

    def piece_ids(self, piece: bytes) -> tuple[int, ...]:
        if (ids := self.merged.get(piece)) is None:
            ids = tuple(self.merge(piece))
            if len(self.merged) >= CACHED:
                self.merged.clear()
            if len(piece) < 64:
                self.merged[piece] = ids
        return ids

    def stretch_ids(self, stretch: str) -> tuple[int, ...]:
        """The ids of one stretch, kept for its next use."""
        ids = tuple(i for word in self.words.findall(stretch) for piece in self.pieces(word.encode()) for i in self.piece_ids(piece))
        if len(self.seen) >= CACHED:
            self.seen.clear()
        if len(stretch) < 64:
            self.seen[stretch] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for stretch in STRETCHES.findall(part):
                    ids += self.seen.get(stretch) or self.stretch_ids(stretch)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def with_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``ids`` and the text decoded from them, ``decoded``, for every document.

    A null or empty text has no ids and decodes to the empty text. Repeated
    rows are encoded each. The vocabulary file is read once, by the driver.
    """
    coder = BytePairCoder.from_file(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [coder.encode(t) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(coder.decode, ids), pa.string())],
                names=[key, "ids", "decoded"],
            )

    schema = T.StructType([docs.schema[key], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return docs.select(key, F.col(text).alias("text")).mapInArrow(encode, schema)


def id_digest(ids: str = "ids"):
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.concat_ws(",", F.col(ids).cast("array<string>")).cast("binary"), 256)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The number of tokens of each document, with digests of its ids and of its decoded text."""
    return with_tokens(docs, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), id_digest().alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the 50k byte-level vocabulary and decoded again."""
    return token_digests(table(spark, data_dir, "documents"), default_vocabulary())
