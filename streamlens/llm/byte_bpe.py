"""Byte-level BPE encoding and decoding of whole texts.

Each pre-token is merged by a rank queue: one bucket of linked-list positions
per merge rank, and a hierarchical bitmap over the ranks whose find-first-set
gives the next merge.  A step costs the same however long the pre-token is.
Entries made stale by a neighbouring merge are skipped.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.tables import text_blocks

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The same splits for texts of ASCII characters only, in the faster `re` syntax.
ASCII_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)

ENCODED = "struct<n_tokens: bigint, ids: binary, decoded: binary>"
#: Bytes that a stored pre-token takes besides its letters and ids.
ENTRY = 200

DIGEST = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"


def load_ranks(lines: bytes) -> dict[bytes, int]:
    """Merge ranks from the text of a rank file: base64 token, space, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class RankQueue:
    """Merges many pre-tokens together, always the lowest waiting rank first.

    A bitmap over the ranks has one leaf for 256 ranks, and `top` has one bit for
    each leaf.  A set bit means that the rank's bucket holds positions.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.leaves = [0] * ((max(ranks.values(), default=0) >> 8) + 1)
        self.bits = [1 << i for i in range(max(256, len(self.leaves)))]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each non-empty piece, as little-endian 32-bit integers."""
        ranks, bits, leaves, top = self.ranks.get, self.bits, self.leaves, 0
        data = b"".join(pieces)
        n = len(data)
        first = bytearray(n + 1)  # 1 where a piece starts, and at the end
        at = 0
        for piece in pieces:
            first[at] = 1
            at += len(piece)
        first[n] = 1
        after, before = list(range(1, n + 2)), list(range(-1, n))
        # waiting: rank of the pair that starts at a position now
        waiting = [None if first[i + 1] else ranks(data[i:i + 2]) for i in range(n)]
        buckets: dict[int, list[int]] = defaultdict(list)
        for i, rank in enumerate(waiting):
            if rank is not None:
                buckets[rank].append(i)
        for rank in buckets:
            leaves[rank >> 8] |= bits[rank & 255]
            top |= bits[rank >> 8]
        while top:
            leaf = (top & -top).bit_length() - 1
            word = leaves[leaf]
            now = leaf << 8 | (word & -word).bit_length() - 1
            bucket = buckets[now]
            bucket.sort(reverse=True)
            lowest = now
            while bucket and lowest == now:  # a lower rank that turns up goes first
                i = bucket.pop()
                if waiting[i] != now:
                    continue  # stale: a neighbour merged meanwhile
                gone = after[i]
                waiting[gone] = None
                end = after[i] = after[gone]
                if first[end]:
                    waiting[i] = None
                else:
                    before[end] = i
                    waiting[i] = rank = ranks(data[i:after[end]])
                    if rank is not None:
                        if not (held := buckets[rank]):
                            leaves[rank >> 8] |= bits[rank & 255]
                            top |= bits[rank >> 8]
                        held.append(i)
                        if rank < lowest:
                            lowest = rank
                if not first[i]:
                    i = before[i]
                    waiting[i] = rank = ranks(data[i:end])
                    if rank is not None:
                        if not (held := buckets[rank]):
                            leaves[rank >> 8] |= bits[rank & 255]
                            top |= bits[rank >> 8]
                        held.append(i)
                        if rank < lowest:
                            lowest = rank
            if not bucket:
                leaves[leaf] &= ~bits[now & 255]
                if not leaves[leaf]:
                    top &= ~bits[leaf]
        out, i, packed = [], 0, self.packed
        for piece in pieces:
            ids = []
            while True:
                ids.append(packed[data[i:after[i]]])
                i = after[i]
                if first[i]:
                    break
            out.append(b"".join(ids))
        return out


class ByteBpe:
    """Encoder and decoder for one rank table.

    Ids of pre-tokens seen before are kept.  The store is emptied when it holds about
    ``limit`` bytes, which bounds memory and changes no result.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = 100_000_000):
        import regex

        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.ascii_pieces = re.compile(ASCII_PATTERN).findall
        self.queue, self.known, self.held, self.limit = RankQueue(ranks), {}, 0, limit
        self.tokens = {i: token for token, i in ranks.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [(self.ascii_pieces if t.isascii() else self.pieces)(t) for t in texts]
        if self.held > self.limit:
            self.known, self.held = {}, 0
        new = list(set().union(*split).difference(self.known))
        gc.disable()  # the many short lists hold no cycles, and collections would take a third of the time
        try:
            for part in self.parts(new):
                self.known.update(zip(part, self.queue.merge([piece.encode() for piece in part])))
        finally:
            gc.enable()
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def parts(self, pieces: list[str], size: int = 100_000) -> Iterator[list[str]]:
        """The pieces in lists of about ``size`` characters, since merging takes many times their memory."""
        part, length = [], 0
        for piece in pieces:
            part.append(piece)
            length += len(piece)
            self.held += 2 * len(piece) + ENTRY
            if length >= size:
                yield part
                part, length = [], 0
        if part:
            yield part

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I") if ids else ()))


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a rank file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _udf(df: DataFrame, path: str, result: str, shape) -> object:
    spark = df.sparkSession
    with open(path, "rb") as f:
        lines = spark.sparkContext.broadcast(f.read())  # a vocabulary file, under 1 MB

    @F.arrow_udf(result)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(load_ranks(lines.value))
        for texts in batches:
            # One result for each block: a whole batch of ids and bytes would take many times the memory of its texts.
            for block in text_blocks(texts, 250_000):
                yield shape(bpe, bpe.encode(block))

    return run


def _encoded(bpe: ByteBpe, ids: list[bytes]) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
         pa.array(map(bpe.decode, ids), pa.binary())], ["n_tokens", "ids", "decoded"])


def _digested(bpe: ByteBpe, ids: list[bytes]) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array([len(i) // 4 for i in ids], pa.int64()),
         pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
         pa.array([hashlib.sha256(bpe.decode(i)).hexdigest() for i in ids], pa.string())],
        ["n_tokens", "ids_sha256", "decoded_sha256"])


def encode(docs: DataFrame, path: str, text: str = "text") -> Column:
    """A struct column of token count, ids (little-endian uint32) and decoded bytes.

    Every row keeps its own result, so nulls in other columns, repeated rows and
    extra columns do not matter.  A null text counts as empty: no tokens.
    """
    return _udf(docs, path, ENCODED, _encoded)(F.col(text))


def encode_digest(docs: DataFrame, path: str, text: str = "text") -> Column:
    """As ``encode``, with SHA-256 digests in place of ids and bytes."""
    return _udf(docs, path, DIGEST, _digested)(F.col(text))
