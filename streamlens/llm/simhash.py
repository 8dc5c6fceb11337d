"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Distinct fingerprints are dealt out by each of five bit blocks in turn: two that
differ in at most four bits agree in one whole block.  Within a block value the
fingerprints form a binary trie.  Pairs of its nodes are walked down together,
adding up differing bits, and dropped once these exceed the limit.  Each task
returns a link to one representative for each fingerprint, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import components, stored

#: Most distinct fingerprints that one piece of a block value holds; larger ones are cut into pieces that meet in pairs.
PIECE = 40_000


def text_fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number.

    Words are separated by ASCII white space, A-Z count as a-z, and repeated
    shingles count each time.  A text with fewer words is one shingle; without
    words the fingerprint is 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in
                          zip(starts[:n].tolist(), ends[-n:].tolist())), np.uint64, n)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * set_bits > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: str, shingle: int) -> Column:
    """Column form of ``text_fingerprint``; null texts count as empty."""

    @F.arrow_udf("bigint")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((text_fingerprint(t.as_py(), shingle) for t in texts), pa.int64())

    return run(F.col(text))


class Links:
    """Groups of linked places; each group is known by its first place."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.label[a], self.label[b]
            differ = x != y
            if not differ.any():
                return
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while (up := self.label[self.label]).tobytes() != self.label.tobytes():
                self.label = up


def trie_links(group: np.ndarray, keys: np.ndarray, limit: int, frontier: int = 400_000) -> np.ndarray:
    """For each key, the place of the first key it is linked with, directly or through others.

    ``keys`` (uint64) are distinct within a ``group`` and sorted by group, then key.
    Only keys of one group are compared.
    """
    links = Links(len(keys))
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    # One entry for each pair of nodes: two ranges of places and the bits that differ so far.
    start = np.stack([edges[:-1], edges[1:], edges[:-1], edges[1:], np.zeros(len(edges) - 1, np.int64)])
    todo = [(0, start)]
    while todo:
        depth, nodes = todo.pop()
        if nodes.shape[1] > frontier:  # go deep first, so that the waiting pairs stay few
            half = nodes.shape[1] // 2
            todo += [(depth, nodes[:, half:]), (depth, nodes[:, :half])]
            continue
        sizes = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
        small = (sizes <= 256) | (depth == 64)
        compare(keys, nodes[:, small], limit, links)
        nodes = nodes[:, ~small]
        if not nodes.shape[1]:
            continue
        low, high = nodes[[0, 2]].min(), nodes[[1, 3]].max()
        zeros = np.concatenate([[0], np.cumsum((keys[low:high] >> np.uint64(63 - depth)) & np.uint64(1) == 0)])
        a0, a1, b0, b1, bits = nodes
        am = a0 + zeros[a1 - low] - zeros[a0 - low]
        bm = b0 + zeros[b1 - low] - zeros[b0 - low]
        other = a0 != b0  # a node paired with itself needs only one of the two mixed pairs
        deeper = np.concatenate([
            np.stack([a0, am, b0, bm, bits]), np.stack([am, a1, bm, b1, bits]),
            np.stack([a0, am, bm, b1, bits + 1]), np.stack([am, a1, b0, bm, bits + 1])[:, other]], axis=1)
        deeper = deeper[:, (deeper[0] < deeper[1]) & (deeper[2] < deeper[3]) & (deeper[4] <= limit)]
        if deeper.shape[1]:
            todo.append((depth + 1, deeper))
    return links.label


def compare(keys: np.ndarray, nodes: np.ndarray, limit: int, links: Links, most: int = 2_000_000) -> None:
    """Link the keys of small node pairs whose bits differ in at most ``limit`` places."""
    sizes = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most)))
        size = sizes[at:to]
        k = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        wide = np.repeat(nodes[3, at:to] - nodes[2, at:to], size)
        a = np.repeat(nodes[0, at:to], size) + k // wide
        b = np.repeat(nodes[2, at:to], size) + k % wide
        near = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= limit)
        links.add(a[near], b[near])
        at = to


def blocks(limit: int) -> list[tuple[int, int]]:
    """Shift and width of ``limit`` + 1 bit blocks that cover 64 bits."""
    edges = [64 * i // (limit + 1) for i in range(limit + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def linked_fingerprints(prints: DataFrame, limit: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``limit`` bits."""
    dealt = prints.select("fingerprint", F.posexplode(F.array(*[
        F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << width) - 1) for shift, width in blocks(limit)
    ])).alias("block", "value"))
    # At most limit + 1 times 2^13 block values exist; only the crowded ones are kept.
    crowded = dealt.groupBy("block", "value").count().where(F.col("count") > PIECE) \
                   .select("block", "value", F.ceil(F.col("count") / PIECE).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    meets = F.when(F.col("pieces").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("pieces") - 1),
        lambda other: F.least(own, other) * F.col("pieces") + F.greatest(own, other)))
    dealt = dealt.join(F.broadcast(crowded), ["block", "value"], "left") \
                 .select("fingerprint", "block", "value", F.explode(meets).alias("piece"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)]))
            if sum(x.shape[1] for x in held) >= 4 * PIECE:
                rows = np.concatenate(held, axis=1)
                last = int(np.flatnonzero((rows[1:, :-1] != rows[1:, 1:]).any(axis=0))[-1:].sum())
                if last:  # keep the group that may go on
                    yield from solved(rows[:, :last + 1])
                    rows = rows[:, last + 1:]
                held = [rows]
        if held:
            yield from solved(np.concatenate(held, axis=1))

    def solved(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not rows.shape[1]:
            return
        change = np.concatenate([[0], np.cumsum((rows[1:, :-1] != rows[1:, 1:]).any(axis=0))])
        keys = rows[0].view(np.uint64) if rows[0].flags.c_contiguous else rows[0].copy().view(np.uint64)
        order = np.lexsort((keys, change))
        keys, change = keys[order], change[order]
        first = trie_links(change, keys, limit)
        linked = first != np.arange(len(first))
        yield pa.RecordBatch.from_arrays([pa.array(keys[linked].view(np.int64)),
                                          pa.array(keys[first[linked]].view(np.int64))], ["a", "b"])

    place = ["block", "value", "piece"]
    return dealt.repartition(*place).sortWithinPartitions(*place).mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, 64-bit ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``limit`` bits are linked;
    ``component_id`` is the smallest key reachable through links.  Null and empty
    texts have fingerprint 0.  A null key never names a component while another
    key is there.  Other columns are not read; repeated rows stay.
    """
    prints = stored(docs.select(F.col(key).alias("key"), fingerprint(text, shingle).alias("fingerprint")), "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min("key").alias("least"))
    roots = components(linked_fingerprints(least.select("fingerprint"), limit))
    named = least.join(roots, F.col("fingerprint") == F.col("node"), "left") \
                 .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    linked = named.join(named.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return prints.join(linked.select("fingerprint", "component_id"), "fingerprint") \
                 .select(F.col("key").alias(key), "fingerprint", "component_id")
