"""Remove every byte that lies in a long string which also starts elsewhere in the corpus.

Content picks anchors: each window of the minimum length is led to one of its own
substrings, so equal windows meet at equal anchors.  Occurrences of an anchor that
repeats are aligned there and sorted from right to left, one column of bytes after
the other.  This is the positional Burrows-Wheeler transform: each column is a
backward extension of all current intervals at once, and common prefixes grow by one
where the preceding bytes agree.  Extension ends once the minimum length is out of
reach.  Only the anchors and the bytes around repeated ones are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import stored

_PLACE = np.uint64((1 << 28) - 1)


def anchor_places(data: bytes, length: int, anchor: int) -> np.ndarray:
    """Start of the anchor of every window of ``length`` bytes, each place once."""
    n = len(data)
    if n < length:
        return np.zeros(0, np.int64)
    m, width = n - anchor + 1, length - anchor + 1
    raw = np.frombuffer(data + b"\0" * 8, np.uint8)
    grams = np.lib.stride_tricks.as_strided(raw, (m, 8), (1, 1)).copy().view(np.uint64)[:, 0]
    mixed = grams * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    # Least hash wins, then the leftmost place, which stands in the low bits.
    key = (mixed & ~_PLACE) | np.arange(m, dtype=np.uint64)
    key = np.append(key, np.full(-m % width, ~np.uint64(0)))
    blocks = key.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[:n - length + 1], before[width - 1:width - 1 + n - length + 1])
    return np.unique(least & _PLACE).astype(np.int64)


def matches(group: np.ndarray, left: np.ndarray, right: np.ndarray, anchor: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far left of its anchor each row's repeated windows start: least and most, or -1.

    ``group`` is sorted.  Rows of ``left`` hold the bytes before the anchor, nearest
    first, and ``right`` those after it; 256 stands for no byte.
    """
    n, reach = len(group), length - anchor
    least, most = np.full(n, -1), np.full(n, -1)
    order = np.arange(n)
    head = np.concatenate([[True], group[1:] != group[:-1]])
    common = np.zeros(n, np.int64)  # with the row above; a group's first row has none
    number = np.cumsum(head)  # group of each place; groups keep their places
    columns = [*(right[:, r] for r in range(reach - 1, -1, -1)), None, *(left[:, d] for d in range(reach))]
    for step, column in enumerate(columns):
        if column is None:
            common[~head] += anchor
        else:
            byte = column[order]
            differs = ~head & (byte != np.concatenate([byte[:1], byte[:-1]]))
            if differs.any():
                mixed = np.zeros(number[-1] + 1, bool)
                mixed[number[differs]] = True
                at = np.flatnonzero(mixed[number])
                value = number[at].astype(np.int64) * 512 + byte[at]
                moved = np.argsort(value, kind="stable")
                value, source = value[moved], at[moved]
                joined = np.concatenate([[False], value[1:] == value[:-1]])
                new = np.zeros(len(at), np.int64)
                # Rows now adjacent share what all rows between them shared.
                rows = np.flatnonzero(joined)
                if len(rows):
                    spans = np.stack([source[rows - 1] + 1, source[rows] + 1], axis=1).ravel()
                    new[rows] = np.minimum.reduceat(np.append(common, 0), spans)[::2] + 1
                rest = ~head
                rest[at] = False
                common[rest] += 1
                common[at] = new
                order[at] = order[source]
                byte = column[order]
            else:
                common[~head] += 1
            common[byte == 256] = 0
        if step >= reach:
            long = common >= length
            long[:-1] |= long[1:]
            rows = order[long]
            back = step - reach
            least[rows] = np.where(least[rows] < 0, back, least[rows])
            most[rows] = back
    return least, most


def kept(data: bytes, starts: list[int], ends: list[int]) -> tuple[bytes, int, int]:
    """The bytes outside all ranges, how many bytes were removed, and in how many runs."""
    out, at, runs, removed = [], 0, 0, 0
    last = -1
    for a, b in sorted(zip(starts, ends)):
        b = min(b, len(data))
        if a > last:
            runs += 1
            out.append(data[at:a])
        if b > at:
            removed += b - max(a, at)
            at = b
        last = max(last, b)
    out.append(data[at:])
    return b"".join(out), removed, runs


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join with a stored table that has each key once and, in ``n``, how many rows have it.

    Fewer than a thousand keys can each have over a thousandth of all rows.  Every task
    gets these, so that their rows stay where they are.
    """
    often = F.col("n") > rows.count() / 1000
    common = table.where(often)
    rest = rows.join(F.broadcast(common.select(keys)), keys, "left_anti")
    return rows.join(F.broadcast(common), keys).unionByName(rest.join(table.where(~often), keys))


def repeated_ranges(docs: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """Byte ranges of every distinct text covered by strings of ``length`` bytes that start elsewhere too.

    Texts are named by two hashes, ``k1`` and ``k2``.  Ranges may overlap.
    """
    anchor = length // 2
    reach = length - anchor
    keyed = docs.where(F.octet_length(text) >= length).select(
        F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2"), F.col(text).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            places, grams = [], []
            for t in batch.column(2):
                data = t.as_py().encode("utf-8", "replace")
                own = anchor_places(data, length, anchor)
                places.append(own)
                grams.append(np.fromiter((xxh64_intdigest(data[q:q + anchor]) for q in own.tolist()), np.uint64, len(own)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(places, pa.list_(pa.int64())), pa.array(grams, pa.list_(pa.int64()))],
                ["k1", "k2", "place", "gram"])

    anchors = stored(keyed.mapInArrow(find, "k1 bigint, k2 bigint, place array<bigint>, gram array<bigint>"), "anchors")
    flat = anchors.select("k1", "k2", F.inline(F.arrays_zip("place", "gram")))
    # Copies of one text have the same anchors at the same places and count as one.
    repeated = stored(flat.groupBy("gram").agg(
        F.min("k1").alias("a"), F.max("k1").alias("b"), F.min("place").alias("p"), F.max("place").alias("q"),
        F.count("*").alias("n")).where("a <> b or p <> q").select("gram", "n"), "repeated")
    wanted = join_counted(flat, repeated, ["gram"]).groupBy("k1", "k2").agg(F.collect_set("place").alias("places"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            for k1, k2, t, places in zip(*(c for c in batch.columns)):
                data = t.as_py().encode("utf-8", "replace")
                own = places.as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([k1.as_py()] * len(own), pa.int64()), pa.array([k2.as_py()] * len(own), pa.int64()), pa.array(own, pa.int64()),
                    pa.array(np.array([xxh64_intdigest(data[q:q + anchor]) for q in own], np.uint64).view(np.int64)),
                    pa.array([data[max(0, q - reach):q] for q in own], pa.binary()),
                    pa.array([data[q + anchor:q + length] for q in own], pa.binary())], ["k1", "k2", "place", "gram", "left", "right"])

    def padded(values: list[bytes], turned: bool) -> np.ndarray:
        out = np.full((len(values), reach), 256, np.int16)
        for i, v in enumerate(values):
            own = np.frombuffer(v, np.uint8)
            out[i, :len(own)] = own[::-1] if turned else own
        return out

    def solved(table: pa.Table) -> pa.RecordBatch:
        least, most = matches(table["gram"].to_numpy(), padded(table["left"].to_pylist(), True),
                              padded(table["right"].to_pylist(), False), anchor, length)
        hit = (most >= 0) & (table["copy"].to_numpy() == 0)
        return pa.RecordBatch.from_arrays([*(pa.array(table[c].to_numpy()[hit]) for c in ("gram", "context", "n")),
                                           pa.array(least[hit]), pa.array(most[hit])], ["gram", "context", "n", "least", "most"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if len(held) >= 40_000:
                gram = held["gram"].to_numpy()
                last = int(np.searchsorted(gram, gram[-1]))  # the last group may go on
                if last:
                    yield solved(held.slice(0, last))
                    held = held.slice(last)
        if held is not None and len(held):
            yield solved(held)

    around = keyed.dropDuplicates(["k1", "k2"]).join(wanted, ["k1", "k2"]).select("k1", "k2", "text", "places") \
                  .mapInArrow(surroundings, "k1 bigint, k2 bigint, place bigint, gram bigint, left binary, right binary")
    context = F.xxhash64("left", "right").alias("context")
    around = stored(around.select("*", context), "around")
    # Places with equal surroundings are compared as one, which stands twice to match itself.
    twice = F.explode(F.when(F.col("n") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("copy")
    compared = around.groupBy("gram", "left", "right").agg(F.count("*").alias("n")).repartition("gram") \
                     .select("gram", context, "n", "left", "right", twice).sortWithinPartitions("gram") \
                     .mapInArrow(compare, "gram bigint, context bigint, n bigint, least bigint, most bigint")
    places = around.select("k1", "k2", "place", "gram", "context")
    found = join_counted(places, stored(compared, "compared"), ["gram", "context"]).select(
        "k1", "k2", (F.col("place") - F.col("most")).alias("start"), (F.col("place") - F.col("least") + length).alias("end"))
    copies = keyed.groupBy("k1", "k2").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).cast("bigint").alias("end")) \
                  .where("n > 1").select("k1", "k2", F.lit(0).cast("bigint").alias("start"), "end")
    return found.union(copies)


def without_repeats(docs: DataFrame, text: str = "text", length: int = 400, digest: bool = False) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes, ``kept``.

    All copies of a repeated string go, the first too.  A null text counts as empty.
    With ``digest``, ``kept_sha256`` takes the place of the bytes.  Columns of these
    names are replaced; repeated rows stay, each counted as a copy of the others.
    """
    ranges = stored(repeated_ranges(docs, text, length), "ranges").groupBy("k1", "k2").agg(
        F.collect_set(F.struct("start", "end")).alias("__ranges"))
    last = "kept_sha256" if digest else "kept"

    @F.arrow_udf(f"struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, {last}: {'string' if digest else 'binary'}>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            rows = []
            for t, r in zip(texts, found):
                data, own = (t.as_py() or "").encode("utf-8", "replace"), r.as_py() or []
                rest, removed, runs = kept(data, [x["start"] for x in own], [x["end"] for x in own])
                rows.append((len(data), removed, runs, hashlib.sha256(rest).hexdigest() if digest else rest))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]),
                                              pa.array(columns[3], pa.string() if digest else pa.binary())],
                                             ["n_bytes", "n_removed", "n_spans", last])

    own = [c for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans", last)]
    keyed = docs.select(*own, F.xxhash64(text).alias("__k1"), F.xxhash64(F.lit(1), text).alias("__k2"))
    joined = keyed.join(ranges.withColumnsRenamed({"k1": "__k1", "k2": "__k2"}), ["__k1", "__k2"], "left")
    return joined.select(*own, cut(F.col(text), F.col("__ranges")).alias("__cut")).select(*own, "__cut.*")
