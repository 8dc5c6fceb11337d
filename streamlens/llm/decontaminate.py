"""Find benchmark items that leaked into documents, verbatim or reworded.

Texts are cut into passages of a few words.  A randomised singular value
decomposition of the TF-IDF matrix of all passages, whose sums Spark gathers in
one pass, gives a small latent space.  Passages close to any piece of an item by
cosine there are candidates.  A candidate counts when enough of the item's words
follow in the same order (longest common subsequence), its answer included.

Close vectors are found by the sides of random planes that they lie on, so a passage
is compared with few pieces however many items there are.  Equal passages always meet;
for altered ones each table and each piece of the item is another chance.

Only words of the items have columns in the matrix: the others have weight zero
in every query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.tables import text_blocks

#: Tables in which close vectors meet, each keyed by the sides of 16 random planes.
TABLES = 4
_SPACES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str) -> list[bytes]:
    """Lower-case words; ASCII punctuation only separates."""
    return text.lower().encode("utf-8", "replace").translate(_SPACES).split()


@dataclass
class Pieces:
    """The pieces of one width, from every word of the items on, and tables of their places by key."""

    width: int
    item: np.ndarray
    offset: np.ndarray  # words of the item before the piece
    vectors: np.ndarray  # unit latent vectors
    order: np.ndarray  # for each table the pieces by key
    first: np.ndarray  # for each table and key its first place in ``order``


@dataclass
class LatentIndex:
    """Benchmark items in the latent space of the corpus."""

    names: list
    vocabulary: dict[bytes, int]
    terms: np.ndarray  # latent vector of each vocabulary word, times its weight; the last row, zero, is for other words
    items: list[np.ndarray]  # word numbers
    widths: list[int]  # words in a passage compared with each item
    pieces: list[Pieces]
    planes: np.ndarray
    cosine: float
    share: float


def numbered(texts: list[str], vocabulary: dict[bytes, int], gap: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts in a row (-1: not in the vocabulary) and where each text starts.

    ``gap`` numbers -1 follow each text.
    """
    split = [words(t) for t in texts]
    starts = np.cumsum([0, *(len(own) + gap for own in split)])
    ids = np.full(starts[-1], -1, np.int32)
    for at, own in zip(starts, split):
        ids[at:at + len(own)] = np.fromiter(map(vocabulary.get, own, repeat(-1)), np.int32, len(own))
    return ids, starts


def group_sums(table: np.ndarray, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the table's ``rows`` from each place ``first`` to the next, a few thousand rows at once to stay in fast memory."""
    ends = np.append(first, len(rows))
    cuts = np.unique(np.append(np.searchsorted(first, np.arange(0, len(rows), 1 << 12)), len(first)))
    return np.concatenate([np.add.reduceat(np.take(table, rows[ends[a]:ends[b]], axis=0), first[a:b] - first[a])
                           for a, b in zip(cuts[:-1], cuts[1:])])


def sketch(docs: DataFrame, text: str, vocabulary: dict[bytes, int], width: int, rank: int, seed: int) -> np.ndarray:
    """One row for each word: passages that hold it, then its row of (T'T) x a random matrix.

    T holds the word counts of all passages of the corpus.  Each task sums its own
    passages; Spark adds up the tasks.
    """
    size = len(vocabulary)
    names = [f"y{i}" for i in range(rank + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = np.random.default_rng(seed).normal(size=(size, rank)).astype(np.float32)
        total = np.zeros((size, rank + 1))
        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                ids, starts = numbered(texts, vocabulary)
                lengths = np.diff(starts)
                passages = np.concatenate([[0], np.cumsum(-(-lengths // width))])
                place = np.arange(len(ids)) - np.repeat(starts[:-1], lengths)
                passage = np.repeat(passages[:-1], lengths) + place // width
                known = ids >= 0
                ids, passage = ids[known], passage[known]
                if not len(ids):
                    continue
                first = np.flatnonzero(np.concatenate([[True], passage[1:] != passage[:-1]]))
                projected = group_sums(test, ids, first)
                row = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(ids))))
                order = np.argsort(ids, kind="stable")
                ids, row = ids[order], row[order]
                start = np.concatenate([[True], ids[1:] != ids[:-1]])
                at = np.flatnonzero(start)
                total[ids[at], 1:] += group_sums(projected, row, at)
                new = start | np.concatenate([[True], row[1:] != row[:-1]])
                total[:, 0] += np.bincount(ids[new], minlength=size)
        held = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), *map(pa.array, total[held].T)], ["term", *names])

    parts = docs.select(text).mapInArrow(run, ", ".join(["term int", *(f"{n} double" for n in names)]))
    out = np.zeros((size, rank + 1))
    for row in parts.groupBy("term").agg(*[F.sum(n).alias(n) for n in names]).collect():  # one for each word of the items
        out[row[0]] = row[1:]
    return out


def latent_terms(sums: np.ndarray, rank: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the words and their weighted latent vectors, from the one-pass sketch (Nystrom form of the randomised SVD)."""
    test = np.random.default_rng(seed).normal(size=(len(sums), rank)).astype(np.float32).astype(float)
    seen = sums[:, 0]
    weight = np.where(seen > 0, np.log1p(seen.sum() / np.maximum(seen, 1)), np.log1p(seen.sum() + 1))
    product = weight[:, None] * sums[:, 1:]  # (A'A) applied to the test matrix over the weights; A = TF-IDF
    scale = np.linalg.norm(product) or 1.0
    product = product + 1e-7 * scale * (test / weight[:, None])
    inner = (test / weight[:, None]).T @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    good = values > values.max(initial=0) * 1e-9
    left, singular, _ = np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    # Divided by the singular values, frequent words do not drown the others.
    return weight, (weight[:, None] * left / np.sqrt(np.maximum(singular, singular.max(initial=1) * 1e-6))).astype(np.float32)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def passages(latent: np.ndarray, width: int) -> np.ndarray:
    """Sums of the vectors of ``width`` words from each word on; equal words give the very same sum anywhere."""
    if width == 1:
        return latent
    half = width // 2
    left = passages(latent, half)
    right = left if width == 2 * half else passages(latent, width - half)
    return left[:len(latent) - width + 1] + right[half:]


def keys(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One 16-bit key for each vector and table."""
    return np.packbits(vectors @ planes > 0, axis=1).view(np.uint16)


def cut_items(items: list[np.ndarray], widths: list[int], terms: np.ndarray, planes: np.ndarray) -> list[Pieces]:
    found = []
    for width in sorted(set(widths)):
        own = [i for i, w in enumerate(widths) if w == width]
        sums = [passages(terms[items[i]], width) for i in own]
        vectors = np.concatenate(sums)
        key = keys(vectors, planes).T
        found.append(Pieces(
            width, np.repeat(own, [len(x) for x in sums]), np.concatenate([np.arange(len(x)) for x in sums]), unit(vectors),
            np.argsort(key, axis=1, kind="stable").astype(np.int32),
            np.array([np.searchsorted(np.sort(k), np.arange(2 ** 16 + 1)) for k in key], np.int32)))
    return found


def piece_width(length: int, most: int) -> int:
    """Words in a piece of an item: ``most``, halved until a third of the item holds one, but not below four.

    So a piece stays whole on one side of any single rewording that the order check allows.
    """
    while most > 4 and 3 * most > length:
        most //= 2
    return min(most, length)


def build_index(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                item_text: str = "text", rank: int = 48, width: int = 16, cosine: float = 0.8,
                share: float = 0.7, block: int = 2000) -> Iterator[LatentIndex]:
    """Indexes for the benchmark's items, ``block`` items in each, so that memory stays bounded.

    Items without a word are left out; repeated items are found each on their own.
    """
    names, texts = [], []

    def built() -> LatentIndex:
        own = [words(t) for t in texts]
        vocabulary = {w: i for i, w in enumerate(sorted(set().union(*own)))}
        items = [np.array([vocabulary[w] for w in x], np.int32) for x in own]
        _, terms = latent_terms(sketch(docs, text, vocabulary, width, rank, seed=17), rank, seed=17)
        terms = np.vstack([terms, np.zeros(terms.shape[1], np.float32)])
        widths = [piece_width(len(x), width) for x in items]
        planes = np.random.default_rng(17).normal(size=(terms.shape[1], 16 * TABLES)).astype(np.float32)
        return LatentIndex(list(names), vocabulary, terms, items, widths, cut_items(items, widths, terms, planes), planes, cosine, share)

    for name, t in benchmark.select(item, item_text).toLocalIterator():
        if t and words(t):
            names.append(name)
            texts.append(t)
        if len(names) == block:
            yield built()
            names, texts = [], []
    if names:
        yield built()


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, by whole rows of bits at once."""
    at: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        at[x] = at.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b.tolist():
        hit = row & at.get(x, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def close_passages(index: LatentIndex, ids: np.ndarray, block: int = 1 << 13) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Passages close to a piece of an item: their first words, the items, the words before the piece, and the cosines."""
    most = max(index.widths)
    for at in range(0, len(ids), block):
        latent = np.take(index.terms, ids[at:at + block + most - 1], axis=0, mode="wrap")
        known = np.cumsum(np.concatenate([[0], ids[at:at + block + most - 1] >= 0]))
        for own in index.pieces:
            if len(latent) < own.width:
                continue
            # Words that no item has count as well: with many of them no cosine reaches the limit.
            held = (known[own.width:] - known[:-own.width])[:block]
            rows = np.flatnonzero((held >= index.cosine * own.width) & (ids[at:at + len(held)] >= 0))
            sums = passages(latent, own.width)[rows]
            near_rows, near_pieces = [], []
            for key, order, first in zip(keys(sums, index.planes).T, own.order, own.first):
                start = first[key]
                held = first[1:][key] - start
                hit = np.flatnonzero(held)
                held = held[hit]
                place = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
                near_rows.append(np.repeat(hit, held))
                near_pieces.append(order[np.repeat(start[hit], held) + place])
            row, piece = np.concatenate(near_rows), np.concatenate(near_pieces)
            cosine = np.einsum("ij,ij->i", unit(sums)[row], own.vectors[piece])
            near = cosine >= index.cosine
            row, piece = row[near], piece[near]
            yield at + rows[row], own.item[piece], own.offset[piece], cosine[near]


def with_enough_words(ids: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray, least: np.ndarray,
                      held: tuple[np.ndarray, np.ndarray], size: int) -> np.ndarray:
    """Which stretches, from ``low`` to ``high``, have ``least`` words in common with their ``item``.

    ``held`` lists item x size + word in order, and how often the item has the word:
    repeats count at most that often.
    """
    long = high - low
    ends = np.cumsum(long)
    word = ids[np.arange(long.sum()) - np.repeat(ends - long - low, long)]
    wanted = np.repeat(item, long) * size + word
    at = np.minimum(np.searchsorted(held[0], wanted), len(held[0]) - 1)
    common = (word >= 0) & (held[0][at] == wanted)
    total = np.concatenate([[0], np.cumsum(common)])
    common &= np.repeat(total[ends] - total[ends - long] >= least, long)  # repeats only matter for these
    pair, times = np.unique(np.repeat(np.arange(len(long)), long)[common] * len(held[0]) + at[common], return_counts=True)
    stretch, at = np.divmod(pair, len(held[0]))
    return np.flatnonzero(np.bincount(stretch, np.minimum(times, held[1][at]), len(long)) >= least)


def leaks(index: LatentIndex, texts: list[str]) -> list[list[tuple[int, float, int]]]:
    """For each text its leaked items: number, share of the item's words found in order, and word offset."""
    found: list[dict[int, tuple[float, int]]] = [{} for _ in texts]
    gap = max(index.widths)
    ids, starts = numbered(texts, index.vocabulary, gap)
    seen = set()
    lengths, widths = np.array([len(x) for x in index.items]), np.array(index.widths)
    size = len(index.vocabulary)
    held = np.unique(np.concatenate([x.astype(np.int64) + i * size for i, x in enumerate(index.items)]), return_counts=True)
    for word, item, offset, cosine in close_passages(index, ids):
        # The closest first: of equal shares the first one's place is kept.
        order = np.argsort(-cosine, kind="stable")
        text, item, start = (np.searchsorted(starts, word, "right") - 1)[order], item[order], (word - offset)[order]
        step = widths[item] // 4 + 1
        place = (start - starts[text] + lengths[item]) // step
        _, new = np.unique((text * len(lengths) + item << 32) + place, return_index=True)
        new.sort()
        text, item, start, place, step = text[new], item[new], start[new], place[new], step[new]
        around = step + lengths[item] // 6
        low = np.maximum(starts[text], start - around)
        high = np.minimum(starts[text + 1] - gap, start + lengths[item] + around)
        # The words in order are at most the words in common.
        enough = with_enough_words(ids, low, high, item, index.share * lengths[item] - 1e-9, held, size)
        for d, i, at, near, a, b in zip(*(x[enough].tolist() for x in (text, item, start, place, low, high))):
            if (d, i, near) in seen:
                continue
            seen.add((d, i, near))
            own, part = index.items[i], ids[a:b]
            share = common_length(own, part) / len(own)
            if share >= index.share and share > found[d].get(i, (0, 0))[0]:
                answer = own[-max(3, len(own) // 5):]
                if common_length(answer, part) >= 0.5 * len(answer):
                    found[d][i] = (share, max(0, at - int(starts[d])))
    return [[(i, *x) for i, x in sorted(f.items())] for f in found]


def leaked_items(index: LatentIndex, item_type: str, text: str = "text") -> Column:
    """An array column with every item that the whole text holds: ``item_id``, ``share``, ``word_offset``.

    Null and empty texts hold none.
    """

    @F.arrow_udf(f"array<struct<item_id: {item_type}, share: double, word_offset: bigint>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shape = None
        for texts in batches:
            rows = [[{"item_id": index.names[i], "share": s, "word_offset": o} for i, s, o in found]
                    for block in text_blocks(texts) for found in leaks(index, block)]
            shape = shape or pa.list_(pa.struct([("item_id", pa.array(index.names[:1]).type), ("share", pa.float64()),
                                                 ("word_offset", pa.int64())]))
            yield pa.array(rows, shape)

    return run(F.col(text))
