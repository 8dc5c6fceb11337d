"""Grouping of spelling variants: words that one inserted, deleted or replaced letter tells apart.

A word's letters, each numbered by how often it occurred before, make a binary vector.  A
replacement changes two of its entries, an insertion or deletion one.  Signatures after
PartEnum find all pairs within that distance: the entries are dealt over a few parts, and
a word has one signature for each choice of parts that may have changed, made of all the
others.  A pair agrees in at least one of them.  One edit also leaves the first or the last
half of a word alone, so each signature holds a half too.  Equal signatures are joined and
every pair found is checked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import stored

LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
COUNTED = 200_000

# How a word takes part in a signature: with words of its own length, or with ones a letter longer or shorter.
EQUAL, SHORTER, LONGER = 0, -1, 1


def misspelled(word: str, start: int, every: int) -> str:
    """The word, without one letter if ``every`` divides its CRC-32 continued from ``start``."""
    at = crc32(word.encode(), start)
    if at % every:
        return word
    at %= len(word)
    return word[:at] + word[at + 1:]


def word_counts(docs: DataFrame, least: int = 7, drop_letter: int | None = None, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``word`` and ``n`` of every run of at least ``least`` letters, A-Z in lower case.

    With ``drop_letter`` a run first loses one letter where that number divides the CRC-32 of
    ``<key>:<run>``, to give a corpus spelling variants.  Null texts have no words; a null
    key counts as empty.  Repeated rows count each.  Other columns are not read.
    """
    runs = re.compile(f"[{LETTERS}]{{{least},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for own, words in zip(batch.column(0), batch.column(1)):
                # Lower-casing bytes changes ASCII letters only.
                found = Counter(runs((words.as_py() or "").encode("utf-8", "replace").lower().decode()))
                if drop_letter:
                    start = crc32(f"{own.as_py() or ''}:".encode())
                    for word, n in found.items():
                        held[misspelled(word, start, drop_letter)] += n
                else:
                    held.update(found)
                if len(held) > COUNTED:
                    yield counted(held)
                    held.clear()
        yield counted(held)

    def counted(held: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    keyed = docs.select(F.col(key).cast("string"), F.col(text))
    return keyed.mapInArrow(count, "word string, n bigint").where(F.char_length("word") >= least) \
                .groupBy("word").agg(F.sum("n").alias("n"))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def part_sums(words: list[str], sizes: np.ndarray, parts: int) -> np.ndarray:
    """For each word and part, the sum of the hashed vector entries that lie in the part."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    order = np.lexsort((letters, owner))
    letters, owner = letters[order], owner[order]
    place = np.arange(len(letters))
    first = np.concatenate([[True], (owner[1:] != owner[:-1]) | (letters[1:] != letters[:-1])])[:len(letters)]
    earlier = place - np.maximum.accumulate(np.where(first, place, 0))  # how often the letter occurred before
    entry = mixed(letters << np.uint64(32) | earlier.astype(np.uint64))
    sums = np.zeros((len(words), parts), np.uint64)
    np.add.at(sums, (owner, (entry % np.uint64(parts)).astype(np.int64)), mixed(entry))
    return sums


def signatures(words: list[str], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each word (one row for each word), and the way it takes part in each column."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    sums = part_sums(words, sizes, parts)
    whole, columns, roles = sums.sum(axis=1), [], []
    for role, changed in ((EQUAL, 2), (SHORTER, 1), (LONGER, 1)):
        short = sizes - (role == LONGER)  # length of the shorter word of a pair
        for side in (0, 1):
            cut = (short // 2).tolist()
            halves = [w[:c] for w, c in zip(words, cut)] if side == 0 else \
                     [w[len(w) - m + c:] for w, m, c in zip(words, short.tolist(), cut)]
            half = mixed(np.fromiter((crc32(h.encode()) for h in halves), np.uint64, len(words)))
            for number, gone in enumerate(combinations(range(parts), changed)):
                kind = np.uint64(1000 * changed + 100 * side + number)
                kept = whole - sums[:, gone].sum(axis=1)
                columns.append(mixed(kept ^ mixed(half + kind + (short.astype(np.uint64) << np.uint64(32)))))
                roles.append(role)
    return np.stack(columns, axis=1).view(np.int64), np.array(roles, np.int8)


def near_words(words: DataFrame, parts: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``word`` values that one edit tells apart, once each, with their counts."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signature, roles = signatures(batch.column(0).to_pylist(), parts)
                row = np.repeat(np.arange(batch.num_rows), len(roles))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signature.ravel()), pa.array(np.tile(roles, batch.num_rows)),
                     batch.column(0).take(row), batch.column(1).take(row)], ["signature", "role", "word", "n"])

    signed = words.select("word", "n").mapInArrow(sign, "signature bigint, role tinyint, word string, n bigint")
    a, b = signed.alias("a"), signed.alias("b")
    # Both conditions need both sides, so that the two sides stay one and the same shuffle.
    paired = (F.col("a.role") + F.col("b.role") == 0) & (
        (F.col("a.role") < F.col("b.role")) | ((F.col("a.role") == F.col("b.role")) & (F.col("a.word") < F.col("b.word"))))
    near = a.join(b, (F.col("a.signature") == F.col("b.signature")) & paired
                  & (F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1))
    return near.select(F.col("a.word").alias("a"), F.col("b.word").alias("b"), F.col("a.n").alias("n_a"),
                       F.col("b.n").alias("n_b")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that lead on from it; ``forms`` must have no circles."""
    now = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = now.join(onward, "root", "left")
        if moved.where("next is not null").isEmpty():
            return now
        now = stored(moved.select("word", F.coalesce("next", "root").alias("root")), "roots")


def variants(words: DataFrame, times: int = 10, parts: int = 3) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every counted word.

    ``words`` has distinct ``word`` values with counts ``n``.  A word's form is its most
    frequent near word (the first in code-point order among equals), if that is at least
    ``times`` as frequent.  The root is where forms lead in the end.
    """
    words = stored(words, "words")
    pairs = near_words(words, parts)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")) \
                .union(pairs.select("b", "a", "n_a"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    known = words.join(best, "word", "left")
    far = -F.col("best.n") >= times * F.col("n")
    known = stored(known.select("word", F.when(far, F.col("best.near")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(far, -F.col("best.n")).alias("form_n")), "forms")
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
