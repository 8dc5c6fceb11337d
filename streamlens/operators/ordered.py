"""Order-dependent keyed scans that stay parallel when one key is hot.

A running value per key (a count, a maximum, the previous row, the last k
rows) is naturally a window over ``partitionBy(key).orderBy(order)``.  That
sends every row of a key to one task, which breaks down when a single key
holds a large share of the data.

Here quantiles of the ordering axis cut it into *blocks* of about equal row
counts, one for each shuffle partition and more for large tables, so that the
rows a task holds do not grow with the table.  Windows run per ``(key, block)``;
each block is summarised by its last row; the summaries, one row per key and
block, are combined over the earlier blocks of the same key (a small window);
and the combined *carry* is joined back and folded into the in-block values.
The big input is shuffled once, by ``(key, block)``: the carry join reuses
that partitioning and ordering.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK = "_blk"
#: Blocks of larger tables have about this many rows.
BLOCK_ROWS = 250_000
#: Blocks for each partition of larger tables if there is no key.
KEYLESS_BLOCKS = 8


@dataclass(frozen=True)
class Ordering:
    """How rows are ordered within a key."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    partitions: int | None = None

    def deal(self, df: DataFrame, *cols: str) -> DataFrame:
        """Shuffle by ``cols``: into ``partitions``, or as Spark sees fit if there are none stated."""
        return df.repartition(*([self.partitions] if self.partitions else []), *cols)

    @property
    def parts(self) -> list[str]:
        return [*self.keys, BLOCK]

    def rows(self) -> WindowSpec:
        """Window over the rows of one key and block, in order."""
        return Window.partitionBy(*self.parts).orderBy(*self.order)

    def earlier_blocks(self, n: int | None = None) -> WindowSpec:
        """Window over the block summaries of one key, excluding the current block."""
        spec = (Window.partitionBy(*self.keys) if self.keys else Window).orderBy(BLOCK)
        start = Window.unboundedPreceding if n is None else -n
        return spec.rowsBetween(start, -1)


def with_blocks(df: DataFrame, axis: str, blocks: int | None = None) -> DataFrame:
    """Add the block column: ranges of the numeric column ``axis`` with about equal row counts.

    There are as many ``blocks`` as shuffle partitions unless stated.  Only
    their edges reach the driver.  Rows equal in ``axis`` share a block; nulls
    go to the first one, as they come first in order.
    """
    blocks = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / blocks for i in range(1, blocks)]
    edges = sorted(set(df.approxQuantile(axis, shares, 0.1 / blocks))) if shares else []
    if not edges:
        return df.withColumn(BLOCK, F.lit(0))
    cut = Bucketizer(splits=[-float("inf"), *edges, float("inf")], inputCol="_axis", outputCol=BLOCK)
    placed = cut.transform(df.withColumn("_axis", F.coalesce(F.col(axis).cast("double"), F.lit(-float("inf")))))
    return placed.withColumn(BLOCK, F.col(BLOCK).cast("int")).drop("_axis")


def prepare(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            block_on: str | None = None, blocks: int | None = None,
            unique: str | None = "seq") -> tuple[DataFrame, Ordering]:
    """Block, co-partition by ``(key, block)`` and drop copies of ``unique``.

    ``block_on`` is a numeric column that never decreases along ``order`` (by
    default the first ordering column).  Rows equal in ``unique`` are exact
    copies, so removing them inside the ``(key, block)`` partitioning costs no
    extra shuffle.  Rows with a null key are left out: they have no key to be
    ordered within.  (The filter is explicit so that the carry branches read
    the very same exchange.)
    """
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    partitions = None
    if blocks is None and (rows := df.count()) > BLOCK_ROWS:
        # Spark would merge partitions that are small when compressed, and sort all of their rows at once.
        blocks = partitions = max(-(-rows // BLOCK_ROWS), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        if not keys:
            # Whole blocks are dealt by hash, several to some tasks and none to others.  Small ones even that out.
            blocks *= KEYLESS_BLOCKS
    o = Ordering(tuple(keys), tuple(order), partitions)
    df = o.deal(with_blocks(df, block_on or order[0], blocks), *o.parts)
    return (df.dropDuplicates([*o.parts, unique]) if unique else df), o


def _first_in_block(o: Ordering) -> Column:
    return F.row_number().over(o.rows()) == 1


def _carry(windowed: DataFrame, o: Ordering, summary: dict[str, Column],
           combine: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """One row per key and block with values carried in from earlier blocks.

    ``summary`` columns are evaluated on each block's last row; ``combine``
    maps an output name to a function of (summary column) that is evaluated
    over the earlier blocks of the key.
    """
    is_last = F.lead(F.lit(1)).over(o.rows()).isNull()
    tails = windowed.select(
        *o.parts, is_last.alias("_is_last"), *[v.alias(k) for k, v in summary.items()]
    ).where("_is_last")
    if o.keys and o.partitions:  # a key may have a row in every block, so these grow with the table too
        tails = o.deal(tails, *o.keys)
    return tails.select(*o.parts, *[fn(F.col(k)).alias(k + "_carry") for k, fn in combine.items()])


def _join_carry(out: DataFrame, carry: DataFrame, o: Ordering) -> DataFrame:
    """Left-join the carry on (key, block).

    The big side is already hash-partitioned and sorted by (key, block) from
    its window, so only the carry is shuffled for the join.
    """
    return out.join(carry, o.parts, "left")


def with_previous(df: DataFrame, o: Ordering, cols: dict[str, str]) -> DataFrame:
    """Add, per output name, the source column's value on the key's previous row."""
    w = o.rows()
    out = df.select("*", *[F.lag(src).over(w).alias(name) for name, src in cols.items()])
    prior = o.earlier_blocks(1)
    carry = _carry(
        df, o,
        {name: F.col(src) for name, src in cols.items()},
        {name: (lambda c, p=prior: F.last(c).over(p)) for name in cols},
    )
    first = _first_in_block(o)
    out = _join_carry(out.withColumn("_first", first), carry, o)
    for name in cols:
        out = out.withColumn(name, F.when(F.col("_first"), F.col(name + "_carry")).otherwise(F.col(name)))
    return out.drop("_first", *[name + "_carry" for name in cols])


_RUNNING = {"sum": F.sum, "max": F.max, "min": F.min}
_FOLD = {
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    "max": lambda a, b: F.greatest(a, b),
    "min": lambda a, b: F.least(a, b),
}


def with_running(df: DataFrame, o: Ordering, name: str, expr: Column, how: str = "sum",
                 inclusive: bool = True) -> DataFrame:
    """Add the running ``how`` (sum, max or min) of ``expr`` per key.

    ``inclusive`` counts the current row; otherwise only earlier rows count.
    """
    agg = _RUNNING[how]
    end = Window.currentRow if inclusive else -1
    out = df.withColumn(name, agg(expr).over(o.rows().rowsBetween(Window.unboundedPreceding, end)))
    prior = o.earlier_blocks()
    whole = o.rows().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = _carry(df, o, {name: agg(expr).over(whole)}, {name: lambda c: agg(c).over(prior)})
    out = _join_carry(out, carry, o)
    return out.withColumn(name, _FOLD[how](F.col(name), F.col(name + "_carry"))).drop(name + "_carry")


def with_row_number(df: DataFrame, o: Ordering, name: str = "n") -> DataFrame:
    """Add the 1-based position of each row within its key."""
    return with_running(df, o, name, F.lit(1).cast("long"), "sum")


def with_last_values(df: DataFrame, o: Ordering, name: str, src: str, k: int) -> DataFrame:
    """Add an array of the source values of the key's ``k`` rows before this one.

    Oldest first; shorter near the start of a key.
    """
    frame = o.rows().rowsBetween(-k, -1)
    out = df.withColumn(name, F.collect_list(src).over(frame))
    tail = F.collect_list(src).over(o.rows().rowsBetween(-(k - 1), 0))
    prior = o.earlier_blocks(k)
    carry = _carry(
        df, o, {name: tail},
        {name: lambda c: F.flatten(F.collect_list(c).over(prior))},
    )
    out = _join_carry(out, carry, o).withColumn("_pos", F.row_number().over(o.rows()))
    merged = F.concat(F.coalesce(F.col(name + "_carry"), F.array().cast(out.schema[name].dataType)),
                      F.col(name))
    size = F.size(merged)
    out = out.withColumn(name, F.slice(merged, F.greatest(size - F.lit(k) + 1, F.lit(1)), k))
    return out.drop(name + "_carry", "_pos")
