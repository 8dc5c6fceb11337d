"""Array columns whose cost grows with their length and not faster."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, step: Callable[[Column, Column], Column], first: int = 0) -> Column:
    """Running results of an associative ``step`` over an array of int, from ``first`` on.

    An array is copied each time it grows by one.  So the array is cut into parts of about the square
    root of its length: results of whole parts come first, then those inside each part.
    """

    def grown(part: Column, start: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda done, x: F.concat(done, F.array(step(F.element_at(done, -1), x))))

    def joined(parts: Column) -> Column:
        whole = F.transform(parts, lambda p: F.aggregate(p, F.lit(first), step))
        return F.flatten(F.zip_with(parts, F.slice(grown(whole, F.lit(first)), 1, F.size(parts)),
                                    lambda p, start: F.slice(grown(p, start), 2, F.size(p))))

    def cut(x: Column) -> Column:
        size = F.greatest(F.size(x), F.lit(1))
        width = F.ceil(F.sqrt(size)).cast("int")
        return F.transform(F.sequence(F.lit(1), size, width), lambda at: F.slice(x, at, width))

    return once(once(values, cut), joined)


def blocks(text: Column, size: int) -> Column:
    """The text in blocks of ``size`` characters, for :func:`stretch`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))


def stretch(cut: Column, size: int, start: Column, length: Column) -> Column:
    """``length`` characters from ``start`` (from 0) of a text in blocks, without reading those before."""
    inside = start % size
    held = F.slice(cut, F.floor(start / size).cast("int") + 1, F.floor((inside + length) / size).cast("int") + 1)
    return F.substring(F.array_join(held, ""), inside + 1, length)
