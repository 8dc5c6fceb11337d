"""Document fingerprints: Merkle trees over sections, paragraphs and short pieces of text.

Equal roots mean equal texts.  Where roots differ, only branches whose hashes
differ need a look, which locates the edits.  All functions build native columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A piece ends with its sentence, so an edit shifts pieces only up to there.
PIECE = r"[^.!?]{1,32}[.!?]*|[.!?]+"


def tree(text: Column) -> Column:
    """The tree of a text: ``root`` and ``sections`` of ``paragraphs`` of ``pieces``, each with its ``hash``.

    Blank lines separate sections, line feeds separate paragraphs.  A null text
    has the tree of an empty one.
    """

    def paragraph(line: Column) -> Column:
        return F.transform(F.regexp_extract_all(line, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))

    def hashed(children: Column, name: str, value) -> Column:
        return F.transform(children, lambda c: F.struct(F.xxhash64(value(c)).alias("hash"), c.alias(name)))

    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), lambda s: F.transform(F.split(s, "\n"), paragraph))
    paragraphs = F.transform(lines, lambda s: hashed(s, "pieces", lambda p: p))
    sections = hashed(paragraphs, "paragraphs", lambda s: F.transform(s, lambda p: p["hash"]))
    # An array of one holds the sections so that they are computed once.
    return F.transform(F.array(sections), lambda s: F.struct(
        F.xxhash64(F.transform(s, lambda x: x["hash"])).alias("root"), s.alias("sections")))[0]


def pieces(node: Column) -> Column:
    """Hashes of all pieces below a tree, in order."""
    return F.flatten(F.transform(node["sections"], lambda s: F.flatten(F.transform(s["paragraphs"], lambda p: p["pieces"]))))


def fingerprint(node: Column) -> Column:
    """The tree as text: the root in 16 hexadecimal digits, then 8 for each piece."""
    leaves = F.transform(pieces(node), lambda h: F.lpad(F.hex(h.bitwiseAND(0xFFFFFFFF)), 8, "0"))
    return F.lower(F.concat(F.lpad(F.hex(node["root"]), 16, "0"), F.array_join(leaves, "")))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct pieces that two trees have in common, from 0 to 1; 1 for equal roots."""
    x, y = F.array_distinct(pieces(a)), F.array_distinct(pieces(b))
    both = 2.0 * F.size(F.array_intersect(x, y)) / F.greatest(F.size(x) + F.size(y), F.lit(1))
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(both)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Where ``a`` has paragraphs that ``b`` lacks: an array of ``section`` and ``paragraph`` numbers from 0.

    Sections with a hash that ``b`` has too are skipped whole.
    """
    kept = F.transform(b["sections"], lambda s: s["hash"])
    known = F.flatten(F.transform(b["sections"], lambda s: F.transform(s["paragraphs"], lambda p: p["hash"])))
    places = F.transform(a["sections"], lambda s, i: F.when(F.array_contains(kept, s["hash"]), F.array()).otherwise(F.filter(
        F.transform(s["paragraphs"], lambda p, j: F.when(~F.array_contains(known, p["hash"]), F.struct(
            i.alias("section"), j.alias("paragraph")))), lambda x: x.isNotNull())))
    return F.flatten(places)
