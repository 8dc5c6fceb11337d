"""Secrets in texts: a trigram index picks candidate documents, regular expressions verify them.

Each rule's expression is turned into a Boolean query: alternatives, each a set of
trigrams that any match must contain.  Postings of those trigrams are intersected
to find the documents worth verifying.  A rule without such trigrams is matched
against every text.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.arrays import blocks, once, running, stretch


@dataclass(frozen=True)
class Rule:
    """A match counts if its group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    base: bool = False


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, True),
    # Runs are maximal either way, so the length may stand in the expression: short runs then cost nothing.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24, True),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("hosting_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)


def required_trigrams(pattern: str, most: int = 64) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match contains whole.

    An empty list means that the expression asks for no trigram.
    """

    def texts(nodes) -> list[str]:
        """What the nodes can match; a zero byte stands for anything that is not fixed."""
        found = [""]
        for op, arg in nodes:
            name = str(op)
            if name == "LITERAL":
                part = [chr(arg).lower()]
            elif name == "SUBPATTERN":
                part = texts(arg[-1])
            elif name == "BRANCH":
                part = [t for branch in arg[1] for t in texts(branch)]
            elif name == "MAX_REPEAT" and arg[:2] == (0, 1):
                part = ["", *texts(arg[2])]
            elif name == "MAX_REPEAT" and arg[0] > 0:
                part = [t + "\0" * (arg[1] != 1) for t in texts(arg[2])]
            else:
                part = ["\0"]
            found = [a + b for a, b in product(found, part)]
            if len(found) > most:
                found = ["\0"]
        return found

    out = {frozenset(part[i:i + 3] for part in t.split("\0") for i in range(len(part) - 2))
           for t in texts(re._parser.parse(pattern))}
    if frozenset() in out:
        return []
    return sorted((s for s in out if not any(o < s for o in out)), key=sorted)


def postings(docs: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row for each document and trigram (of those given) that it contains."""
    lower = docs.select(F.col(key).alias("key"), F.lower(text).alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select("key", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, key: str, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """``key`` and the kinds of rules whose trigram query the document satisfies."""
    asked = [(r.kind, n, t, 1 << bit, (1 << len(part)) - 1) for r in rules
             for n, part in enumerate(required_trigrams(r.pattern)) for bit, t in enumerate(sorted(part))]
    queries = docs.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(c) for c, v in zip(("kind", "part", "trigram", "bit", "all"), row)]) for row in asked])))
    index = postings(docs, key, text, sorted({row[2] for row in asked}))
    return index.join(F.broadcast(queries), "trigram").groupBy("key", "kind", "part", "all") \
                .agg(F.bit_or("bit").alias("found")).where(F.col("found") == F.col("all")) \
                .groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches that are long enough, in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string>>)")
    matches = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                           F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
                           F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))

    def placed(found: Column) -> Column:
        lengths = F.transform(found, lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["whole"]), F.lit(0)))
        ends = F.zip_with(found, running(lengths, lambda a, b: a + b), lambda x, end: F.struct(
            (end - F.length(x["whole"])).alias("start"), end.alias("end"), F.length(x["value"]).alias("size")))
        return F.transform(F.filter(ends, lambda x: x["size"] >= rule.least), lambda x: F.struct(
            x["start"].alias("start"), F.lit(order).alias("rank"), x["end"].alias("end"), F.lit(rule.kind).alias("kind")))

    return F.when(F.regexp_like(text, pattern), once(matches, placed)).otherwise(none)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "secrets",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with an array of secrets, ordered by start, then by rule.

    Null texts have none.  Null and repeated keys are fine: a key only decides
    which rules are tried on its rows.  A column named ``into`` is replaced.
    """
    tried = candidates(docs, key, text, rules).select(F.col("key").alias("__key"), F.col("kinds").alias("__kinds"))
    joined = docs.drop(into).join(tried, F.col(key).eqNullSafe(F.col("__key")), "left")
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string>>)")
    each = [spans(F.col(text), r, i) if not required_trigrams(r.pattern)
            else F.when(F.array_contains("__kinds", r.kind), spans(F.col(text), r, i)).otherwise(none)
            for i, r in enumerate(rules)]
    found = F.when(F.col(text).isNull(), none).otherwise(F.array_sort(F.concat(*each)))
    return joined.withColumn(into, found).drop("__key", "__kinds")


def redacted(text: str = "text", secrets: str = "secrets", mark: str = "[SECRET]") -> Column:
    """The text with each secret, or run of overlapping secrets, replaced by ``mark``."""
    size = 1000

    def masked(x: Column) -> Column:
        """From the text in blocks and the furthest end before each secret, and after the last."""
        gaps = F.zip_with(F.col(secrets), F.slice(x["before"], 1, F.size(secrets)), lambda s, at: F.when(
            s["start"] >= at, F.concat(stretch(x["text"], size, at, s["start"] - at), F.lit(mark))).otherwise(""))
        last = F.element_at(x["before"], -1)
        return F.concat(F.array_join(gaps, ""), stretch(x["text"], size, last, F.length(text) - last))

    ends = running(F.transform(secrets, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    parts = F.struct(blocks(F.col(text), size).alias("text"), F.concat(F.array(F.lit(0)), ends).alias("before"))
    return F.when(F.size(secrets) > 0, once(parts, masked)).otherwise(F.col(text))
