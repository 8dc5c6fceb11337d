"""URL filtering: stated host and path rules first, mined association rules for the rest.

FP-growth finds token combinations that go with one verdict among URLs whose
verdict is known.  Rules that pass the support and confidence limits are matched
through an inverted index from token to rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_VERDICT = "verdict="


@dataclass(frozen=True)
class SiteRule:
    """Fits ``host`` and all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (SiteRule("block", "net"), SiteRule("allow", "example.net", "/en/"),
              SiteRule("block", "example.com", "/de/"), SiteRule("allow", "org", "/fr/"))


def host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(rules: tuple[SiteRule, ...] = SITE_RULES) -> Column:
    """Name of the longest rule that fits columns ``host`` and ``path``, else null."""
    fits = [F.when(((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host)))
                   & F.startswith("path", F.lit(r.path)), F.lit(r.name))
            for r in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    return F.coalesce(*fits)


def tokens() -> Column:
    """Distinct words of columns ``host`` and ``path``; numbers are left out."""
    words = F.concat(F.transform(F.split("host", r"[^a-z0-9]+"), lambda w: F.concat(F.lit("host:"), w)),
                     F.transform(F.split(F.lower("path"), r"[^\p{L}0-9]+"), lambda w: F.concat(F.lit("path:"), w)))
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: ~F.regexp_like(w, F.lit(r":[0-9]*$")))))


def telling_tokens(labelled: DataFrame) -> DataFrame:
    """``token``, how many URLs have it (``urls``), and its ``verdict``, null where they disagree.

    Tokens that always come together say the same, so only the first of them stays.
    """
    sets = labelled.groupBy("tokens", "verdict").agg(F.count("*").alias("urls"))
    found = sets.select(F.explode("tokens").alias("token"), F.xxhash64("tokens", "verdict").alias("set"), "verdict", "urls") \
                .groupBy("token").agg(F.bit_xor("set").alias("sets"), F.sum("urls").alias("urls"),
                                      F.min("verdict").alias("verdict"), F.max("verdict").alias("other"))
    return found.groupBy("sets", "urls", "verdict", "other").agg(F.min("token").alias("token")) \
                .select("token", "urls", F.when(F.col("verdict") == F.col("other"), F.col("verdict")).alias("verdict"))


def mined_rules(labelled: DataFrame, support: float = 0.01, confidence: float = 0.8) -> DataFrame:
    """Token combinations that predict a verdict, from columns ``tokens`` and ``verdict``.

    Returns ``id``, ``needs`` (the tokens), ``verdict``, ``confidence`` and ``support``.
    A token whose URLs all have one verdict is a rule by itself.  No combination with it
    can be surer or have more support, so FP-growth combines only the other tokens: the
    words of a long path that many URLs share would else give a rule for each subset.
    """
    total = labelled.count()
    frequent = stored(telling_tokens(labelled).where(F.col("urls") >= support * total), "tokens")
    alone = frequent.where("verdict is not null").select(
        F.array("token").alias("needs"), "verdict", F.lit(1.0).alias("confidence"), (F.col("urls") / total).alias("support"))
    # At most the mean number of tokens in a URL over ``support``.
    mixed = frequent.where("verdict is null").agg(F.collect_set("token")).scalar()
    items = labelled.select(F.concat(F.array_intersect("tokens", mixed), F.array(F.concat(F.lit(_VERDICT), "verdict"))).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    combined = rules.where(F.startswith(F.col("consequent")[0], F.lit(_VERDICT))) \
                    .select(F.array_sort("antecedent").alias("needs"),
                            F.substring(F.col("consequent")[0], len(_VERDICT) + 1, 100).alias("verdict"), "confidence", "support")
    return alone.union(combined).select(F.xxhash64("needs", "verdict").alias("id"), "*")


def match(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict of the surest rule whose tokens a row's ``tokens`` all hold; rows without one are left out."""
    index = rules.select("id", F.size("needs").alias("size"), "verdict", "confidence", "support",
                         F.explode("needs").alias("token"))
    best = F.struct("confidence", "support", "size", F.col("verdict").alias("mined"))
    return sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token") \
               .groupBy("tokens", "id", "size", "verdict", "confidence", "support").count().where("count = size") \
               .groupBy("tokens").agg(F.max(best).alias("best")).select("tokens", "best.mined")


def judge(pages: DataFrame, url: str = "url", rules: tuple[SiteRule, ...] = SITE_RULES, default: str = "allow",
          support: float = 0.01, confidence: float = 0.8) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    URLs that a stated rule fits teach the mined rules, which judge the others.
    A URL that no rule fits, a null one too, gets ``default``.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "tokens")]
    parsed = pages.select(*own, host(F.col(url)).alias("host"), path(F.col(url)).alias("path")) \
                  .select(*own, "host", "path", site_rule(rules).alias("rule"), tokens().alias("tokens"))
    stated = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.verdict)])[F.col("rule")]
    labelled = parsed.where("rule is not null").select("tokens", stated.alias("verdict"))
    sets = parsed.where("rule is null").select("tokens").distinct()
    if labelled.isEmpty():
        return parsed.withColumn("verdict", F.lit(default)).drop("tokens")
    found = match(sets, mined_rules(labelled, support, confidence))
    return parsed.join(found, "tokens", "left") \
                 .select(*own, "host", "path", "rule", F.coalesce(stated, "mined", F.lit(default)).alias("verdict"))
