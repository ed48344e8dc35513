"""URL verdicts: fixed host rules first, then association rules mined from labels.

Labelled URLs are cut into tokens, and frequent-pattern growth finds token
combinations that go with one verdict.  Rules below the stated confidence
and support are pruned.  A URL finds its rules through an inverted index: each
rule is filed under its rarest token, and only then compared as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.6
LABEL = "verdict="


@dataclass(frozen=True)
class HostRule:
    """Fits ``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none fits."""
    ordered = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    fits = [F.when(((host == rule.host) | F.endswith(host, F.lit("." + rule.host)))
                   & F.startswith(path, F.lit(rule.path)),
                   F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")))
            for rule in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: scheme, host labels, path segments and query keys, each with its kind.

    Numbers become ``#``, so that page numbers do not make every URL unlike
    all others.
    """
    def marked(kind: str, parts: Column) -> Column:
        named = F.transform(F.filter(parts, lambda part: part != ""),
                            lambda part: F.concat(F.lit(kind), F.regexp_replace(part, r"\d+", "#")))
        return F.coalesce(named, F.array().cast("array<string>"))

    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return F.array_distinct(F.concat(
        marked("scheme:", F.array(F.lower(F.regexp_extract(url, r"(?s)^(.*?)://", 1)))),
        marked("host:", F.split(url_host(url), r"\.")),
        marked("path:", F.split(url_path(url), r"[/.]")),
        marked("query:", F.transform(F.split(query, "&"), lambda part: F.substring_index(part, "=", 1)))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (``tokens``, ``verdict``, ``confidence``, ``support``) from ``url`` and ``verdict`` rows.

    Each labelled URL is a basket of its tokens and its verdict.  Only rules
    that conclude a verdict, and raise its odds above the average, are kept.
    """
    baskets = (labelled.where(F.col("url").isNotNull() & F.col("verdict").isNotNull())
               .select(F.concat(url_tokens(F.col("url")), F.array(F.concat(F.lit(LABEL), "verdict"))).alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return (model.associationRules
            .where(F.startswith(F.element_at("consequent", 1), F.lit(LABEL)) & (F.col("lift") > 1))
            .select(F.col("antecedent").alias("tokens"),
                    F.substring(F.element_at("consequent", 1), len(LABEL) + 1, 100).alias("verdict"),
                    "confidence", "support"))


def mined_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url`` and ``mined``, the verdict of the best rule, for each distinct URL that fits a rule.

    The most confident rule wins, then the better supported, the longer, and
    the one whose tokens sort first.
    """
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct().withColumn("has", url_tokens(F.col("url")))
    uses = (rules.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("uses")))
    filed = (rules.withColumn("rule_id", F.xxhash64("tokens", "verdict"))
             .select("*", F.explode("tokens").alias("token")).join(uses, "token")
             .groupBy("rule_id", "tokens", "verdict", "confidence", "support")
             .agg(F.min_by("token", F.struct("uses", "token")).alias("token")))
    best = F.struct("confidence", "support", F.size("tokens").alias("length"), "tokens")
    return (distinct.select("url", "has", F.explode("has").alias("token")).join(filed, "token")
            .where(F.size(F.array_except("tokens", "has")) == 0)
            .groupBy("url").agg(F.max_by("verdict", best).alias("mined")))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[HostRule],
               default: str = ALLOW) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rule`` names the host rule that decided and is NULL where a mined rule
    or the default did.  A NULL or malformed URL has an empty host and path
    and gets the default.
    """
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("fixed", host_rule(F.col("host"), F.col("path"), rules))
    mined = mined_verdicts(judged.where(F.col("fixed").isNull()), mine_rules(labelled))
    return judged.join(mined, "url", "left").select(
        "page_id", "url", "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", "mined", F.lit(default)).alias("verdict"))
