"""Allow or block URLs by listed host and path rules, then by mined token rules.

Listed rules decide first. For the other URLs, frequent-pattern mining over
labelled URLs finds combinations of tokens that mostly come with the bad label;
a URL that holds all tokens of such a combination is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BAD = "label:bad"


class ListedRule(NamedTuple):
    """A rule for a host with its subdomains and all paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(_part(url, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What stands between the host and the next ``?`` or ``#``; else empty."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: host labels, path segments that are no numbers, and parameter names."""
    host = F.transform(F.split(host_of(url), r"\."), lambda x: F.concat(F.lit("host:"), x))
    path = F.transform(F.filter(F.split(path_of(url), "/"), lambda x: (x != "") & ~x.rlike(r"^\d+(\.\w+)?$")), lambda x: F.concat(F.lit("path:"), x))
    names = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1)), lambda x: F.concat(F.lit("name:"), x))
    return F.coalesce(F.array_distinct(F.concat(host, path, names)), F.array().cast("array<string>"))


def listed_verdict(host: Column, path: Column, rules: list[ListedRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def mine_token_rules(labelled: DataFrame, min_urls: int = 8, min_support: float = 0.002, min_confidence: float = 0.5) -> DataFrame:
    """Token combinations that come with bad labels: ``rule_id, tokens, confidence, support``.

    Chance finds are left out: the 95 % bound of a rule's confidence must exceed
    ``min_confidence``. If no combination passes, there are no rules. Tokens that
    stand in the same URLs are mined as one.

    :param labelled: ``url`` and ``bad`` (boolean); null values are skipped.
    :param min_urls: bad URLs that hold a rule's tokens at least.
    :param min_support: share of the labelled URLs that this must also be. It bounds the number of rules.
    """
    urls = labelled.where("url IS NOT NULL AND bad IS NOT NULL").withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)
    n_urls = urls.count()
    held = urls.select("row", "bad", F.explode(url_tokens(F.col("url"))).alias("token"))
    tokens = held.groupBy("token").agg(F.count_if("bad").alias("n_bad"), F.bit_xor(F.xxhash64("row")).alias("rows"), F.count("*").alias("n"))
    tokens = tokens.where(F.col("n_bad") >= max(min_urls, min_support * n_urls)).groupBy("rows", "n").agg(F.min("token").alias("token")).select("token")
    items = held.join(tokens, "token").groupBy("row").agg(F.collect_list("token").alias("items"))
    baskets = urls.join(items, "row", "left").withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    baskets = baskets.select(F.when(F.col("bad"), F.concat("items", F.array(F.lit(BAD)))).otherwise(F.col("items")).alias("items"))
    least = min(1.0, max(min_support, min_urls / max(1, n_urls)))
    rules = FPGrowth(itemsCol="items", minSupport=least, minConfidence=min_confidence).fit(baskets).associationRules
    share, found, z = F.col("confidence"), F.col("support") * n_urls / F.col("confidence"), 1.96
    bound = (share + z * z / (2 * found) - z * F.sqrt(share * (1 - share) / found + z * z / (4 * found * found))) / (1 + z * z / found)
    rules = rules.where((F.col("consequent") == F.array(F.lit(BAD))) & (bound > min_confidence))
    return rules.select(F.xxhash64("antecedent").alias("rule_id"), F.col("antecedent").alias("tokens"), "confidence", "support")


def matched_urls(urls: DataFrame, token_rules: DataFrame) -> DataFrame:
    """``url, confidence`` of each distinct URL that holds all tokens of a rule, found through a token index of the rules."""
    index = token_rules.select("rule_id", "confidence", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    held = urls.select("url").where("url IS NOT NULL").distinct().select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
    hits = held.join(index, "token").groupBy("url", "rule_id", "needed", "confidence").count()
    return hits.where("count = needed").groupBy("url").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, rules: list[ListedRule], token_rules: DataFrame) -> DataFrame:
    """A verdict for every page: ``page_id, host, path, rule, verdict, confidence``.

    ``rule`` names the listed rule that decided, else it is null and ``verdict``
    is block if a mined rule matches (``confidence`` is the highest) and allow
    otherwise. Null URLs have an empty host and path and are allowed. Repeated
    rows are judged each.
    """
    judged = pages.select("page_id", "url").join(matched_urls(pages, token_rules), "url", "left")
    judged = judged.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "confidence")
    judged = judged.withColumn("listed", listed_verdict(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("listed.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "listed.rule", verdict.alias("verdict"), "confidence")
