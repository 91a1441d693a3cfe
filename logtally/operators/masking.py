"""Log lines with matched strings replaced by aliases, so that they can be shared."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.columns import DEFAULT_PATTERN
from logtally.operators.ordering import with_position
from logtally.operators.timeline import KEY


def match_aliases(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """``text, alias``: every different matched text, numbered in binary order as ``<m1>``, ``<m2>`` and so on."""
    found = lines.where(F.col("value").rlike(pattern)).select(F.explode(F.regexp_extract_all("value", F.lit(pattern), F.lit(0))).alias("text"))
    numbered = with_position(found.where("text != ''").distinct(), ["text"], "number")
    return numbered.select("text", F.concat(F.lit("<m"), "number", F.lit(">")).alias("alias"))


def masked_lines(lines: DataFrame, aliases: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """``lines`` with every match replaced by its alias, and ``n_masked``, the number of replacements.

    Only the matched texts travel to the aliases; each line then gets its own few
    back. To cut a line exactly where the expression matches, whatever it looks at
    around a match, a random mark is set before and after each match.
    """
    mark = f"\x02{uuid.uuid4().hex}\x03"
    pieces = F.split(F.regexp_replace("value", pattern, f"{mark}$0{mark}"), mark, -1)
    texts = F.array_distinct(F.regexp_extract_all("value", F.lit(pattern), F.lit(0)))
    hits = lines.where(F.col("value").rlike(pattern)).select(*KEY, F.explode(texts).alias("text"))
    known = hits.join(aliases, "text").groupBy(*KEY).agg(F.map_from_entries(F.collect_list(F.struct("text", "alias"))).alias("known"))

    def is_match(piece: Column, place: Column) -> Column:
        return (place % 2 == 1) & (piece != "")

    def masked(piece: Column, place: Column) -> Column:
        return F.when(is_match(piece, place), F.element_at("known", piece)).otherwise(piece)

    joined = lines.join(known, list(KEY), "left").withColumn("pieces", F.when(F.col("known").isNotNull(), pieces))
    return joined.select(
        *KEY,
        "host",
        F.coalesce(F.array_join(F.transform("pieces", masked), ""), "value").alias("value"),
        F.coalesce(F.size(F.filter("pieces", is_match)), F.lit(0)).alias("n_masked"),
    )
