"""Recover who speaks in plain-text transcripts and render them in one chat format.

A hidden Markov model reads a transcript line by line. Its states are the roles,
one for the first line of a turn and one for further lines; what it sees of a
line is its speaker marker, if any, and its shape. Viterbi decoding gives the most
likely roles, also for turns whose marker is missing.

Long transcripts are decoded in blocks with the result of decoding them whole:
each block's best scores from every state before it to every state at its end are
combined in order, which gives the states at the borders of the most likely path.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.storage import written

ROLES = ("system", "user", "assistant")
#: Speaker names by role, as they stand at the start of a line before a colon or as a heading.
MARKERS = {"system": "system|instructions?|context", "user": "user|human|question|q|customer|you", "assistant": "assistant|ai|bot|answer|a|agent|model"}
#: Lines decoded at once.
BLOCK = 2_000

_SHAPES = 5


class RoleModel(NamedTuple):
    """Log probabilities; state ``2 * role`` begins a turn of the role and ``2 * role + 1`` goes on with it."""

    start: np.ndarray
    steps: np.ndarray
    seen: np.ndarray


def _marker(role: str) -> str:
    return rf"(?i)^\s*(?:#+\s*(?:{MARKERS[role]})\s*:?\s*$|[\[<*(]*(?:{MARKERS[role]})[\]>*)]*\s*:)"


def line_feature(text: Column) -> Column:
    """The marker's role (none is 0) and the shape of a line, as one number."""
    marker = F.lit(0)
    for number, role in enumerate(ROLES, 1):
        marker = F.when(text.rlike(_marker(role)), number).otherwise(marker)
    shape = F.when(F.trim(text) == "", 0).when(text.rlike(r"\?\s*$"), 1).when(F.length(text) < 80, 2).when(F.length(text) < 300, 3).otherwise(4)
    return F.coalesce(marker * _SHAPES + shape, F.lit(0))


def fit_roles(lines: DataFrame) -> RoleModel:
    """Count states, steps and features in transcripts with known roles.

    :param lines: ``transcript, line, text, role, begins`` (whether a turn begins); rows with other roles are skipped.
    """
    number = F.array_position(F.lit(list(ROLES)), F.col("role")) - 1
    states = lines.where(F.col("role").isin(*ROLES)).select("transcript", "line", line_feature(F.col("text")).alias("feature"), (2 * number + F.when(F.col("begins"), 0).otherwise(1)).cast("int").alias("state"))
    before = F.lag("state").over(Window.partitionBy("transcript").orderBy("line"))
    counts = states.withColumn("before", before).groupBy("before", "state", "feature").count().collect()  # at most 7 * 6 * 20 rows
    n = 2 * len(ROLES)
    start, steps, seen = np.full(n, 0.1), np.full((n, n), 0.1), np.full((n, (len(ROLES) + 1) * _SHAPES), 0.1)
    for row in counts:
        seen[row["state"], row["feature"]] += row["count"]
        if row["before"] is None:
            start[row["state"]] += row["count"]
        else:
            steps[row["before"], row["state"]] += row["count"]
    return RoleModel(np.log(start / start.sum()), np.log(steps / steps.sum(1, keepdims=True)), np.log(seen / seen.sum(1, keepdims=True)))


def viterbi(model: RoleModel, features: np.ndarray, before: int | None = None, last: int | None = None) -> np.ndarray:
    """The most likely states of successive lines, given the state before them and that of the last one where known."""
    best = (model.start if before is None else model.steps[before]) + model.seen[:, features[0]]
    came = np.zeros((len(features), len(best)), np.int64)
    for k in range(1, len(features)):
        options = best[:, None] + model.steps
        came[k] = options.argmax(0)
        best = options.max(0) + model.seen[:, features[k]]
    states = np.empty(len(features), np.int64)
    states[-1] = best.argmax() if last is None else last
    for k in range(len(features) - 1, 0, -1):
        states[k - 1] = came[k, states[k]]
    return states


def block_scores(model: RoleModel, features: np.ndarray, first: bool) -> np.ndarray:
    """The best score of a block's lines for each state before it (rows) and of its last line; a first block has equal rows."""
    best = (np.tile(model.start, (len(model.start), 1)) if first else model.steps) + model.seen[:, features[0]]
    for feature in features[1:]:
        best = (best[:, :, None] + model.steps).max(1) + model.seen[:, feature]
    return best


def border_states(scores: np.ndarray) -> np.ndarray:
    """The state of each block's last line on the most likely path, from the scores of all blocks in order."""
    best = scores[0][0]
    came = np.zeros((len(scores), len(best)), np.int64)
    for k in range(1, len(scores)):
        options = best[:, None] + scores[k]
        came[k], best = options.argmax(0), options.max(0)
    states = np.empty(len(scores), np.int64)
    states[-1] = best.argmax()
    for k in range(len(scores) - 1, 0, -1):
        states[k - 1] = came[k, states[k]]
    return states


def recover_roles(lines: DataFrame, model: RoleModel) -> DataFrame:
    """``transcript, line, role, begins, rendered`` for every line of ``transcript, line, text``.

    ``line`` numbers the lines of a transcript from 0. ``rendered`` is the line in
    the common format: the first line of a turn follows a ``<|role|>`` line, and
    its speaker marker is gone. A null text is an empty line. Lines with a null
    ``transcript`` form one transcript. Other columns are not returned.
    """

    @F.pandas_udf("array<int>")
    def decoded(features: pd.Series, before: pd.Series, last: pd.Series) -> pd.Series:
        known = lambda state: None if pd.isna(state) else int(state)
        return pd.Series([viterbi(model, np.asarray(x), known(b), known(e)).tolist() for x, b, e in zip(features, before, last, strict=True)])

    @F.pandas_udf("array<double>")
    def scores(features: pd.Series, block: pd.Series) -> pd.Series:
        return pd.Series([block_scores(model, np.asarray(x), b == 0).ravel().tolist() for x, b in zip(features, block, strict=True)])

    @F.pandas_udf("array<int>")
    def borders(scores: pd.Series) -> pd.Series:
        n = len(model.start)
        return scores.map(lambda x: border_states(np.stack(x).reshape(-1, n, n)).tolist())

    text = F.coalesce("text", F.lit(""))
    lines = lines.select("transcript", "line", text.alias("text"), line_feature(text).alias("feature"), F.floor(F.col("line") / BLOCK).alias("block"))
    blocks = lines.groupBy("transcript", "block").agg(F.sort_array(F.collect_list(F.struct("line", "text", "feature"))).alias("lines"))
    blocks = written(blocks.withColumn("features", F.transform("lines", lambda x: x["feature"])), "transcript-blocks")
    # A transcript of one block that is not full has no borders.
    alone = (F.col("block") == 0) & (F.size("features") < BLOCK)
    ends = blocks.where(~alone).select("transcript", F.struct("block", scores("features", "block").alias("scores")).alias("x"))
    ends = ends.groupBy("transcript").agg(F.sort_array(F.collect_list("x")).alias("x"))
    ends = ends.select("transcript", F.col("x.block").alias("blocks"), borders(F.col("x.scores")).alias("ends"))
    ends = ends.select(F.col("transcript").alias("of"), F.posexplode("blocks").alias("at", "of_block"), "ends")
    ends = ends.select("of", "of_block", F.get("ends", F.col("at") - 1).alias("before"), F.get("ends", F.col("at")).alias("last"))
    long = blocks.where(~alone).join(ends, F.col("transcript").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block"))).drop("of", "of_block")
    short = blocks.where(alone).withColumns({"before": F.lit(None).cast("int"), "last": F.lit(None).cast("int")})
    states = short.unionByName(long).withColumn("states", decoded("features", "before", "last"))
    each = states.select("transcript", F.explode(F.arrays_zip("lines", "states")).alias("x"))
    role = F.element_at(F.lit(list(ROLES)), (F.floor(F.col("x.states") / 2) + 1).cast("int"))
    begins = F.col("x.states") % 2 == 0
    bare = F.regexp_replace("x.lines.text", "|".join(f"(?:{_marker(r)})" for r in ROLES) + r"\s?", "")
    rendered = F.when(begins, F.concat(F.lit("<|"), role, F.lit("|>\n"), F.ltrim(bare))).otherwise(F.col("x.lines.text"))
    return each.select("transcript", F.col("x.lines.line").alias("line"), role.alias("role"), begins.alias("begins"), rendered.alias("rendered"))
