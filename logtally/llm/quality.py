"""Quality rules: plain text measures and a likelihood ratio between trusted and all text.

The method counts hashed words and pairs of neighbouring words in trusted
documents and in the whole corpus. A document's score is the mean log ratio of the
two smoothed distributions over its words and pairs, so it does not depend on the
length. Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space and 0x09 to 0x0D, for use within a character class.
SPACES = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

#: Slots for hashed words and pairs, a power of two: the size of the model, whatever the corpus.
SLOTS = 1 << 18
#: Trusted documents that the target distribution is fitted on.
TRUSTED_DOCUMENTS = 20_000
#: Occurrences added to each slot, trusted as often as the corpus is on average, so that rare words tell little in a corpus of any size.
ADDED = 10
#: Mean log ratio below which a document is rejected.
MIN_SCORE = -0.23


def let(value: Column, result) -> Column:
    """``result`` of a value that is computed once, however often ``result`` uses it."""
    return F.transform(F.array(value), result)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACES}]+"), "")


def gram_slots(words: Column) -> Column:
    """The slots of all words and of all pairs of neighbouring words."""
    in_range = lambda value: value.bitwiseAND(F.lit(SLOTS - 1))
    firsts = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.concat(F.transform(words, lambda word: in_range(F.hash(word))), F.zip_with(firsts, F.slice(words, 2, F.size(words)), lambda word, after: in_range(F.hash(word, after))))


def n_repeated_words(words: Column) -> Column:
    """Words in runs of three words that the text has at least twice, first ones included."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    runs = F.transform(starts, lambda word, i: F.xxhash64(word, words[i + 1], words[i + 2]))

    def repeated(ordered: Column) -> Column:
        pairs = F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), lambda x, y: F.when(x["run"] == y["run"], F.array(x["at"], y["at"])))
        return F.sort_array(F.flatten(F.filter(pairs, lambda x: x.isNotNull())))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        step = lambda s, at: F.struct((s["words"] + at + 3 - F.greatest(s["end"], at)).alias("words"), (at + 3).alias("end"))
        return F.aggregate(places, start, step, lambda s: s["words"])

    def count(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(let(let(ordered, repeated), covered))

    return let(runs, count)


def text_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with the base measures and ``grams``, the slots of its words and pairs; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    # As a generated column the words are split once for each document, also when later filters use several measures.
    measured = documents.select("*", F.explode_outer(F.array(words_of(text))).alias("words")).withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": n_repeated_words(F.col("words")).cast("long"),
            "grams": gram_slots(F.col("words")),
        }
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.drop("words").withColumn("base_failed", failed)


def log_ratios(measured: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """One row: ``ratios``, the log ratio of trusted to all text for every slot.

    :param measured: ``doc_id`` and ``grams`` of all documents; each one counts for the corpus.
    :param trusted_ids: ``doc_id`` of trusted documents; at most ``TRUSTED_DOCUMENTS`` of them, the first by hash, are used.
    """
    trusted = trusted_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS).withColumn("trusted", F.lit(1))
    grams = measured.select("doc_id", "grams").join(F.broadcast(trusted), "doc_id", "left").select("trusted", F.explode_outer("grams").alias("slot"))
    counts = grams.groupBy("slot").agg(F.count("*").alias("all"), F.count("trusted").alias("trusted"))
    counts = measured.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot")).join(counts, "slot", "left").fillna(0)
    lists = counts.agg(F.sort_array(F.collect_list(F.struct("slot", "all", "trusted"))).alias("slots"), F.sum("all").alias("all"), F.sum("trusted").alias("trusted"))
    usual = (F.col("trusted") + 1) / (F.col("all") + 1)
    ratio = lambda x: F.log((x["trusted"] + ADDED * usual) / (x["all"] + ADDED) / usual).cast("float")
    return lists.select(F.transform("slots", ratio).alias("ratios"))


def judge_quality(measured: DataFrame, trusted_ids: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents given to :func:`text_measures` with ``score`` and ``kept``.

    A document is kept if it passes the base rules (50 words or more, at most half
    of them in repeated runs of three) and its score reaches ``min_score``. Null
    and empty texts fail the base rules. Repeated rows are judged each. Without
    trusted documents all scores tend to favour rare words alike, so trusted
    documents are needed for a useful verdict.

    The documents are read twice, to count their words and to score them, so that
    no copy of them is stored.
    """
    ratios = log_ratios(measured, trusted_ids).scalar()
    mean = lambda grams: F.try_divide(F.aggregate(grams, F.lit(0.0), lambda s, slot: s + F.col("ratios")[slot]), F.size(grams))
    scored = measured.withColumn("ratios", ratios).withColumn("score", let(F.col("grams"), mean))
    return scored.drop("ratios", "grams").withColumn("kept", ~F.col("base_failed") & (F.coalesce("score", F.lit(0.0)) >= min_score))
