"""The corpus operators as jobs of ``(spark, data_dir)`` over whole tables.

``data_dir`` holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as
Parquet. Tokenizer files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import contamination, histogram_packing, near_duplicates, packing, quality, repeats, tokens, toxicity, url_rules, warc
from logtally.llm.storage import written
from logtally.plans.workspace import new_job_dir

LISTED_RULES = [
    url_rules.ListedRule("net", "/", "block"),
    url_rules.ListedRule("example.net", "/en/", "allow"),
    url_rules.ListedRule("example.com", "/de/", "block"),
    url_rules.ListedRule("org", "/fr/", "allow"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL; token rules come from URLs that name a labelled document in their path."""
    pages, labels = table(spark, data_dir, "pages"), table(spark, data_dir, "labels")
    named = pages.select("url", F.regexp_extract(url_rules.path_of(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1).try_cast("long").alias("doc_id"))
    labelled = named.join(labels.select("doc_id", (F.col("quality") == 0).alias("bad")), "doc_id").select("url", "bad")
    return url_rules.judge_urls(pages, LISTED_RULES, url_rules.mine_token_rules(labelled))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents")).drop("text_key")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then report each record as read back; revisits have their original's size."""
    path = new_job_dir(spark, "archives")
    archive_id = warc.write_archives(table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path, archive_id)
    payload = F.col("payload").cast("binary")
    records = written(records.select("page_id", F.octet_length(payload).cast("long").alias("payload_bytes"), F.coalesce(F.sha1(payload), "digest").alias("payload_digest"), "record_type", "refers_to"), "archive-records")
    revisits, responses = records.where("record_type = 'revisit'").drop("payload_bytes"), records.where("record_type = 'response'")
    originals = responses.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    return responses.unionByName(revisits.join(originals, "payload_digest").select(responses.columns))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def histogram_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into full sequences of 4,096 tokens, with the checksum of each piece's ids."""
    pieces = histogram_packing.pack_by_histogram(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, in strings of 400 bytes, and the text and digest of the rest.

    ``text_without_passages`` also lacks repeated passages of over 50 words, which are often shorter than 400 bytes.
    """
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = repeats.remove_repeats(documents, words=repeats.PASSAGE_WORDS, words_column="text_without_passages")
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text", "text_without_passages")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document."""
    return tokens.token_counts(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))


def judged_documents(spark: SparkSession, data_dir: str, documents: DataFrame) -> DataFrame:
    """``documents`` with their quality verdict; documents labelled as good are the trusted ones."""
    trusted = table(spark, data_dir, "labels").where("quality = 1")
    return quality.judge_quality(documents, trusted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the quality of every document."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return judged_documents(spark, data_dir, quality.text_measures(documents).drop("text"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return contamination.benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def toxicity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids, by their checksum, is held out from fitting."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.fit_on_documents(documents, labels.where(~held_out))
    scores = toxicity.toxicity_scores(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
