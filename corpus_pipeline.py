"""Turn raw documents into packed training sequences.

Each stage takes what the one before it kept. All but the last return documents
with their usual columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import contamination, jobs, near_duplicates, packing, quality, repeats
from logtally.plans.workspace import new_job_dir


def _narrow(docs: DataFrame) -> DataFrame:
    """The id and text, with all other columns in one struct, where their names can't clash with those of a stage."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("_others"))


def _wide(narrow: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that :func:`_narrow` put together."""
    return narrow.select(*[c if c in ("doc_id", "text") else F.col(f"_others.`{c}`") for c in columns])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _wide(jobs.judged_documents(spark, sf_dir, quality.text_measures(_narrow(docs))).where("kept"), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _wide(near_duplicates.without_near_duplicates(_narrow(docs)), docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of over 50 words, or of 400 bytes, that stand elsewhere too; those with no word left go."""
    cleaned = repeats.remove_repeats(_narrow(docs), words=repeats.PASSAGE_WORDS).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("_others.n_chars"))
    return _wide(cleaned.withColumn("_others", F.col("_others").withField("n_chars", size.cast("long"))), docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _wide(contamination.without_leaks(_narrow(docs), jobs.table(spark, sf_dir, "benchmark")), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in sequences of at most 1,024 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_job_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
