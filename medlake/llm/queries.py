"""Jobs over a folder of corpus tables; each takes (spark, folder) and returns one row per document or page."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm.decontamination import contamination
from medlake.llm.main_text import main_texts
from medlake.llm.mixing import mixed_copies
from medlake.llm.near_duplicates import near_duplicates
from medlake.llm.periodic_runs import periodic_runs
from medlake.llm.pseudonyms import with_pseudonyms
from medlake.llm.quality import quality_scores
from medlake.llm.repeated_lines import without_repeated_lines
from medlake.llm.search import top_documents
from medlake.llm.shared_passages import without_shared_passages
from medlake.llm.token_files import read_token_files, write_token_files
from medlake.llm.toxicity import toxicity_scores
from medlake.session import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and a digest of the items it repeats."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at target weights takes from every document."""
    return mixed_copies(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document starts in the corpus's token files, its length and a checksum of its ids."""
    return token_file_summary(_table(spark, folder, "documents"))


def token_file_summary(docs: DataFrame) -> DataFrame:
    """Write the documents to new token files in the shared checkpoint folder and read those back."""
    spark = docs.sparkSession
    files = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    files = files if "://" in files or files.startswith("file:") else f"file://{os.path.abspath(files)}"
    write_token_files(docs, files, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, files)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from the labelled ones."""
    return quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned from the labelled ones."""
    return toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(_table(spark, folder, "pages"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal values replaced; the key comes from the session's ``spark.medlake.pseudonymKey``."""
    key = spark.conf.get("spark.medlake.pseudonymKey", "no key was set")
    return with_pseudonyms(_table(spark, folder, "documents"), key)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match best, by BM25, each document whose id is divisible by 50."""
    docs = _table(spark, folder, "documents")
    return top_documents(docs, docs.where("doc_id % 50 = 0"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier place of the corpus has already."""
    return without_repeated_lines(_table(spark, folder, "documents"))


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses of passages that an earlier one has, and a digest of the rest."""
    found = without_shared_passages(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """How often every document runs in circles, its most repetitive run, and digests of all runs and of the text without them.

    The most repetitive run has the greatest length / period; ties: first start, then shortest period.
    """
    found = periodic_runs(docs)
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
    )))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"), (-F.col("most.period")).alias("period"),
        F.expr("most.length * 1000 div -most.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
