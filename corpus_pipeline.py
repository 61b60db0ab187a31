"""From raw documents to token ids: the steps that make a training corpus, each stored before the next one reads it.

``STAGES`` lists (name, function); a function takes (spark, docs, data_dir) and returns the
documents it passes on, with their columns; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import TokenizerFile, default_tokenizer, decode_ids, encode_texts
from ledgerflow.llm.jaccard import one_per_group
from ledgerflow.llm.lines import without_repeated_lines
from ledgerflow.llm.mixing import mixed_corpus
from ledgerflow.llm.quality import good_documents
from ledgerflow.session import materialize, scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the quality rules or look like labelled junk."""
    return good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many documents share, and long ones that two share, but for their first occurrence."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target sizes."""
    return mixed_corpus(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with their number and a digest of the text they decode to."""
    tokenizer = TokenizerFile(spark, default_tokenizer())
    # Stored in between, so that no task needs Python workers for both steps at once.
    encoded = materialize(encode_texts(docs, tokenizer), scratch_path(spark, "token-ids"))
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
