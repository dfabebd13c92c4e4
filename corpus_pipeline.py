"""From crawled documents to packed training sequences, stage by stage.

Each stage takes (spark, documents kept so far, folder of the stored tables) and
returns the documents it keeps, with the same columns; the last returns the packed
pieces. `run` writes every stage's result to the shared checkpoint folder before
the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import decontamination, jaccard_join, language, packing, pii
from meterline.llm.queries import tokenizer_path
from meterline.llm.shared import shared_folder, stored

LEAST_LANGUAGE_SCORE = 0.3
# Shorter matches, such as a benchmark's one-word answers, occur in any text.
LEAST_BENCHMARK_WORDS = 8


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose best language fits them badly.

    Languages are learned from the column lang. Where it is null in every row, all
    documents with a letter are kept.
    """
    return language.keep_identified(docs, language.fit(docs), LEAST_LANGUAGE_SCORE)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies; null and empty texts are copies of nothing, so all stay."""
    groups = jaccard_join.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold at least LEAST_BENCHMARK_WORDS words of a benchmark item; null and empty texts hold none."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.where(leaks.n_words >= LEAST_BENCHMARK_WORDS).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew; null and empty texts stay as they are."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return pii.redacted(docs).withColumn("n_chars", length)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; a null text counts as an empty one."""
    return packing.pack(stored(packing.tokenized_pieces(docs, tokenizer_path())))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmarks", no_benchmarks),
    ("personal_data", no_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of stored tables; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    shared_folder(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
