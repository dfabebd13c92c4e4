"""Text jobs over a folder of stored tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import (
    alignment,
    decontamination,
    html_text,
    jaccard_join,
    language,
    licences,
    line_quality,
    packing,
    pii,
    quality_rules,
    spans,
    urls,
)
from meterline.llm.shared import stored


URL_RULES = [
    urls.Rule("block", "net/"),
    urls.Rule("allow", "example.net/en/"),
    urls.Rule("block", "example.com/de/"),
    urls.Rule("allow", "org/fr/"),
]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of token sequences of at most 4096 tokens, to train on without padding."""
    pieces = stored(packing.tokenized_pieces(_read(spark, folder, "documents"), tokenizer_path()))
    return packing.pack(pieces)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data per document, to redact or audit a corpus."""
    found = pii.personal_data(_read(spark, folder, "documents"))
    base = [k.name for k in (pii.EMAIL, pii.IP, pii.CARD, pii.PHONE)]

    def joined(kinds: list[str]):
        parts = F.flatten(F.array(*kinds))
        return F.array_join(F.transform(parts, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined([k.name for k in pii.KINDS]).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, to keep one document of each."""
    return jaccard_join.near_duplicate_groups(_read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of what stays."""
    return spans.repeat_digests(_read(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name and what they allow, to leave out texts that may not be used."""
    return licences.licences(_read(spark, folder, "documents"))


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based quality of every document after cleaning its lines."""
    return quality_rules.quality_report(_read(spark, folder, "documents")).drop("clean_text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, folder, "documents")
    unseen = language.held_out(F.col("doc_id"))
    model = language.fit(docs.where(~unseen))
    return language.identify(docs, model).select("doc_id", unseen.alias("held_out"), "lang_pred", "score")


def learned_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from three quarters of the labels."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    unseen = language.held_out(F.col("doc_id"))
    model = line_quality.fit(docs, labels.where(~unseen))
    good = (F.col("score") >= line_quality.THRESHOLD).cast("int")
    return line_quality.score(docs, model).select("doc_id", unseen.alias("held_out"), "score", good.alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other furniture."""
    pages = _read(spark, folder, "pages")
    return html_text.extract(pages, html_text.fit(pages))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names or units."""
    return decontamination.contaminated(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary agree on every document, to move a model from one to the other."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(vocabularies, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.alignment_report(_read(spark, folder, "documents"), *paths)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL: by rule, or as a model judges that learned from the URLs with a rule."""
    pages = _read(spark, folder, "pages")
    ruled = urls.judge(pages, URL_RULES, None).where("rule is not null")
    return urls.judge(pages, URL_RULES, urls.fit(ruled))
