"""Ready-made jobs over a folder of tables: each reads ``documents`` whole and applies one operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daqflow.llm import (
    contextual_pii,
    language_mixture,
    poisson_mixing,
    quality_rules,
    repeated_windows,
    secret_markov,
    simhash_pivots,
    suffix_dedup,
    template_decontamination,
    token_counts,
    toxicity_ftrl,
)
from daqflow.llm.columns import span_count, span_text


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Size and repetition measures of every document, and whether the line-first rules keep it."""
    judged = quality_rules.assess(documents(spark, folder).select("doc_id", "text"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"]
    return judged.select("doc.doc_id", *[f"quality.{m}" for m in measures])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near-duplicates."""
    groups = simhash_pivots.near_duplicates(documents(spark, folder), shingle=3, max_bits=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated and shuffled so that small sources weigh more: shares follow the root of their sizes."""
    return poisson_mixing.mix(documents(spark, folder), flatten=0.5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, exact or with other numbers, names and units; one row for each pair."""
    found = template_decontamination.leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "share", "slots_agree")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, addresses, cards, phone numbers and contextual identifiers of every document, as spans."""
    found = contextual_pii.described(contextual_pii.personal_data(documents(spark, folder)))
    counts = [f"n_{k}" for k in contextual_pii.KINDS[:4]]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones; ``held_out`` marks the others."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_mixture.identify(docs, language_mixture.train(docs.where(~held_out)))
    return found.select(F.col("id").alias("doc_id"), F.crc32(F.col("id").cast("string")) % 4 == 2, "lang", "score").toDF("doc_id", "held_out", "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = documents(spark, folder).select("doc_id", size.alias("n_bytes"), token_counts.token_count("text", path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random-looking strings of every document, as spans."""
    found = secret_markov.secrets(documents(spark, folder))
    kinds = secret_markov.KINDS
    base = F.filter("spans", lambda s: s["kind"] < 3)
    counts = [span_count(F.col("spans"), k).alias(f"n_{kinds[k]}") for k in range(3)]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(span_text(base, kinds), 256).alias("base_sha256"), span_text(F.col("spans"), kinds).alias("spans")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside passages of 35 words that repeat anywhere, and what is left without them."""
    found = repeated_windows.remove_repeats(documents(spark, folder), size=35)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document inside strings of 50 bytes that an earlier document has, and what is left without them."""
    found = suffix_dedup.remove_copied_bytes(documents(spark, folder), size=50)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs, labels = documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity_ftrl.train(docs, labels.where(~held_out))
    scored = toxicity_ftrl.score(docs, model).select("doc_id", held_out.alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
