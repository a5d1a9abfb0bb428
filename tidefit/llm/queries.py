"""Queries that run each corpus operator on a full table. Most return one row of verifiable metrics per input row."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.functions.values import flag
from tidefit.llm.byte_pairs import BytePairCodec
from tidefit.llm.chat import format_conversations
from tidefit.llm.decontamination import find_contamination
from tidefit.llm.jaccard import similarity_components
from tidefit.llm.language_model import ClassLanguageModel
from tidefit.llm.license_templates import COMMON_NAMES
from tidefit.llm.licenses import scan_licenses
from tidefit.llm.parity_sketch import SimilaritySettings
from tidefit.llm.quality import evaluate_quality
from tidefit.llm.sharding import assign_shards, get_shard_id
from tidefit.llm.tables import read_table
from tidefit.llm.text import text_or_empty
from tidefit.llm.tokenization import encode_documents, load_codec
from tidefit.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from tidefit.llm.warc import read_archives, salvage_archives, write_archives
from tidefit.sources.storage import materialized, output_folder

__all__ = [
    "toxicity_scores",
    "contamination_report",
    "language_model_scores",
    "license_report",
    "quality_report",
    "near_copy_groups",
    "formatted_conversations",
    "shard_manifest",
    "token_digests",
    "archive_round_trip",
    "salvaged_records",
]

SHARDS = 16
VOCABULARY_FILE = "byte_bpe_50k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and count its toxic passages. One fifth of the labels are held out."""
    docs = read_table(spark, data_dir, "documents")
    return (
        fit_toxicity(docs, data_dir)
        .score(docs)
        .select(
            "doc_id",
            is_toxicity_holdout().alias("held_out"),
            "score",
            flag(F.col("score") >= TOXICITY_THRESHOLD).alias("predicted"),
            F.size("passages").alias("n_passages"),
        )
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based bigram model and a unigram baseline, trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, of=7)
    model = ClassLanguageModel.fit(docs.filter(~is_holdout))
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions. Baseline metrics cover the three common license names.

    ``score`` is the document's highest coverage of any license template.
    """
    common_names = [template.name for template in COMMON_NAMES]
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(common_names))
    ).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "zeroifnull(array_max(matches.coverage)) AS score",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols, repetitions and boilerplate lines, and flag whether it is kept."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("boilerplate_lines").alias("n_boilerplate_lines"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 85% on four-word shingles."""
    groups = similarity_components(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(words=4, percent=85),
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation with the ChatML template, and include the spans of the assistant messages."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards, and report which shard it would map to if one were added."""
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(
        materialized(doc_metadata), SHARDS, identity=doc_metadata.columns
    ).select(
        *doc_metadata.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        get_shard_id("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"),
        load_default_codec(tokenizer_dir),
        and_decode=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``archives``, read them back, and return a summary row per page.

    Revisit records report the payload of the response they refer to. Any corrupt data raises an error.
    """
    archive_dir = write_archives(
        read_table(spark, data_dir, "pages"),
        output_folder(spark, output_dir) / "archives",
    )
    raise_error_sql = (
        "raise_error(format_string('%s in %s at byte %d', problem, file, offset))"
    )
    records = materialized(
        read_archives(spark, archive_dir.path).selectExpr(
            "bigint(fields['page-id']) AS page_id",
            f"if(problem IS NULL, fields['warc-type'], {raise_error_sql}) AS record_type",
            "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS response_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
        )
    )
    responses = records.filter("record_type = 'response'")
    targets = materialized(
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    resolved = responses.unionByName(
        revisits.join(targets, "response_id", "left"), allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def salvaged_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover valid records from a directory of WARC files into ``entries``, along with the skipped byte ranges."""
    return salvage_archives(
        data_dir, output_folder(spark, output_dir) / "entries"
    ).drop("payload")


def fit_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, excluding the 20% holdout."""
    return ToxicityModel.fit(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(
            ~is_toxicity_holdout()
        ),
    )


def load_default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the 50,257-token vocabulary from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return load_codec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def is_toxicity_holdout() -> Column:
    """Return whether the row's label is held out from toxicity model training."""
    return _in_fold(0, of=5)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the row is in the given fold. Rows with a null id are not in any fold.

    Folds are assigned by the CRC-32 of the id as a string, so any system can reproduce them.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
