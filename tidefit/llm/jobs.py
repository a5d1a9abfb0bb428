"""Jobs that persist their output: models and an index that later jobs apply to other data, and shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.functions.scores import is_binary_label
from tidefit.functions.values import flag
from tidefit.llm.decontamination import find_contamination_in_index
from tidefit.llm.joins import broadcast_if_small
from tidefit.llm.language_model import ClassLanguageModel
from tidefit.llm.phrase_index import PositionalIndex
from tidefit.llm.queries import SHARDS, fit_toxicity, is_toxicity_holdout
from tidefit.llm.sharding import publish_shards
from tidefit.llm.tables import read_table
from tidefit.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from tidefit.sources.storage import (
    Location,
    materialized,
    output_folder,
    scratch_tables,
)

__all__ = [
    "train_toxicity_model",
    "toxic_passages",
    "train_language_model",
    "perplexities",
    "build_index",
    "search_index",
    "write_shards",
]

# Command-line options specific to these jobs, keyed by job parameter name.
OPTIONS = {
    "index_dir": {"required": True, "help": "the index folder that build_index wrote"},
    "slop": {"type": int, "help": "how many places each word of a passage may be off"},
    "shards": {"type": int, "help": "how many shards to write"},
}


def train_toxicity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a toxicity model on the labeled documents, save it as ``model``, and evaluate it on a 20% holdout.

    Returns the holdout confusion matrix, as counts by ``toxic`` and ``predicted`` class. If nothing can be
    learned, the job fails and the previously published model remains current.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, data_dir)
    model.publish(output_folder(spark, output_dir) / "model")
    holdout = read_table(spark, data_dir, "labels").filter(
        is_toxicity_holdout() & is_binary_label(F.col("toxic"))
    )
    with scratch_tables(spark) as store:
        holdout = broadcast_if_small(store(holdout.select("doc_id", "toxic")))
        scored = model.score(docs.join(holdout, "doc_id", "semi")).join(
            holdout, "doc_id"
        )
        predicted = flag(F.col("score") >= TOXICITY_THRESHOLD).alias("predicted")
        return materialized(
            scored.groupBy("toxic", predicted).agg(F.count("*").alias("n"))
        )


def toxic_passages(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Return every significant toxic passage found by a saved model, with its offsets and document score."""
    model = ToxicityModel.read_published(Location(spark, model_dir))
    return model.score(read_table(spark, data_dir, "documents")).select(
        "doc_id", "score", F.inline("passages")
    )


def train_language_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a class-based bigram model on all documents, save it as ``model``, and return its word classes."""
    with scratch_tables(spark) as store:
        model = ClassLanguageModel.fit(
            read_table(spark, data_dir, "documents"), store=store
        )
        model.publish(output_folder(spark, output_dir) / "model")
        return model.word_classes()


def perplexities(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score every document with a saved language model to measure its similarity to the training corpus."""
    return ClassLanguageModel.read_published(Location(spark, model_dir)).score(
        read_table(spark, data_dir, "documents")
    )


def build_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a positional index of all documents, save it as ``index``, and return document and posting counts."""
    docs = read_table(spark, data_dir, "documents")
    index = PositionalIndex.build_and_publish(
        docs, output_folder(spark, output_dir) / "index"
    )
    return index.documents.agg(
        F.count("*").alias("n_documents"),
        F.zeroifnull(F.sum("n_words")).alias("n_postings"),
    )


def search_index(
    spark: SparkSession, data_dir: str, index_dir: str, slop: int = 0
) -> DataFrame:
    """Return the documents in a saved index that contain benchmark passages, with the matched words and items."""
    index = PositionalIndex.read_published(Location(spark, index_dir))
    return find_contamination_in_index(
        index, read_table(spark, data_dir, "benchmark"), slop=slop
    ).filter("size(hit_words) > 0")


def write_shards(
    spark: SparkSession,
    data_dir: str,
    shards: int = SHARDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents to ``shards``, one folder per shard, and return the document count of each shard."""
    docs = read_table(spark, data_dir, "documents")
    sharded_docs = publish_shards(
        docs, shards, output_folder(spark, output_dir) / "shards"
    )
    return sharded_docs.groupBy("shard").agg(F.count("*").alias("n_documents"))
