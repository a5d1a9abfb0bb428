"""Clean raw documents and encode them as token ids for a training corpus.

Usage: ``python corpus_pipeline.py --input DATA_FOLDER --output FOLDER``. Each stage takes the Spark session,
the output of the previous stage, and the data directory containing the labels and benchmark tables.

See each stage's operator for edge-case handling. The first stage drops null and empty texts, and the third
drops duplicate rows. Null ids and extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.llm.decontamination import drop_contaminated
from tidefit.llm.jaccard import drop_near_duplicates
from tidefit.llm.quality import clean_documents
from tidefit.llm.queries import fit_toxicity, load_default_codec
from tidefit.llm.tables import fingerprint_tables, read_table
from tidefit.llm.tokenization import encode_documents
from tidefit.session import build_session
from tidefit.sources.storage import (
    Location,
    output_folder,
    scratch_folder,
    shared_folder,
)
from tidefit.sources.versions import (
    current_version,
    new_version,
    publish,
    require_version,
)

log = logging.getLogger(__name__)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines, drop short, repetitive or heavily stripped documents, and update ``n_chars``."""
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop all documents predicted to be toxic."""
    return fit_toxicity(docs, sf_dir).drop_toxic(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard similarity >= 0.8 on five-word shingles) and keep the smallest id in each."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``(doc_id, token_ids, n_tokens)``."""
    return encode_documents(docs, load_default_codec())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stages_dir: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet, and publish the result as ``tokens``.

    If ``stages_dir`` is set, each filter's output is checkpointed there under the stage name, and a rerun on
    the same input files resumes after the last completed filter. Otherwise, intermediate tables are temporary.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    fingerprint = fingerprint_tables(spark, sf_dir, "documents", "labels", "benchmark")
    with (
        nullcontext(Location(spark, stages_dir))
        if stages_dir
        else scratch_folder(shared_folder(spark))
    ) as folder:
        for name, stage in filter_stages:
            version = current_version(folder / name)
            if version is None or version.notes.get("source") != fingerprint:
                with new_version(folder / name) as version:
                    version.write_table(stage(spark, docs, sf_dir))
                    version.notes.update(
                        source=fingerprint, documents=version.read_table().count()
                    )
            log.info("%s kept %d documents", name, version.notes["documents"])
            docs, fingerprint = (
                version.read_table(),
                f"{fingerprint}, then {version.folder}",
            )
        return publish(
            final_stage(spark, docs, sf_dir),
            output_folder(spark, output_dir) / "tokens",
        )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus of documents, and encode it as token ids."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="the folder to write in")
    parser.add_argument(
        "--stages-dir",
        help="a folder to keep each filter's documents in; reuse it to resume",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = build_session("tidefit corpus pipeline")
    run(spark, args.input, args.output, args.stages_dir)
    print(
        f"The tokens are in {require_version(output_folder(spark, args.output) / 'tokens').folder}"
    )


if __name__ == "__main__":
    main()
