"""End-to-end pipeline tests on a synthetic corpus that gives each stage something to remove."""

import subprocess
import sys

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, generate_text, write_corpus
from tests.support import assert_same_rows, inject_commit_failure
from tests.test_lost_executors import losing_executor_data
from tests.test_task_code import ISOLATED_UNPICKLE_SCRIPT
from tidefit.llm import queries
from tidefit.llm.chat import audit_formatting
from tidefit.llm.tables import read_table
from tidefit.llm.tokenization import decode_documents
from tidefit.session import run_concurrently


@pytest.fixture
def planted(tmp_path):
    """Return a synthetic corpus directory and the expected (doc_id, text) output rows."""
    clean = {k: generate_text(k, 120) for k in [*range(80), None]}
    benchmark_text = generate_text("item", 15)
    toxic = {
        100 + k: f"{generate_text(-k, 40)} dunce {generate_text(-k - 50, 40)} nitwit"
        for k in range(1, 25)
    }
    non_toxic_rows = [
        *(
            (doc_id, f"{text}\nSubscribe to our letter")
            for doc_id, text in clean.items()
        ),
        (5, f"{clean[5]}\nSubscribe to our letter"),
        (200, clean[1]),
        (201, apply_random_edits(clean[2], 0, 1)),
        (202, f"{generate_text('leak', 80)} {benchmark_text}"),
        (203, "too short"),
        (204, None),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "site")
            for doc_id, text in [*non_toxic_rows, *toxic.items()]
        ],
        labels=[(doc_id, 1, int(doc_id in toxic)) for doc_id in [*clean, *toxic]],
        benchmark=[(1, benchmark_text)],
    )
    return data_dir, list(clean.items())


def test_outputs_only_clean_documents_despite_executor_loss(spark, planted):
    data_dir, expected = planted
    with losing_executor_data(spark):
        tokens_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(
        decode_documents(tokens_df, queries.load_default_codec()).collect(), expected
    )


def test_interrupted_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(doc_id)
            return docs_df.filter(docs_df.doc_id != doc_id)

        return f"without_{doc_id}", stage

    def run_pipeline():
        started_stages.clear()
        result_df = corpus_pipeline.run(
            spark, str(tmp_path), stages_dir=str(tmp_path / "stages")
        )
        return sorted(row.doc_id for row in result_df.collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    write_corpus(tmp_path, documents=[(doc_id, "text") for doc_id in range(4)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, after=1)
        run_pipeline()
    assert (run_pipeline(), started_stages) == ([3], [1, 2])
    assert (run_pipeline(), started_stages) == ([3], [2])
    write_corpus(tmp_path, documents=[(doc_id, "text") for doc_id in range(5)])
    assert (run_pipeline(), started_stages) == ([3, 4], [0, 1, 2])


def test_empty_input_yields_no_rows_and_tasks_unpickle_without_package(
    spark, empty_corpus, tmp_path, monkeypatch
):
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def spy_dumps(serializer, value):
        payload = original_dumps(serializer, value)
        # Large closures are pickled twice: once directly and once as the Broadcast that wraps them.
        if not isinstance(value, Broadcast):
            payloads.append(payload)
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", spy_dumps)
    results = run_concurrently(
        spark,
        lambda: corpus_pipeline.run(spark, empty_corpus).collect(),
        lambda: queries.language_model_scores(spark, empty_corpus).collect(),
        lambda: queries.archive_round_trip(spark, empty_corpus).collect(),
        lambda: audit_formatting(
            read_table(spark, empty_corpus, "conversations")
        ).collect(),
    )
    assert not any(results)
    for index, payload in enumerate(payloads):
        (tmp_path / str(index)).write_bytes(payload)
    subprocess.run(
        [sys.executable, "-c", ISOLATED_UNPICKLE_SCRIPT], cwd=tmp_path, check=True
    )
