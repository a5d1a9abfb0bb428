"""Tests for jobs that save and reuse models and the positional index. The toxic texts are synthetic test data."""

import pytest

from tests.llm.corpus import generate_text, read_table_rows, write_corpus
from tests.support import assert_same_rows
from tidefit import cli
from tidefit.llm import jobs, queries
from tidefit.llm.__main__ import JOBS, OPTIONS
from tidefit.llm.decontamination import find_contamination
from tidefit.llm.language_model import ClassLanguageModel, ClassModelSettings
from tidefit.llm.tables import read_table
from tidefit.llm.toxicity import ToxicityModel
from tidefit.sources.storage import Location
from tidefit.sources.versions import read_published


def test_saved_toxicity_model_survives_failed_run_and_flags_new_passages(
    spark, tmp_path, empty_corpus
):
    texts = [
        f"{generate_text(k, 40)} {'dunce nitwit' * (k % 4 == 0)} {generate_text(-k, 30)}"
        for k in range(200)
    ]
    folder = write_corpus(
        tmp_path,
        documents=enumerate(texts),
        labels=[(k, 1, int(k % 4 == 0)) for k in range(200)],
    )
    output = Location(spark, tmp_path / "out")
    holdout_results = jobs.train_toxicity_model(spark, folder, output.path).collect()
    assert sorted(row[:2] for row in holdout_results) == [(0, 0), (1, 1)]
    with pytest.raises(ValueError, match="no toxic term"):
        jobs.train_toxicity_model(spark, empty_corpus, output.path)

    docs = read_table(spark, folder, "documents")
    fitted = queries.fit_toxicity(docs, folder)
    saved = ToxicityModel.read_published(output / "model")
    assert_same_rows(
        *(
            model.score(docs).select("doc_id", "score").collect()
            for model in (saved, fitted)
        )
    )

    (tmp_path / "later").mkdir()
    new_corpus = write_corpus(
        tmp_path / "later",
        documents=[(1, "Été, you NITWIT dunce!"), (2, generate_text(1, 9)), (3, None)],
    )
    passages_df = jobs.toxic_passages(spark, new_corpus, (output / "model").path)
    assert passages_df.select("doc_id", "start", "end").collect() == [(1, 9, 21)]


def test_saved_language_model_reproduces_scores_including_tail_words(
    spark, odd_corpus, tmp_path
):
    docs = read_table(spark, odd_corpus, "documents")
    model = ClassLanguageModel.fit(
        docs.filter("doc_id % 2 = 0"),
        ClassModelSettings(classes=4, sweeps=1, head_words=50),
    )
    model.publish(Location(spark, tmp_path))
    assert not model.tail.isEmpty()
    assert_same_rows(
        jobs.perplexities(spark, odd_corpus, str(tmp_path)).collect(),
        model.score(docs).collect(),
    )


def test_training_on_empty_corpus_does_not_overwrite_language_model(
    spark, empty_corpus, tmp_path
):
    folder = write_corpus(tmp_path, documents=[(1, "b a B b a")])
    output = tmp_path / "out"
    vocabulary_df = jobs.train_language_model(spark, folder, str(output))
    assert sorted(row[:2] for row in vocabulary_df.collect()) == [
        (0, None),
        (1, "b"),
        (2, "a"),
        (3, ""),
    ]
    with pytest.raises(ValueError, match="no text"):
        jobs.train_language_model(spark, empty_corpus, str(output))
    assert jobs.perplexities(spark, folder, str(output / "model")).first().n_known == 6


def test_saved_index_search_matches_direct_search(
    spark, on_each_corpus, tmp_path_factory
):
    def check(folder):
        output = tmp_path_factory.mktemp("index")
        index_stats = jobs.build_index(spark, folder, str(output)).first()
        expected = find_contamination(
            *(read_table(spark, folder, name) for name in ("documents", "benchmark"))
        ).collect()
        assert index_stats == (len(expected), sum(row.n_words for row in expected))
        matches_df = jobs.search_index(spark, folder, str(output / "index"))
        assert_same_rows(
            matches_df.collect(), [row for row in expected if row.hit_words]
        )

    on_each_corpus(check)


def test_cli_writes_requested_number_of_shards(
    spark, odd_corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "write_shards",
            "--input",
            odd_corpus,
            "--output",
            str(tmp_path),
            "--shards",
            "3",
        ],
        JOBS,
        OPTIONS,
    )
    output_rows = read_published(Location(spark, tmp_path / "shards")).collect()
    assert {row.shard for row in output_rows} == {0, 1, 2}
    assert_same_rows(
        [row[:5] for row in output_rows],
        [doc.values() for doc in read_table_rows(odd_corpus)],
    )
