"""Tests for toxic passage detection and toxicity scoring. The toxic examples are synthetic."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import pairwise_concordance
from tests.llm.corpus import documents, generate_text, read_table_rows
from tests.support import (
    read_arrow_table,
    assert_same_rows,
    get_data_dir,
    create_df,
    get_physical_plan,
)
from tidefit.llm import queries, toxicity
from tidefit.llm.lexicon import TERM_LENGTHS, Lexicon
from tidefit.llm.segments import Segment, maximal_segments

WHOLE_WORD = TERM_LENGTHS[0]


def best_segments_by_brute_force(scores, start, stop):
    spans = [
        (sum(scores[a : b + 1]), a, b)
        for a in range(start, stop)
        for b in range(a, stop)
    ]
    total, a, b = max(spans, default=(0, 0, 0))
    if total <= 0:
        return []
    return [
        *best_segments_by_brute_force(scores, start, a),
        (a, b),
        *best_segments_by_brute_force(scores, b + 1, stop),
    ]


def test_maximal_segments_match_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.gauss(-0.2, 1) for _ in range(rng.randrange(25))]
        prefix_sums = [0, *accumulate(scores)]
        candidates = [
            Segment(k, k, prefix_sums[k], prefix_sums[k + 1])
            for k, score in enumerate(scores)
            if score > 0
        ]
        assert [
            segment[:2] for segment in maximal_segments(candidates)
        ] == best_segments_by_brute_force(scores, 0, len(scores))


def test_passages_span_short_gaps_and_use_character_offsets():
    lexicon = Lexicon({WHOLE_WORD: {"dünce": 3.0}, 4: {"nitw": 2.0}}, unmarked=-1.0)
    text = "Été: DÜNCE and nitwits! a b c d e f g dünce"
    n_words, (clean_passages, passages) = lexicon.passages(pa.array(["日本語", text]))
    assert (n_words.tolist(), clean_passages) == ([1, 12], [])
    assert [(text[start:end], score) for start, end, score in passages] == [
        ("DÜNCE and nitwits", 4.0),
        ("dünce", 3.0),
    ]


def test_stem_score_excludes_words_flagged_individually():
    counts = {(WHOLE_WORD, "dunce"): [0, 500], (WHOLE_WORD, "rare"): [0, 2]}
    counts |= {(3, "dun"): [40, 505], (4, "nitw"): [0, 30]}
    lexicon = Lexicon.from_counts(
        {term: np.array(n) for term, n in counts.items()}, np.array([900_000, 100_000])
    )
    dunce, nitwit, dune, rare = lexicon.log_odds(
        pa.array(["dunce", "nitwit", "dune", "rare"])
    )
    assert dunce > nitwit > 0 > dune == rare


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(k, 40)} {'dunce, ' * (k % 5 == 0)}{generate_text(-k, 30)} {'nitwit' * (k % 5 == 0)}"
        for k in range(200)
    ]
    labels = [
        *((k, int(k % 5 == 0)) for k in range(200)),
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (999, 1),
    ]
    docs_df = documents(spark, *enumerate(texts), (None, "x"), (3, None))
    return toxicity.ToxicityModel.fit(
        docs_df, create_df(spark, "doc_id bigint, toxic int", *labels)
    )


def test_finds_all_passages_in_long_text_without_shuffle(spark, model):
    insult = "Dunce! nitwit dunce"
    text = f"{generate_text(1, 60_000)} {insult} {generate_text(2, 60_000)} {insult}"
    scores_df = model.score(documents(spark, (1, text)))
    (row,) = scores_df.collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        insult,
        insult,
    ]
    assert row.score > 0.5
    assert "Exchange" not in get_physical_plan(scores_df)


def test_drops_only_toxic_rows_despite_duplicate_and_null_ids(spark, model):
    clean_text = generate_text(3, 50)
    toxic_text = f"dunce {generate_text(4, 20)} nitwit"
    clean_rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, ""),
    ]
    docs_df = documents(
        spark, *clean_rows, (1, toxic_text), (None, toxic_text), (None, toxic_text)
    )
    assert_same_rows(
        model.drop_toxic(docs_df).collect(), documents(spark, *clean_rows).collect()
    )


def test_filter_scans_each_text_once_and_avoids_column_name_collisions(
    spark, model, without_broadcasts
):
    rows = [
        (1, generate_text(3, 300_000)),
        (2, f"{generate_text(4, 300_000)} dunce nitwit dunce"),
        (3, generate_text(5, 50)),
    ]
    columns = ["row", "scan", "n_words", "passages", "score"]
    docs_df = create_df(spark, "doc_id bigint, text string", *rows).selectExpr(
        "*", *(f"doc_id AS `{c}`" for c in columns)
    )
    filtered_df = model.drop_toxic(docs_df)
    plan = get_physical_plan(filtered_df)
    assert (
        plan.count(") ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "Join" not in plan
    )
    assert filtered_df.schema == docs_df.schema
    assert_same_rows(filtered_df.collect(), docs_df.where("doc_id != 2").collect())


def test_label_sample_respects_size_limit(spark):
    assert (
        toxicity._sample_labels(
            spark.range(5000).selectExpr("id AS doc_id", "id % 2 AS toxic"), 100
        ).count()
        == 100
    )


def test_scores_every_document_even_with_little_or_no_training_data(
    spark, on_each_corpus
):
    def check(data_dir):
        rows = queries.toxicity_scores(spark, data_dir).collect()
        doc_ids = [doc["doc_id"] for doc in read_table_rows(data_dir)]
        assert sorted(row[:2] for row in rows) == sorted(
            (k, zlib.crc32(b"%d" % k) % 5 == 0) for k in doc_ids
        )
        assert all(
            0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in rows
        )

    on_each_corpus(check)


def test_held_out_documents_are_classified_accurately(spark):
    data_dir = get_data_dir("sf0.1")
    labels_pdf = read_arrow_table(data_dir, "labels").to_pandas()
    held_out_pdf = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .toPandas()
        .merge(labels_pdf)
    )
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.98
    # Some low-quality documents are labelled toxic but contain no toxic words, so no text-based score can rank them.
    high_quality_pdf = held_out_pdf[held_out_pdf.quality == 1]
    assert (
        pairwise_concordance(high_quality_pdf.toxic, high_quality_pdf.score).mean()
        > 0.99
    )
