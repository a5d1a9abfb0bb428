"""Tests for the positional index and the benchmark contamination search built on it."""

from collections import Counter

import pytest

from tests.llm.corpus import documents, generate_text
from tests.support import assert_matches_sql, assert_same_rows, create_df
from tidefit.llm import queries, queries_sql
from tidefit.llm.decontamination import drop_contaminated, find_contamination
from tidefit.llm.phrase_index import PositionalIndex
from tidefit.llm.text import word_keys

BENCHMARK_SCHEMA = "item_id bigint, text string"
TEXTS = [generate_text(k, 10 * k, vocabulary=8) for k in range(12)]


def test_contamination_report_matches_brute_force(spark, on_each_corpus):
    def check(folder):
        assert_matches_sql(
            queries.contamination_report(spark, folder),
            folder,
            queries_sql.CONTAMINATION,
        )

    on_each_corpus(check)


def test_word_keys_distinguish_all_characters_except_ascii_case(spark):
    characters = [
        chr(code_point)
        for code_point in [*range(0x80, 0xD800), *range(0xE000, 0x110000, 17)]
    ]
    (keys,) = (
        create_df(spark, "text string", (" ".join([*characters, "A", "a"]),))
        .select(word_keys())
        .first()
    )
    assert len(keys) - 1 == len(set(keys)) == len(characters) + 1


@pytest.fixture(scope="module")
def index(spark):
    return PositionalIndex.build(documents(spark, *enumerate(TEXTS)))


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(
    spark, index, without_broadcasts, slop
):
    phrases = [
        *(generate_text(-k, k % 6, vocabulary=8).split() for k in range(18)),
        ["l", "absent"],
    ]
    word_counts = Counter(" ".join(TEXTS).split())
    expected = []
    for phrase_id, phrase in filter(lambda entry: entry[1], enumerate(phrases)):
        anchor = min(range(len(phrase)), key=lambda offset: word_counts[phrase[offset]])
        for doc_id, words in enumerate(map(str.split, TEXTS)):
            for start in (
                pos - anchor for pos, word in enumerate(words) if word == phrase[anchor]
            ):
                distance = max(
                    min(
                        (
                            abs(pos - start - offset)
                            for pos, word in enumerate(words)
                            if word == term
                        ),
                        default=99,
                    )
                    for offset, term in enumerate(phrase)
                )
                expected += [(phrase_id, doc_id, start, distance)] * (distance <= slop)

    hits_df = index.search(
        create_df(spark, "phrase_id int, words array<string>", *enumerate(phrases)),
        slop,
    )
    matches_df = hits_df.join(index.documents, "doc").select(
        "phrase_id", "doc_id", "start", "distance"
    )
    assert_same_rows(matches_df.collect(), expected)


def test_slop_matches_passage_with_inserted_word_and_null_item_id(spark):
    docs = documents(spark, (1, "so a b c INSERTED d e"), (2, "a b c far too far d e"))
    report_df = find_contamination(
        docs, create_df(spark, BENCHMARK_SCHEMA, (None, "a b c d e")), slop=1
    )
    assert sorted(report_df.select("doc_id", "hit_words", "item_ids").collect()) == [
        (1, [1, 2, 3, 4, 5], []),
        (2, [], []),
    ]


def test_rows_with_duplicate_ids_are_filtered_independently(spark):
    clean_rows = [
        (1, "a b x x"),
        (1, "x x c d"),
        (None, "a b c"),
        (None, None),
        (3, "fine"),
        (3, "fine"),
    ]
    docs = documents(
        spark,
        *clean_rows,
        (1, "a b c d"),
        (None, "A, B, C, D!"),
        (4, "a b c d"),
        (4, "a b c d")
    )
    clean_df = drop_contaminated(
        docs, create_df(spark, BENCHMARK_SCHEMA, (1, "a b c d"))
    )
    assert_same_rows(clean_df.collect(), documents(spark, *clean_rows).collect())
