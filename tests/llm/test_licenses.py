"""Tests for detecting license names and notices in complete, edited and reordered text."""

import re
from itertools import product

import pytest

from tests.llm.corpus import (
    split_alphanumeric,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, get_physical_plan
from tidefit.llm import queries
from tidefit.llm.license_templates import NOTICES, LicenseTemplate
from tidefit.llm.licenses import scan_licenses

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
MIT_WORDS = split_alphanumeric(
    next(notice.text for notice in NOTICES if notice.label == "mit")
)


def find_notices(spark, *texts):
    rows = sorted(scan_licenses(documents(spark, *enumerate(texts)), NOTICES).collect())
    return [
        [
            (match.label, match.first_word, match.last_word, match.coverage)
            for match in row.matches
        ]
        for row in rows
    ]


def test_common_license_names_match_naive_search(spark, on_each_corpus):
    def check(data_dir):
        expected = []
        for doc in read_table_rows(data_dir):
            words = split_alphanumeric(doc["text"])
            candidates = product(range(len(words)), PHRASES.items())
            matches = {
                pos: label
                for pos, (label, phrase) in candidates
                if words[pos : pos + len(phrase)] == phrase
            }
            bounds = min(matches, default=None), max(matches, default=None)
            expected.append(
                (
                    doc["doc_id"],
                    len(words),
                    len(matches),
                    *bounds,
                    ",".join(sorted(set(matches.values()))),
                )
            )
        rows = queries.license_report(spark, data_dir).collect()
        assert_same_rows([row[:6] for row in rows], expected)
        assert all(
            set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            for row in rows
        )
        assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in rows)

    on_each_corpus(check)


def test_each_notice_matches_only_its_own_template(spark):
    expected = [
        [(notice.label, 0, len(split_alphanumeric(notice.text)) - 1, 1.0)]
        for notice in NOTICES
    ]
    assert find_notices(spark, *(notice.text for notice in NOTICES)) == expected


def test_scan_tolerates_edits_separates_copies_and_ignores_fragments(spark):
    n, words = len(MIT_WORDS), MIT_WORDS
    texts = [
        [
            *generate_text(1, 7).split(),
            *words[:12],
            "by",
            "the",
            "owner",
            *words[12:30],
            *words[32:],
        ],
        words + words,
        words[: n // 2] + generate_text(2, 100).split() + words[n // 2 :],
        words[n // 2 :] + words[: n // 2],
        sorted(words),
    ]
    edited = [("mit", 7, 7 + n, (n - 2) / n)]
    duplicated = [("mit", 0, n - 1, 1.0), ("mit", n, 2 * n - 1, 1.0)]
    assert find_notices(spark, *map(" ".join, texts)) == [
        edited,
        duplicated,
        [],
        [],
        [],
    ]


def test_scans_rows_independently_with_one_shuffle_and_no_python_udf(spark):
    rows = [
        (1, "x copyleft"),
        (1, "x copyleft"),
        (1, "no no"),
        (None, "la la la"),
        (None, None),
    ]
    scanned_df = scan_licenses(
        documents(spark, *rows),
        [LicenseTemplate("one", "a", "Copyleft"), LicenseTemplate("two", "b", "la la")],
    )
    expected = [(1, [1]), (1, [1]), (1, []), (None, [0, 1]), (None, [])]
    assert len(re.findall(r"\) Exchange", get_physical_plan(scanned_df))) == 1
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned_df))
    assert_same_rows(
        scanned_df.select("doc_id", "matches.first_word").collect(), expected
    )


@pytest.mark.parametrize("templates", [[], [LicenseTemplate("blank", "a", "...")]])
def test_rejects_templates_without_words(spark, templates):
    with pytest.raises(ValueError, match="words"):
        scan_licenses(documents(spark), templates)


def test_labels_standalone_disclaimer_and_fully_covers_complete_notices(spark):
    disclaimer = """This software is provided by the regents and contributors "as is" and any express or implied
        warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
        particular purpose are disclaimed."""
    labels = sorted({notice.label for notice in NOTICES})
    full_notices = [
        " ".join(notice.text for notice in NOTICES if notice.label == label)
        for label in labels
    ]
    disclaimer_matches, *notice_matches = find_notices(spark, disclaimer, *full_notices)
    assert [match[0] for match in disclaimer_matches] == ["bsd"]
    for label, text, matches in zip(labels, full_notices, notice_matches, strict=True):
        assert {match[0] for match in matches} == {label}
        covered = {
            pos for _, first, last, _ in matches for pos in range(first, last + 1)
        }
        assert covered == set(range(len(split_alphanumeric(text))))
