"""Tests for per-document quality metrics and per-host boilerplate detection."""

import re
from collections import Counter

from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows
from tidefit.llm import queries
from tidefit.llm.quality import QualityRules, clean_documents, evaluate_quality

HOSTED_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def counts_by_brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        pos + k
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, len(repeated), len(words) < 50 or 2 * len(repeated) > len(words)


def test_counts_match_brute_force(spark, on_each_corpus):
    def check(data_dir):
        rows = queries.quality_report(spark, data_dir).collect()
        expected = [
            (doc["doc_id"], *counts_by_brute_force(doc["text"] or ""))
            for doc in read_table_rows(data_dir)
        ]
        assert_same_rows([row[:7] for row in rows], expected)
        assert not any(row.kept and row.base_failed for row in rows)

    on_each_corpus(check)


def test_strips_boilerplate_per_host_and_drops_low_content_documents(
    spark, without_broadcasts
):
    menu = "\n".join(generate_text(f"menu {k}", 12) for k in range(5))
    bodies = [
        f"{generate_text(k, 70)}\n\n42\n{generate_text(-k, 30)}" for k in range(1, 7)
    ]
    templated = [
        (k or None, f"Page {k}  OF 9\n{body}\n{menu}", None)
        for k, body in enumerate(bodies)
    ]
    unchanged = [
        (1, templated[1][1], "elsewhere"),
        *[(10, generate_text("copied", 60), "a")] * 8,
    ]
    rejected = [
        (20, f"{menu}\n{generate_text(20, 20)}", None),
        (21, "short", "a"),
        (22, "spam " * 80, "a"),
        (23, None, "a"),
    ]

    cleaned_df = clean_documents(
        documents(
            spark,
            *templated,
            templated[2],
            *unchanged,
            *rejected,
            schema=HOSTED_DOCS_SCHEMA,
        )
    )
    stripped = [(k or None, body, None) for k, body in enumerate(bodies)]
    expected_df = documents(
        spark, *stripped, stripped[2], *unchanged, schema=HOSTED_DOCS_SCHEMA
    )
    assert cleaned_df.dtypes == expected_df.dtypes
    assert_same_rows(cleaned_df.collect(), expected_df.collect())


def test_boilerplate_must_exceed_both_thresholds_with_higher_share_for_paragraphs(
    spark,
):
    doc_counts = {
        "in two": 2,
        "in three": 3,
        generate_text("some", 90): 5,
        generate_text("most", 90): 6,
    }
    texts = [
        "\n".join(
            line if k < n else generate_text(k, 3) for line, n in doc_counts.items()
        )
        for k in range(10)
    ]
    rows = [
        *((doc_id, text, "large") for doc_id, text in enumerate(texts)),
        (10, "alone", "small"),
    ]
    rules = QualityRules(line_documents=1, line_share=0.2, paragraph_share=0.5)
    results = sorted(
        evaluate_quality(
            documents(spark, *rows, schema=HOSTED_DOCS_SCHEMA), rules
        ).collect()
    )
    assert [row.boilerplate_lines for row in results] == [[1, 3]] * 3 + [[3]] * 3 + [
        []
    ] * 5


def test_flags_lines_shared_by_unrelated_documents_on_large_host_but_keeps_near_duplicates(
    spark, without_broadcasts
):
    passage = generate_text("passage", 60)
    footer = generate_text("footer", 5)
    rare_passage = generate_text("rarer", 60)
    article = [generate_text(f"article {k}", 60) for k in range(4)]
    near_duplicates = [
        "\n".join(
            apply_random_edits(line, k, i == k % 4) for i, line in enumerate(article)
        )
        for k in range(1000)
    ]
    cases = [
        *((f"{generate_text(k, 90)}\n{passage}", [1], True) for k in range(299)),
        (f"{passage}\n{generate_text('little', 10)}", [0], False),
        *((f"{generate_text(k, 90)}\n{footer}", [1], True) for k in range(300, 351)),
        *(
            (f"{generate_text(k, 90)}\n{rare_passage}", [], True)
            for k in range(400, 450)
        ),
        *((text, [], True) for text in near_duplicates),
    ]
    cases += [(generate_text(k, 8), [], False) for k in range(len(cases), 30_000)]
    docs_df = documents(
        spark,
        *((k, case[0], "large") for k, case in enumerate(cases)),
        schema=HOSTED_DOCS_SCHEMA,
    )
    results = (
        evaluate_quality(docs_df)
        .select("doc_id", "boilerplate_lines", "kept")
        .collect()
    )
    assert len(results) == len(cases)
    assert not [row.doc_id for row in results if row[1:] != cases[row.doc_id][1:]]
