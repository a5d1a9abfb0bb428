"""Remove boilerplate lines repeated across a host's documents, and filter out low-quality documents.

A single scan reduces each text to a few counts, a hash per line and a short signature. All later steps,
up to the keep/reject decision, use those narrow rows. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.llm.joins import broadcast_if_small, join_findings
from tidefit.llm.text import text_hash, text_or_empty
from tidefit.sources.storage import Materializer, materialized, scratch_tables

# A text's signature is a bottom-k MinHash of its word trigrams, so near-duplicates have similar signatures.
_SIGNATURE_WINDOWS = 64
_LINE_KEY_COLUMNS = ["host", "line_hash", "letters"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate for a host if it appears in more than ``line_documents`` of the host's documents
    and in more than ``line_share`` of them. Paragraphs (lines with over ``paragraph_letters`` letters) use
    ``paragraph_share`` instead, because a repeated paragraph is more likely to be near-duplicate content,
    of which one copy should be kept, than part of the site template.

    Regardless of host size or line length, a line is also boilerplate if it appears in more than
    ``unrelated_documents`` documents that aren't near-duplicates. A document counts toward this threshold if
    over ``own_share`` of its signature is absent from all earlier documents containing the line, so a group
    of near-duplicates counts roughly once.

    A document fails the base rules if it has fewer than ``min_words`` words, or if over ``max_repeat_percent``
    of its words are in repeated trigrams. It is flagged as ``depleted`` if over ``max_removed_share`` of its
    letters are in boilerplate.
    """

    line_documents: int = 5
    line_share: float = 0.002
    paragraph_letters: int = 120
    paragraph_share: float = 0.1
    min_words: int = 50
    max_repeat_percent: int = 50
    max_removed_share: float = 0.5
    unrelated_documents: int = 50
    own_share: float = 0.2


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return each row's text statistics, zero-based ``boilerplate_lines`` numbers and ``kept`` flag.

    Words are split on ASCII whitespace. The statistics describe the original text: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``. ``base_failed`` and ``depleted``
    give the rejection reason. ``doc_id``, ``text_hash`` and ``host`` identify the row.

    Lines are compared by their lowercased letters, ignoring dates, counters and spacing, and a line without
    letters is never removed. Identical texts, including duplicate rows, count as one document, so
    duplication alone doesn't make a text boilerplate. Rows with a null host are grouped as one host. A null or
    empty text has no words and fails. Null ids are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        stats = materialize(
            _compute_text_stats(
                docs.select(
                    "doc_id", text_hash(), docs[host_col].alias("host"), text_or_empty()
                )
            )
        )
        too_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > rules.max_repeat_percent * F.col("n_words")
        results = (
            stats.join(_find_boilerplate(stats, rules, materialize), "row", "left")
            .withColumns(
                {
                    "boilerplate_lines": F.coalesce(
                        "boilerplate_lines", F.array().cast("array<int>")
                    ),
                    "base_failed": (F.col("n_words") < rules.min_words)
                    | too_repetitive,
                    "depleted": F.zeroifnull("removed_letters")
                    > rules.max_removed_share * F.col("letters"),
                }
            )
            .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
        )
        return materialized(
            results.drop("row", "lines", "signature", "letters", "removed_letters")
        )


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns preserved and boilerplate lines removed."""
    changes = materialized(
        evaluate_quality(docs, rules, host_col)
        .filter("NOT kept OR size(boilerplate_lines) > 0")
        .select(
            "doc_id",
            "text_hash",
            F.col("host").alias(host_col),
            "kept",
            "boilerplate_lines",
        )
        .distinct()
    )
    cleaned = F.struct(docs["*"]).withField(
        "text", _remove_lines(docs["text"], changes["boilerplate_lines"])
    )
    return (
        join_findings(docs, changes, "left", also_on=[host_col])
        .filter(F.coalesce(changes["kept"], F.lit(True)))
        .select(cleaned.alias("cleaned"))
        .select("cleaned.*")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines, if any. Zipping two maps takes linear time regardless of how many are removed."""
    lines = F.map_from_entries(
        F.transform(F.split(text, "\n"), lambda line, number: F.struct(number, line))
    )
    to_remove = F.map_from_arrays(line_numbers, line_numbers)
    remaining_lines = F.map_zip_with(
        lines, to_remove, lambda _, line, removal: F.when(removal.isNull(), line)
    )
    return F.when(line_numbers.isNull(), text).otherwise(
        F.array_join(F.map_values(remaining_lines), "\n")
    )


def _compute_text_stats(texts: DataFrame) -> DataFrame:
    """Assign each text a row id and compute its counts, signature, and per-line hashes and letter counts."""
    normalised_lines = F.split(
        F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\n]+", ""), "\n"
    )
    tokenized = texts.select(
        "*",
        F.array_remove(F.split("text", r"\s+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")).alias(
            "worded_lines"
        ),
        F.transform(
            normalised_lines, lambda line: F.struct(F.xxhash64(line), F.length(line))
        )
        .cast("array<struct<line_hash: bigint, letters: bigint>>")
        .alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("worded_lines")
        - F.size(F.array_distinct("worded_lines")),
        "n_repeat_words": F.expr(
            "size(array_distinct(flatten(transform(repeats, at -> array(at, at + 1, at + 2)))))"
        ),
        "letters": F.expr("aggregate(lines, 0L, (sum, line) -> sum + line.letters)"),
    }
    min_hashes = F.transform(
        F.slice("hashed", 1, _SIGNATURE_WINDOWS),
        lambda key: F.shiftright(key, 32).cast("int"),
    )
    return _with_repeated_windows(tokenized).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "text_hash",
        "host",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        "lines",
        F.array_distinct(min_hashes).alias("signature"),
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``repeats``: the start positions of the trigrams that occur more than once in ``words``.

    Sorting makes equal trigrams adjacent. Integers sort much faster than strings, so each trigram is first
    packed into an integer with its hash in the high bits and its position in the low bits. Only trigrams
    whose hash matches an adjacent one are then compared as strings.
    """
    expressions = {
        "hashed": """sort_array(transform(
            slice(words, 1, greatest(size(words) - 2, 0)),
            (word, at) -> shiftleft(xxhash64(word, words[at + 1], words[at + 2]), 32) | at))""",
        "suspects": """transform(
            filter(hashed, (key, i) ->
                shiftright(key ^ get(hashed, i - 1), 32) = 0 OR shiftright(key ^ get(hashed, i + 1), 32) = 0),
            key -> int(key & 2147483647))""",
        "windows": """sort_array(transform(
            suspects, at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS text, at AS at)))""",
        "repeats": "filter(windows, (own, i) -> own.text IN (get(windows, i - 1).text, get(windows, i + 1).text)).at",
    }
    for name, expression in expressions.items():
        df = df.withColumn(name, F.expr(expression))
    return df


def _find_boilerplate(
    stats: DataFrame, rules: QualityRules, materialize: Materializer
) -> DataFrame:
    """Return ``(row, boilerplate_lines, removed_letters)`` for each row that contains boilerplate.

    Distinct counts are first partitioned by document, so a hot host or line doesn't cause skew.
    """
    host_docs = stats.select(
        "row", "text_hash", F.xxhash64("host").alias("host"), "lines", "signature"
    )
    lines = (
        host_docs.select("*", F.posexplode("lines").alias("number", "line"))
        .select("row", "text_hash", "host", "signature", "number", "line.*")
        .filter("letters > 0")
    )
    host_sizes = materialize(
        host_docs.groupBy("host").agg(
            F.count_distinct("text_hash").alias("host_documents")
        )
    )
    min_share = F.when(
        F.col("letters") > rules.paragraph_letters, rules.paragraph_share
    ).otherwise(rules.line_share)
    doc_count = F.col("documents")
    repeated = materialize(
        lines.groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.count_distinct("text_hash").alias("documents"))
        .filter(doc_count > min(rules.line_documents, rules.unrelated_documents))
        .join(broadcast_if_small(host_sizes), "host")
        .withColumn(
            "by_share",
            (doc_count > rules.line_documents)
            & (doc_count > min_share * F.col("host_documents")),
        )
        .filter(F.col("by_share") | (doc_count > rules.unrelated_documents))
        .select(*_LINE_KEY_COLUMNS, "by_share")
    )
    candidates = lines.join(
        broadcast_if_small(repeated.filter("NOT by_share")), _LINE_KEY_COLUMNS, "semi"
    )
    boilerplate = materialize(
        repeated.filter("by_share")
        .select(*_LINE_KEY_COLUMNS)
        .union(_filter_lines_in_unrelated_documents(candidates, rules))
    )
    return (
        lines.join(broadcast_if_small(boilerplate), _LINE_KEY_COLUMNS, "semi")
        .groupBy("row")
        .agg(
            F.expr("sort_array(collect_list(number)) AS boilerplate_lines"),
            F.expr("sum(letters) AS removed_letters"),
        )
    )


def _filter_lines_in_unrelated_documents(
    lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the keys of lines found in more than ``unrelated_documents`` documents with enough unique content.

    Among the documents containing a line, each signature hash is attributed to the first one that has it,
    ordered by ``text_hash``. This needs only aggregations and avoids pairwise document comparisons.
    """
    doc_info = F.struct("text_hash", F.size("signature").alias("windows"))
    return (
        lines.select(
            *_LINE_KEY_COLUMNS,
            doc_info.alias("holder"),
            F.explode("signature").alias("window"),
        )
        .groupBy(*_LINE_KEY_COLUMNS, "window")
        .agg(F.min("holder").alias("holder"))
        .groupBy(*_LINE_KEY_COLUMNS, "holder")
        .agg(F.count("*").alias("own"))
        .filter(F.col("own") > rules.own_share * F.col("holder.windows"))
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > rules.unrelated_documents)
        .select(*_LINE_KEY_COLUMNS)
    )
