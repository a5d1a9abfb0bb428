"""Detect license names and notices, including edited ones, by diagonal voting.

Every word n-gram in a document is hashed and joined to the template n-grams with the same hash.
Each hit (a seed) votes for its diagonal: its document position minus its template offset. An exact copy of
the template puts all its votes on one diagonal, and each inserted or deleted word shifts the rest to an
adjacent one. Nearby diagonals are merged into a span, which is then verified word by word.

Only seeds are shuffled, once, and only built-in Spark functions are used.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidefit.functions.literals import complex_literal
from tidefit.llm.license_templates import TEMPLATES, LicenseTemplate
from tidefit.llm.text import WORD_SEPARATOR_PATTERN, word_keys
from tidefit.sources.local import create_local_df

NGRAM_SIZE = 3
MAX_SHIFT = 8
# Templates are broadcast, so their total size is capped. All standard license texts combined are well below the cap.
MAX_TEMPLATE_WORDS = 1_000_000
# A single shared n-gram is treated as noise, unless it is the whole template.
_MIN_VOTES = 2

_DOCUMENT_COLUMNS = ["doc_id", "n_words", "row"]
_RULE_TYPE = (
    "struct<name: string, label: string, family: string, min_coverage: double, "
    "words: int, gram_words: int, max_shift: int>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Match documents against license templates and return ``(doc_id, n_words, matches)`` for each row.

    A match has its ``first_word`` and ``last_word`` (0-based), the ``template`` name, its ``label``, and
    ``coverage``, the fraction of the template's words that it contains in order. Matches are sorted by those
    fields, and matches of different templates may overlap unless they share a family. One edit may insert or
    delete up to ``max_shift`` words. Punctuation and ASCII case are ignored.

    A null or empty text has no words and no matches. Duplicate rows and null IDs each get their own result,
    other columns are ignored, and empty input gives empty output.
    """
    rules = [_build_rule(template, ngram_size, max_shift) for template in templates]
    if not 0 < sum(rule["words"] for rule in rules) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have between 1 and {MAX_TEMPLATE_WORDS} words together"
        )
    rule = F.get(complex_literal(rules, f"array<{_RULE_TYPE}>"), "template")
    sizes = sorted({rule["gram_words"] for rule in rules})

    template_rows = [
        {"template": index, "text": template.text}
        for index, template in enumerate(templates)
    ]
    template_ngrams = (
        _explode_ngrams(
            create_local_df(
                docs.sparkSession, template_rows, "template int, text string"
            ),
            sizes,
        )
        .filter(
            (F.col("size") == rule["gram_words"])
            & (F.col("position") + F.col("size") <= F.col("n_words"))
        )
        .select(
            "template",
            "hash",
            F.col("position").alias("offset"),
            _ngram_text(sizes).alias("expected"),
        )
    )
    # Keep each document's first n-gram even if unmatched, so documents without seeds still get an output row.
    seeds = (
        _explode_ngrams(
            docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")),
            sizes,
        )
        .join(F.broadcast(template_ngrams), "hash", "left")
        .filter("template IS NOT NULL OR zeroifnull(position) = 0")
        .select(
            *_DOCUMENT_COLUMNS,
            "template",
            "position",
            "offset",
            (_ngram_text(sizes) == F.col("expected")).alias("same"),
        )
        .repartition("doc_id", "n_words")
    )

    spans = _merge_diagonals(seeds, rule).withColumn(
        "span", _verify_and_chain_seeds(F.col("seeds"), rule["gram_words"])
    )
    coverage = F.col("span.covered") / rule["words"]
    match = F.struct(
        F.col("span.first").alias("first_word"),
        (F.col("span.position") + rule["gram_words"] - 1).alias("last_word"),
        rule["name"].alias("template"),
        rule["label"].alias("label"),
        coverage.alias("coverage"),
    )
    similarity = F.struct(
        F.col("span.covered").alias("covered"), coverage.alias("coverage")
    )
    candidate = F.struct(
        rule["family"].alias("family"),
        match.alias("match"),
        similarity.alias("closeness"),
    )
    candidates = F.sort_array(
        F.collect_list(F.when(coverage >= rule["min_coverage"], candidate))
    )
    search_radius = (
        max(
            Counter(
                template.family for template in templates if template.family
            ).values(),
            default=1,
        )
        - 1
    )
    matches = _best_matches_per_family(F.col("found"), search_radius)
    return (
        spans.groupBy(*_DOCUMENT_COLUMNS)
        .agg(candidates.alias("found"))
        .select("doc_id", "n_words", matches.alias("matches"))
    )


def _best_matches_per_family(candidates: Column, search_radius: int) -> Column:
    """Drop matches that overlap a better match from the same family.

    ``candidates`` must be sorted, so that a family's matches for the same passage are adjacent.
    """

    def is_best_match(current: Column, index: Column) -> Column:
        def is_better_overlap(other: Column) -> Column:
            first = F.greatest(
                current["match"]["first_word"], other["match"]["first_word"]
            )
            last = F.least(current["match"]["last_word"], other["match"]["last_word"])
            return (
                other["family"].eqNullSafe(current["family"])
                & (first <= last)
                & (other["closeness"] > current["closeness"])
            )

        neighbours = F.slice(
            candidates,
            F.greatest(index + 1 - search_radius, F.lit(1)),
            2 * search_radius + 1,
        )
        return current["family"].isNull() | ~F.exists(neighbours, is_better_overlap)

    return F.sort_array(F.filter(candidates, is_best_match)["match"])


def _build_rule(template: LicenseTemplate, ngram_size: int, max_shift: int) -> dict:
    n_words = sum(map(bool, re.split(WORD_SEPARATOR_PATTERN, template.text)))
    if not n_words or not 0 < template.min_coverage <= 1:
        raise ValueError(
            f"the template {template.name} needs words, and a coverage above 0 and up to 1"
        )
    return {
        "name": template.name,
        "label": template.label,
        "family": template.family,
        "min_coverage": template.min_coverage,
        "words": n_words,
        "gram_words": min(ngram_size, n_words),
        # The diagonals of consecutive copies are one template length apart, and must not be merged.
        "max_shift": 0 if template.min_coverage == 1 else min(max_shift, n_words // 3),
    }


def _explode_ngrams(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per ``position`` and ``size``, with the words starting there as ``gram`` and their ``hash``."""
    shifted_words = (
        F.slice("words", k + 1, F.col("n_words")).alias(f"word_{k}")
        for k in range(max(sizes))
    )
    ngram_hash = F.coalesce(
        *(
            F.when(F.col("size") == k, F.xxhash64("size", *_ngram_words(k)))
            for k in sizes
        )
    )
    return (
        texts.withColumn("words", word_keys())
        .withColumn("n_words", F.size("words"))
        .select(
            "*",
            F.posexplode_outer(F.arrays_zip(*shifted_words)).alias("position", "gram"),
        )
        .withColumn("size", F.explode(F.lit(list(sizes))))
        .withColumn("hash", ngram_hash)
    )


def _ngram_words(size: int) -> list[Column]:
    return [F.col("gram")[f"word_{k}"] for k in range(size)]


def _ngram_text(sizes: Sequence[int]) -> Column:
    return F.array_join(
        F.slice(F.array(*_ngram_words(max(sizes))), 1, F.col("size")), " "
    )


def _merge_diagonals(seeds: DataFrame, rule: Column) -> DataFrame:
    """Merge nearby diagonals with enough votes into runs, and collect each run's ``seeds`` in document order."""
    min_votes = F.least(F.lit(_MIN_VOTES), rule["words"] - rule["gram_words"] + 1)
    diagonal_window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy(
        "diagonal"
    )
    starts_new_run = (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > rule["max_shift"]
    )
    return (
        seeds.groupBy(
            *_DOCUMENT_COLUMNS,
            "template",
            (F.col("position") - F.col("offset")).alias("diagonal"),
        )
        .agg(
            F.count("*").alias("votes"),
            F.collect_list(F.struct("position", "offset", "same")).alias("seeds"),
        )
        .filter(F.isnull("template") | (F.col("votes") >= min_votes))
        .withColumn("is_apart", starts_new_run)
        .withColumn("run", F.count_if("is_apart").over(diagonal_window))
        .groupBy(*_DOCUMENT_COLUMNS, "template", "run")
        .agg(F.sort_array(F.flatten(F.collect_list("seeds"))).alias("seeds"))
    )


def _verify_and_chain_seeds(seeds: Column, ngram_size: Column) -> Column:
    """Chain the seeds that advance in both the document and the template, skipping hash collisions.

    Returns the chain's ``first`` and last ``position``, and the number of template words ``covered``.
    """

    def make_chain(
        first: Column, position: Column, offset: Column, covered: Column
    ) -> Column:
        fields = {
            "first": first,
            "position": position,
            "offset": offset,
            "covered": covered,
        }
        return F.struct(
            *(value.cast("int").alias(name) for name, value in fields.items())
        )

    def extend_chain(acc: Column, seed: Column) -> Column:
        n_new_words = F.least(
            ngram_size,
            seed["position"] - acc["position"],
            seed["offset"] - acc["offset"],
        )
        first = F.coalesce(acc["first"], seed["position"])
        extended = make_chain(
            first, seed["position"], seed["offset"], acc["covered"] + n_new_words
        )
        return F.when(seed["same"] & (n_new_words > 0), extended).otherwise(acc)

    return F.aggregate(
        seeds, make_chain(F.lit(None), F.lit(None), F.lit(None), F.lit(0)), extend_chain
    )
