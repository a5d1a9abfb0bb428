"""Tests for the parity-sketch similarity join and its connected components, checked against all-pairs brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_matches_sql, assert_same_rows, create_df
from tidefit.llm import jaccard, queries, queries_sql
from tidefit.llm.components import connected_components
from tidefit.llm.parity_sketch import BANDS, Member, SimilaritySettings
from tidefit.operators import hot_keys
from tidefit.sources.storage import materialized

# Fits about a dozen texts, which forces candidate groups to be split across tiles.
SMALL_TILE_BYTES = 100_000


def shingles(text, length=5):
    words = split_on_whitespace(text)
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


@pytest.fixture(scope="module")
def tangled():
    """Return texts related by chained edits and truncation or only by a long shared passage, and their similar pairs."""
    rng = random.Random(1)
    texts = [generate_text("ancestor", 135)]
    while len(texts) < 70:
        texts.append(
            " ".join(
                apply_random_edits(
                    rng.choice(texts), len(texts), rng.randint(1, 4)
                ).split()[rng.randrange(3) :]
            )
        )
    texts += [
        f"{generate_text('shared', 60)} {generate_text(k, 4 + k % 12)}"
        for k in range(40)
    ]
    sets = list(map(shingles, texts))
    pairs = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
    }
    return texts, {
        pair: similarity for pair, similarity in pairs.items() if similarity >= 0.8
    }


def find_component_roots(n, edges):
    roots = list(range(n))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def test_near_duplicate_groups_match_brute_force(spark, on_each_corpus):
    on_each_corpus(
        lambda folder: assert_matches_sql(
            queries.near_copy_groups(spark, folder),
            folder,
            queries_sql.NEAR_COPY_GROUPS,
        )
    )


def test_shingle_hashing_preserves_intersection_sizes():
    texts = [
        *EDGE_CASE_TEXTS,
        "abcdefgh",
        "abcdefgh\0",
        "abcdefghabcdefgX",
        "abcdefgXabcdefgh",
        "two one three",
    ]
    hash_sets = list(
        SimilaritySettings(words=2).shingle_sets(pa.array(["skipped", *texts])[1:])
    )
    for text, hashes in zip(texts, hash_sets, strict=True):
        expected = [
            len(shingles(text, 2) & shingles(other_text, 2)) for other_text in texts
        ]
        assert [
            len(np.intersect1d(hashes, other_hashes)) for other_hashes in hash_sets
        ] == expected


@pytest.mark.parametrize("percent", [40, 80, 85, 100])
def test_sets_at_threshold_share_more_keys_than_spare_blocks_and_match(percent):
    settings = SimilaritySettings(percent=percent)
    rng = np.random.default_rng(1)
    for n_shared in [*range(1, 300), 1000, 4090]:
        hashes = rng.integers(
            2**64, size=n_shared * 100 // percent + 1, dtype=np.uint64
        )
        for n_left_only in (0, (len(hashes) - n_shared) // 2):
            left = np.sort(hashes[: n_left_only + n_shared])
            right = np.sort(hashes[n_left_only:-1])
            band = (max(len(left), len(right)) - 1).bit_length()
            shared_keys = np.intersect1d(
                settings.block_keys(left), settings.block_keys(right)
            )
            assert np.count_nonzero(
                shared_keys % BANDS == band
            ) > settings.spare_blocks(band)
            for candidate, n_edges in [(right, 1), (np.sort(hashes[n_left_only:]), 0)]:
                assert (
                    len(
                        list(
                            settings.links(
                                [Member(0, 0, 0, left), Member(1, 1, 1, candidate)],
                                False,
                            )
                        )
                    )
                    == n_edges
                )


def test_finds_all_pairs_with_small_tiles_and_salted_keys(spark, tangled, monkeypatch):
    texts, expected_pairs = tangled
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 40)
    monkeypatch.setattr(hot_keys, "shuffle_width", lambda spark: 1000)
    docs = documents(spark, *enumerate(texts), (500, texts[1].upper()))
    pairs_df, membership_df = jaccard.find_similar_pairs(
        docs, tile_bytes=SMALL_TILE_BYTES
    )
    assert_same_rows(
        pairs_df.collect(),
        [(*pair, similarity) for pair, similarity in expected_pairs.items()],
    )
    assert sorted(membership_df.collect()) == [
        *((k, k) for k in range(len(texts))),
        (500, 1),
    ]


def test_components_match_brute_force_with_small_tiles(
    spark, tangled, without_broadcasts
):
    texts, expected_pairs = tangled
    docs = documents(spark, *enumerate(texts))
    rows = sorted(
        jaccard.similarity_components(docs, tile_bytes=SMALL_TILE_BYTES).collect()
    )
    assert [row.component_id for row in rows] == find_component_roots(
        len(texts), expected_pairs
    )
    assert all(row.is_first == (row.doc_id == row.component_id) for row in rows)


def test_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    n = 3000
    row_counts = []
    original_verify = jaccard._SketchJoin.verify

    def count_and_verify(join, tiles, spanning):
        row_counts.append(tiles.count())
        return original_verify(join, tiles, spanning)

    monkeypatch.setattr(jaccard._SketchJoin, "verify", count_and_verify)
    docs = documents(
        spark,
        *((k, apply_random_edits(generate_text("hot", 150), k, 1)) for k in range(n)),
    )
    assert {
        row.component_id for row in jaccard.similarity_components(docs).collect()
    } == {0}
    n_overlapping_tile_rows, n_all_pairs_tile_rows = row_counts
    assert n_overlapping_tile_rows < 10 * n
    assert n_all_pairs_tile_rows == 0


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(k, 100) for k in range(3))
    expected = [(1, text_a), (1, text_b), (None, text_c), (7, None), (7, None), (8, "")]
    docs = documents(
        spark,
        *expected,
        (1, text_a),
        (2, text_a),
        (None, apply_random_edits(text_a, 0, 1)),
        (None, text_c),
    )
    assert_same_rows(
        jaccard.drop_near_duplicates(docs).collect(),
        documents(spark, *expected).collect(),
    )


def test_finds_connected_components_across_tasks(spark):
    rng, n = random.Random(2), 400
    path = rng.sample(range(200, 260), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, k) for k in range(150)),
        *(rng.sample(range(260, n), 2) for _ in range(60)),
    ]
    roots_df = connected_components(
        create_df(spark, "a bigint, b bigint", *edges), materialized, edges_per_task=100
    )
    assert sorted(roots_df.collect()) == [
        pair for pair in enumerate(find_component_roots(n, edges)) if pair[0] != pair[1]
    ]
