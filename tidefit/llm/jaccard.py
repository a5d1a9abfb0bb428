"""An exact Jaccard similarity self-join on word shingles, using parity sketches.

1. A single scan computes the block keys of each text's sketch, per size band (see ``parity_sketch``).
2. The pigeonhole join finds keys shared by different sets. Each set drops as many of its most frequent keys
   as it can without losing a match, so that boilerplate generates no candidates.
3. All sets that share keys with the same lowest-hash set form a *neighbourhood*. Every similar pair falls in one,
   and a text is shuffled once per neighbourhood instead of once per key or pair.
4. Neighbourhoods are verified in *tiles* of bounded size. Candidate pairs are never materialized as rows.

A large neighbourhood is first split into overlapping tiles, which connects a cluster of near-duplicates in linear
time. Then only members outside its largest component are compared with the rest. The cost is quadratic only in the
number of texts that share most of their shingles yet remain unconnected, and that work is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidefit.functions.literals import complex_literal
from tidefit.llm.batches import map_column, slice_batches
from tidefit.llm.components import connected_components
from tidefit.llm.joins import broadcast_if_small, join_findings
from tidefit.llm.parity_sketch import BANDS, Member, SimilaritySettings
from tidefit.llm.text import text_hash
from tidefit.operators.hot_keys import find_hot_keys, with_group_aggregates
from tidefit.sources.storage import Materializer, materialized, scratch_tables

# Bytes of text that a task compares at once. Each text adds _ROW_BYTES of overhead, which bounds the row count.
TILE_BYTES = 2**24
_ROW_BYTES = 2**13
# First-pass tiles don't need to cover every pair, so there is no benefit in making them large.
_FIRST_TILES_PER_TILE = 16
_LINK_SCHEMA = "node bigint, other bigint, similarity double"
_LINKS_PER_BATCH = 50_000


class SimilarPairs(NamedTuple):
    """All pairs from a similarity join, with duplicates collapsed. Each shingle set is keyed by its smallest id.

    ``pairs`` holds ``(doc_id, other_id, similarity)`` for pairs of distinct sets, with the smaller id first.
    ``membership`` holds ``(doc_id, set_id)`` for each input row.
    """

    pairs: DataFrame
    membership: DataFrame


def similarity_components(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster similar documents and return ``(doc_id, text_hash, n_shingles, component_id, is_first)`` per row.

    Words are split on ASCII whitespace, with ASCII letters lowercased. ``component_id`` is the smallest
    ``doc_id`` in the connected component of similar texts, and ``is_first`` flags exactly one row with that id
    per component. Null or empty text matches nothing, not even its own duplicates. Identical rows are treated
    like any other duplicates. Null ids sort last, and sharing an id does not by itself link rows.
    Other columns are ignored, and empty input produces empty output.
    """
    with scratch_tables(docs.sparkSession) as store:
        join = _SketchJoin(docs, settings, store)
        links = join.verify(
            _assign_overlapping_tiles(
                join.members, tile_bytes // _FIRST_TILES_PER_TILE
            ),
            spanning=True,
        )
        roots = connected_components(links.drop("similarity"), store)

        split_members = join.members.filter(
            F.col("total_bytes") > tile_bytes // _FIRST_TILES_PER_TILE
        )
        if not split_members.isEmpty():
            tiles = _assign_cross_component_tiles(
                _with_component(split_members, roots), tile_bytes, store
            )
            roots = connected_components(
                join.verify(tiles, spanning=True).drop("similarity").union(roots), store
            )

        rows = _with_component(join.rows, roots)
        first_row = F.min(
            F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "row")
        )
        representatives = store(
            _aggregate_duplicate_keys(rows, "component", first_row.alias("first"))
        )
        return materialized(
            rows.join(
                broadcast_if_small(representatives), "component", "left"
            ).selectExpr(
                "doc_id",
                "text_hash",
                "n_shingles",
                "coalesce(first.doc_id, doc_id) AS component_id",
                "coalesce(first.row = row, true) AS is_first",
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    tile_bytes: int = TILE_BYTES,
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, and the set that each row belongs to.

    A large cluster of near-duplicates produces a quadratic number of pairs, so prefer ``similarity_components``.
    Nulls, empty text and duplicate rows are handled as in that function.
    """
    with scratch_tables(docs.sparkSession) as store:
        join = _SketchJoin(docs, settings, store)
        tiles = _assign_cross_component_tiles(
            join.members.withColumn("component", F.col("node")), tile_bytes, store
        )
        set_ids = store(join.rows.groupBy("node").agg(F.min("doc_id").alias("set_id")))
        pairs = (
            join.verify(tiles, spanning=False)
            .distinct()
            .join(set_ids, "node")
            .join(set_ids.toDF("other", "other_id"), "other")
            .withColumn("ids", F.array_sort(F.array("set_id", "other_id")))
            .selectExpr("ids[0] AS doc_id", "ids[1] AS other_id", "similarity")
        )
        return SimilarPairs(
            materialized(pairs),
            materialized(join.rows.join(set_ids, "node").select("doc_id", "set_id")),
        )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each component found by ``similarity_components``."""
    duplicate_keys = materialized(
        similarity_components(docs, settings)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.bool_or("is_first").alias("has_first"),
            F.bool_and("is_first").alias("all_first"),
        )
        .filter("NOT all_first")
    )
    deduplicated = join_findings(docs, duplicate_keys, "anti")
    # A representative shares its join key with identical rows, so the anti join drops them all.
    # Deduplicate those few rows separately and add them back.
    repeated_representatives = duplicate_keys.filter("has_first")
    if repeated_representatives.isEmpty():
        return deduplicated
    return deduplicated.union(
        join_findings(docs, repeated_representatives, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


class _SketchJoin:
    """Materialized candidates of a similarity join. A *node* is a distinct shingle set, keyed by one of its row ids.

    ``rows`` maps each input row to its node, and ``members`` lists the nodes in each neighbourhood.
    """

    def __init__(
        self, docs: DataFrame, settings: SimilaritySettings, store: Materializer
    ) -> None:
        self._similarity = settings
        row_bytes = (F.octet_length("text").cast("bigint") + _ROW_BYTES).alias("bytes")
        sketches = map_column(
            docs.select("doc_id", text_hash(), row_bytes, "text"),
            "text",
            settings.sketch,
            "n_shingles bigint, digest binary, keys array<bigint>",
        ).withColumns(
            {"row": F.monotonically_increasing_id(), "set_hash": F.xxhash64("digest")}
        )

        with scratch_tables(docs.sparkSession) as temp_store:
            sketches = temp_store(sketches)
            duplicate_sets = temp_store(
                _aggregate_duplicate_keys(
                    sketches.filter("n_shingles > 0"),
                    "digest",
                    F.min("row").alias("node"),
                )
            )
            rows_with_node = sketches.drop("keys").join(
                broadcast_if_small(duplicate_sets), "digest", "left"
            )
            self.rows = store(
                rows_with_node.withColumn("node", F.coalesce("node", "row")).drop(
                    "digest"
                )
            )
            nodes = self.rows.filter("node = row").select(
                "set_hash", "node", "doc_id", "text_hash", "bytes"
            )
            members = store(
                _build_candidate_neighbourhoods(sketches, settings).join(
                    nodes, "set_hash"
                )
            )

        neighbourhood_sizes = store(
            _aggregate_duplicate_keys(
                members, "neighbourhood", F.sum("bytes").alias("total_bytes")
            )
        )
        self.members = members.join(
            broadcast_if_small(neighbourhood_sizes), "neighbourhood"
        )
        candidates = members.select("node", "doc_id", "text_hash").distinct()
        texts = join_findings(docs, candidates, "inner").select(
            candidates["node"], docs["text"]
        )
        self._texts = store(texts.dropDuplicates(["node"]))

    def verify(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return ``SimilaritySettings.links`` for each tile of ``(tile, node, component, side)``, smaller node first."""
        settings = self._similarity
        member_columns = ["node", "component", "side"]

        def iter_members(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, Member]]:
            for batch in slice_batches(batches, "text"):
                fields = (batch[name].to_pylist() for name in member_columns)
                yield from zip(
                    batch["tile"].to_pylist(),
                    map(Member, *fields, settings.shingle_sets(batch["text"])),
                )

        def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            by_tile = (
                [member for _, member in tile]
                for _, tile in groupby(iter_members(batches), itemgetter(0))
            )
            links = (
                link for tile in by_tile for link in settings.links(tile, spanning)
            )
            for chunk in batched(links, _LINKS_PER_BATCH):
                yield pa.record_batch(
                    list(zip(*chunk)), ["node", "other", "similarity"]
                )

        return (
            tiles.select("tile", *member_columns)
            .join(self._texts, "node")
            .repartition("tile")
            .sortWithinPartitions("tile", "node")
            .mapInArrow(find_links, _LINK_SCHEMA)
        )


def _build_candidate_neighbourhoods(
    sketches: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Run the pigeonhole join and return ``(neighbourhood, set_hash)``. Set hash collisions only add candidates.

    A similar pair shares more keys than either set drops, so both retain their least frequent shared key.
    """
    keys = sketches.select("row", "set_hash", F.explode("keys").alias("key"))
    (hot_keys,) = find_hot_keys(keys, ["key"])
    aggregates = {
        "holders": F.count("*"),
        "neighbourhood": F.min("set_hash"),
        "highest": F.max("set_hash"),
    }
    band = F.col("key").bitwiseAND(BANDS - 1).cast("int")
    n_spare_blocks = F.get(
        complex_literal(
            [settings.spare_blocks(band) for band in range(BANDS)], "array<bigint>"
        ),
        band,
    )
    frequency_window = Window.partitionBy("set_hash", band).orderBy(
        F.desc("holders"), "key"
    )
    return (
        with_group_aggregates(keys, hot_keys, "row", **aggregates)
        .filter("neighbourhood != highest")
        .select("set_hash", "key", "holders", "neighbourhood")
        .distinct()
        .withColumn("is_kept", F.row_number().over(frequency_window) > n_spare_blocks)
        .filter("is_kept")
        .select("neighbourhood", "set_hash")
        .distinct()
    )


def _assign_overlapping_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign a neighbourhood to a single tile if it fits; otherwise hash each member into two tiles."""
    n_tiles = F.when(F.col("total_bytes") <= tile_bytes, 1).otherwise(
        F.ceil(2 * F.col("total_bytes") / tile_bytes)
    )
    tile_indices = F.array_distinct(
        F.array(
            *(
                F.pmod(F.xxhash64(F.lit(salt), "neighbourhood", "node"), n_tiles)
                for salt in (0, 1)
            )
        )
    )
    return members.withColumn("number", F.explode(tile_indices)).selectExpr(
        "xxhash64(neighbourhood, number) AS tile",
        "node",
        "node AS component",
        "node AS side",
    )


def _assign_cross_component_tiles(
    members: DataFrame, tile_bytes: int, store: Materializer
) -> DataFrame:
    """Assign tiles that cover every pair in a neighbourhood, except pairs within its largest component.

    Members outside that component are hashed into the first ``other_chunks`` chunks, and members inside it into
    the rest. A tile is a pair of chunks whose lower index is less than ``other_chunks``.
    """

    def count_chunks(total_bytes: Column, n_members: Column) -> Column:
        return F.least(F.ceil(2 * total_bytes / tile_bytes), n_members)

    largest = F.max(F.struct("bytes", "n", "component"))
    layouts = store(
        members.groupBy("neighbourhood", "component")
        .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
        .groupBy("neighbourhood")
        .agg(
            largest["component"].alias("main"),
            count_chunks(largest["bytes"], largest["n"]).alias("main_chunks"),
            count_chunks(
                F.sum("bytes") - largest["bytes"], F.sum("n") - largest["n"]
            ).alias("other_chunks"),
        )
        .filter("other_chunks > 0")
    )
    chunk_expr = "if(component = main, other_chunks + pmod(xxhash64(node), main_chunks), pmod(xxhash64(node), other_chunks))"
    return (
        members.join(broadcast_if_small(layouts), "neighbourhood")
        .withColumn("chunk", F.expr(chunk_expr))
        .withColumn(
            "partner",
            F.expr(
                "explode(sequence(0, other_chunks + if(component = main, 0, main_chunks) - 1))"
            ),
        )
        .selectExpr(
            "xxhash64(neighbourhood, least(chunk, partner), greatest(chunk, partner)) AS tile",
            "node",
            "component",
            "if(chunk = partner, node, chunk) AS side",
        )
    )


def _aggregate_duplicate_keys(df: DataFrame, key: str, aggregate: Column) -> DataFrame:
    """Return the aggregate for each key that appears in more than one row."""
    return (
        df.groupBy(key)
        .agg(aggregate, F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(broadcast_if_small(roots), "node", "left").withColumn(
        "component", F.coalesce("root", "node")
    )
