"""A positional inverted index with phrase search, using only built-in Spark functions.

The index is partitioned by document: each task writes the postings for its own documents, sorted by term,
so a term's posting list never has to be collected in a single task. Building the index does not shuffle
postings unless the vocabulary is too large to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidefit.llm.joins import broadcast_if_small, prefilter_by_bitmap
from tidefit.llm.text import text_hash, word_keys
from tidefit.sources.storage import Location, Materializer, materialized, scratch_tables
from tidefit.sources.versions import new_version, require_version

# Sentinel term that marks the end of each document. Its position equals the document's word count.
_END_TERM = -1
_POSTING_COLUMNS = ["doc", "position", "term"]
# Long posting lists are prefiltered in buckets of 2**5 positions.
_POSITION_BUCKET_BITS = 5


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index backed by two tables on shared storage.

    ``terms`` has the columns ``(word, term, frequency)``. ``entries`` holds both ``postings`` and ``documents``,
    so they can be written in a single scan. ``term`` and ``doc`` are surrogate keys internal to the index.
    """

    terms: DataFrame
    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        vocabulary: DataFrame | None = None,
        materialize: Materializer = materialized,
    ) -> PositionalIndex:
        """Index every row as a document, including duplicates and rows with no id or no words.

        If the phrases are known in advance, pass their ``word_keys`` in the ``word`` column of ``vocabulary``
        to build posting lists for those words only.
        """
        terms = materialize(
            _assign_term_ids(_explode_words(docs) if vocabulary is None else vocabulary)
        )
        entries = materialize(_entries(docs, terms))
        return cls(_with_frequencies(terms, entries), entries)

    @classmethod
    def build_and_publish(cls, docs: DataFrame, output: Location) -> PositionalIndex:
        """Index all words directly into a new version of the output, for when phrases aren't known in advance."""
        with scratch_tables(output.spark) as materialize, new_version(
            output
        ) as version:
            terms = materialize(_assign_term_ids(_explode_words(docs)))
            entries_path = (version.folder / "entries").path
            _entries(docs, terms).write.parquet(entries_path)
            _with_frequencies(
                terms, output.spark.read.parquet(entries_path)
            ).write.parquet((version.folder / "terms").path)
        return cls.read_published(output)

    @classmethod
    def read_published(cls, output: Location) -> PositionalIndex:
        """Load the latest published index from the output location."""
        folder = require_version(output).folder
        return cls(
            *(
                output.spark.read.parquet((folder / name).path)
                for name in ("terms", "entries")
            )
        )

    @property
    def postings(self) -> DataFrame:
        """``(doc, position, term)`` for each indexed word."""
        return self.entries.filter(F.col("term") != _END_TERM).select(*_POSTING_COLUMNS)

    @property
    def documents(self) -> DataFrame:
        """``(doc, doc_id, text_hash, n_words)`` for each indexed row."""
        end_markers = self.entries.filter(F.col("term") == _END_TERM)
        return end_markers.select(
            "doc", "identity.*", F.col("position").cast("bigint").alias("n_words")
        )

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        materialize: Materializer = materialized,
    ) -> DataFrame:
        """Return all matches of the ``(phrase_id, words)`` phrases as ``(phrase_id, doc, start, length, distance)``.

        ``words`` must be ``word_keys``, and phrase ids must be unique. Each phrase is anchored at an occurrence
        of its rarest word (the first, on a tie), which determines ``start``. It matches if every other word
        occurs within ``slop`` positions of its expected position. ``distance`` is the largest displacement
        needed for any word, so it is 0 for an exact match. An empty phrase matches nothing.

        Only the posting lists of each phrase's two rarest words are fully intersected, and they are selected
        before any shuffle. The other posting lists are probed only near the few remaining candidates.
        """
        plans = broadcast_if_small(materialize(self._rarest_first(phrases)))
        rarest = F.col("slots")[0]
        second_rarest = F.coalesce(F.get("slots", 1), F.col("slots")[0])

        anchors = plans.withColumns(
            {"term": rarest["term"], "offset": rarest["offset"], "slot": second_rarest}
        )
        anchor_matches = self._lists_of(anchors, "inner").withColumn(
            "start", F.col("position") - F.col("offset")
        )
        second_postings = self._lists_of(
            plans.select(second_rarest["term"].alias("term")), "semi"
        )
        pair_matches = _build_probes(anchor_matches, slop).join(
            second_postings, _POSTING_COLUMNS, "semi"
        )
        candidates = materialize(pair_matches.select("phrase_id", "doc", "start"))

        candidate_slots = candidates.join(plans, "phrase_id").withColumn(
            "slot", F.explode("slots")
        )
        probes = _build_probes(candidate_slots, slop, F.size("slots").alias("length"))
        nearby_postings = prefilter_by_bitmap(
            self.postings,
            probes,
            "doc",
            F.shiftright("position", _POSITION_BUCKET_BITS),
        )
        hits = probes.join(nearby_postings, _POSTING_COLUMNS, "semi")
        match_keys = ["phrase_id", "doc", "start", "length"]
        if slop:
            hits = hits.groupBy(*match_keys, "offset").agg(
                F.min("distance").alias("distance")
            )
        return (
            hits.groupBy(*match_keys)
            .agg(F.count("*").alias("n_found"), F.max("distance").alias("distance"))
            .filter("n_found = length")
            .drop("n_found")
        )

    def _lists_of(self, query_terms: DataFrame, how: str) -> DataFrame:
        """Join the postings to ``query_terms`` on ``term``, prefiltering to keep other terms out of any shuffle."""
        return prefilter_by_bitmap(self.postings, query_terms, "term").join(
            query_terms, "term", how
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's ``slots`` (frequency, offset, term), sorted by ascending frequency.

        Phrases containing a word that is not in the index are dropped.
        """
        slot = F.struct(F.zeroifnull("frequency").alias("frequency"), "offset", "term")
        return (
            phrases.select("phrase_id", F.posexplode("words").alias("offset", "word"))
            .join(self.terms, "word", "left")
            .groupBy("phrase_id")
            .agg(F.sort_array(F.collect_list(slot)).alias("slots"))
            .filter("slots[0].frequency > 0")
        )


def _explode_words(docs: DataFrame) -> DataFrame:
    return docs.select(F.explode(word_keys()).alias("word"))


def _assign_term_ids(vocabulary: DataFrame) -> DataFrame:
    """Return ``(word, term)`` for each distinct word, plus the empty string used as the end-of-document marker."""
    terms = (
        vocabulary.select("word")
        .distinct()
        .withColumn("term", F.monotonically_increasing_id())
    )
    return terms.union(vocabulary.sparkSession.sql(f"SELECT '', {_END_TERM}L"))


def _entries(docs: DataFrame, terms: DataFrame) -> DataFrame:
    words_with_end_marker = F.array_append(word_keys(), "").alias("words")
    return (
        docs.select(
            "doc_id",
            text_hash(),
            words_with_end_marker,
            F.monotonically_increasing_id().alias("doc"),
        )
        .select("*", F.posexplode("words").alias("position", "word"))
        .join(broadcast_if_small(terms), "word")
        .select(
            *_POSTING_COLUMNS,
            F.when(F.col("term") == _END_TERM, F.struct("doc_id", "text_hash")).alias(
                "identity"
            ),
        )
        .sortWithinPartitions("term")
    )


def _with_frequencies(terms: DataFrame, entries: DataFrame) -> DataFrame:
    postings = entries.filter(F.col("term") != _END_TERM)
    return terms.join(
        postings.groupBy("term").agg(F.count("*").alias("frequency")), "term"
    )


def _build_probes(
    candidates: DataFrame, slop: int, *extra_columns: Column
) -> DataFrame:
    """Generate one probe row for each posting that would match a candidate's ``slot`` within ``slop``."""
    shift = F.explode(F.sequence(F.lit(-slop), F.lit(slop))) if slop else F.lit(0)
    return candidates.withColumn("shift", shift).select(
        "phrase_id",
        "doc",
        "start",
        "slot.offset",
        "slot.term",
        (F.col("start") + F.col("slot.offset") + F.col("shift")).alias("position"),
        F.abs("shift").alias("distance"),
        *extra_columns,
    )
