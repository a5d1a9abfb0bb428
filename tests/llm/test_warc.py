"""Tests for writing WARC files and recovering records from corrupt ones. All records and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from tests.llm.corpus import documents, generate_text
from tests.support import assert_matches_sql, assert_same_rows, column
from tidefit.llm import queries, queries_sql
from tidefit.llm.salvage import GAP_CHUNK_BYTES, FileBytes, salvage
from tidefit.llm.tables import SCHEMAS
from tidefit.llm.warc import read_archives, salvage_archives, write_archives
from tidefit.session import clone_session
from tidefit.sources.storage import Location
from tidefit.sources.versions import read_published

PAYLOADS = [generate_text(k, 30).encode() for k in range(5)]


def record(payload):
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2025-01-01T00:00:00Z\r\n"
        b"WARC-Block-Digest:\r\n sha1:%s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (digest, len(payload), payload)
    )


def member(payload):
    return gzip.compress(record(payload), mtime=0)


def test_round_trip_matches_source_pages(spark, on_each_corpus):
    on_each_corpus(
        lambda data_dir: assert_matches_sql(
            queries.archive_round_trip(spark, data_dir),
            data_dir,
            queries_sql.ARCHIVED_PAGES,
        )
    )


@pytest.mark.parametrize("pack", [record, member])
def test_truncation_at_any_offset_yields_one_gap_and_preserves_other_records(pack):
    before, damaged, after = map(pack, PAYLOADS[:3])
    for offset in range(1, len(damaged)):
        entries = list(salvage(before + damaged[:offset] + after + damaged[:offset]))
        assert [entry.payload for entry in entries] == [
            PAYLOADS[0],
            damaged[:offset],
            PAYLOADS[2],
            damaged[:offset],
        ]
        assert [entry.problem is None for entry in entries] == [
            True,
            False,
            True,
            False,
        ]


@pytest.mark.parametrize("pack", [record, member])
def test_random_corruption_never_yields_wrong_payload_and_entries_cover_all_bytes(pack):
    rng = random.Random(1)
    for _ in range(500):
        parts = list(map(pack, PAYLOADS))
        index = rng.randrange(len(PAYLOADS))
        offset = rng.randrange(len(parts[index]))
        noise = rng.choice([rng.randbytes(9), b"\x1f\x8b\x08", b"WARC/1.1\r\n"])
        parts[index] = (
            parts[index][:offset] + noise + parts[index][offset + rng.randrange(20) :]
        )
        entries = list(salvage(b"".join(parts)))
        assert [e.payload for e in entries if not e.problem] in (
            PAYLOADS,
            PAYLOADS[:index] + PAYLOADS[index + 1 :],
        )
        assert [0, *(e.offset + e.length for e in entries)] == [
            *(e.offset for e in entries),
            sum(map(len, parts)),
        ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"junk", "no_version_line"),
        (record(b"abc").replace(b"length: 3", b"length: x"), "bad_header"),
        (record(b"abc").replace(b"length: 3", b"length: 99999"), "wrong_length"),
        (record(b"abc").replace(b"abc", b"abd"), "wrong_digest"),
        (member(b"abc")[:-8] + bytes(8), "corrupt_member"),
        (member(bytes(5000)), "oversized_member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failed_check(damaged, problem):
    gap, valid_entry = salvage(damaged + member(b"sound"), max_member_bytes=1000)
    assert (gap[:3], valid_entry.payload) == ((0, len(damaged), problem), b"sound")


def test_recovers_records_within_gzip_member_and_keeps_nested_archive_as_payload():
    entries = salvage(gzip.compress(record(b"a") + b"junk" + record(record(b"inner"))))
    assert [entry.payload for entry in entries] == [b"a", b"junk", record(b"inner")]


@pytest.mark.parametrize("payload_bytes", [500, 500_000])
def test_size_limit_applies_per_record_in_single_gzip_stream(
    payload_bytes, monkeypatch
):
    monkeypatch.setattr("tidefit.llm.salvage._MAX_RESTARTS", 2)
    payloads = [random.Random(seed).randbytes(payload_bytes) for seed in range(60)]
    oversized = record(bytes(payload_bytes + 1))
    stream = gzip.compress(
        b"".join([*map(record, payloads[:40]), oversized, *map(record, payloads[40:])]),
        1,
    )
    data = member(b"first") + stream + member(b"last")
    for source in (data, FileBytes(io.BytesIO(data), len(data))):
        entries = list(salvage(source, max_member_bytes=payload_bytes))
        assert [entry.problem for entry in entries] == [None] * 41 + [
            "oversized_member"
        ] + [None] * 21
        assert [entry.payload for entry in entries] == [
            b"first",
            *payloads[:40],
            oversized,
            *payloads[40:],
            b"last",
        ]


@pytest.mark.parametrize("pack", [record, member])
def test_finds_next_record_across_read_boundary(pack):
    for gap_size in range(2**14 - 12, 2**14 + 14):
        data = b"x" * gap_size + pack(b"sound")
        gap, valid_entry = salvage(
            FileBytes(io.BytesIO(data), len(data), fetch_bytes=7)
        )
        assert (gap.length, valid_entry.offset, valid_entry.payload) == (
            gap_size,
            gap_size,
            b"sound",
        )


def test_splits_long_gap_into_chunks_without_losing_bytes():
    *chunks, valid_entry = salvage(bytes(GAP_CHUNK_BYTES + 5) + member(b"sound"))
    assert [(chunk.offset, len(chunk.payload)) for chunk in chunks] == [
        (0, GAP_CHUNK_BYTES),
        (GAP_CHUNK_BYTES, 5),
    ]
    assert valid_entry.payload == b"sound"


def test_file_exceeding_binary_file_max_length_yields_same_rows(spark, tmp_path):
    (tmp_path / "small.warc").write_bytes(record(b"a"))
    (tmp_path / "large é 100% #1.warc.gz").write_bytes(
        member(b"lost")[:30].join(map(member, PAYLOADS))
    )
    expected = read_archives(spark, str(tmp_path)).collect()
    limited_spark = clone_session(
        spark, {"spark.sql.sources.binaryFile.maxLength": "500"}
    )
    assert_same_rows(
        read_archives(limited_spark, str(tmp_path), whole_file_bytes=500).collect(),
        expected,
    )
    assert sorted(row.payload for row in expected if not row.problem) == sorted(
        [b"a", *PAYLOADS]
    )


def test_publishes_recovered_records_and_quarantined_gaps(spark, tmp_path):
    (tmp_path / "in/day").mkdir(parents=True)
    (tmp_path / "in/empty.warc").write_bytes(b"")
    (tmp_path / "in/plain.warc").write_bytes(record(b"a"))
    (tmp_path / "in/day/damaged.warc.gz").write_bytes(
        member(b"b") + member(b"lost")[:30] + member(b"c")
    )
    recovered_df = salvage_archives(
        str(tmp_path / "in"), Location(spark, tmp_path / "out")
    )
    (gap,) = (
        read_published(Location(spark, tmp_path / "out"))
        .filter("status = 'quarantined'")
        .collect()
    )
    assert sorted(column(recovered_df, "payload")) == [b"a", b"b", b"c"]
    assert (Path(gap.file).name, gap.offset, gap.length) == (
        "damaged.warc.gz",
        len(member(b"b")),
        30,
    )


def test_writes_edge_case_and_large_pages_as_standard_gzip_files(
    spark, tmp_path, without_broadcasts
):
    html = generate_text("page", 60)
    rows = [
        (None, "a", html),
        (3, "c", html),
        (3, "b b", html),
        (3, "b b", html),
        (4, None, "huge"),
    ]
    pages_df = documents(spark, *rows, schema=SCHEMAS["pages"]).replace(
        "huge", "x" * 2**24
    )
    output_dir = write_archives(pages_df, Location(spark, tmp_path), records_per_file=2)
    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(output_dir.path).glob("*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\n") == len(rows)

    fields = [
        f"fields['{name}']"
        for name in (
            "page-id",
            "warc-target-uri",
            "warc-type",
            "warc-refers-to-target-uri",
        )
    ]
    expected = [
        (None, "a", "revisit", "b%20b", 0),
        ("3", "c", "revisit", "b%20b", 0),
        *[("3", "b%20b", "response", None, len(html))] * 2,
        ("4", "about:blank", "response", None, 2**24),
    ]
    assert_same_rows(
        read_archives(spark, output_dir.path)
        .selectExpr(*fields, "length(payload)")
        .collect(),
        expected,
    )
