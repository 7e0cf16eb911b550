"""Tests that WARC archives round-trip regardless of payload contents and split boundaries.

All pages and archive corruption in these tests are synthetic.
"""

import gzip
import io
from random import Random

import pytest

from goalmouth.llm.queries import archived_pages
from goalmouth.llm.warc import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from goalmouth.llm.warc_format import (
    InvalidRecordError,
    encode_record,
    find_candidate_offsets,
)
from tests.compare import assert_same_result, create_df
from tests.llm.corpora import (
    generate_text,
    run_duckdb_statement,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
FORGED_RECORD = encode_record(
    {"WARC-Type": "response", "Page-ID": "666"}, b"forged", compress=False
)

EDGE_CASE_PAGES = [
    (1, "https://example.org/a", "é" * 50),
    (-2, None, "é" * 50),
    (3, "https://example.org/\r\n\r\nWARC/1.1 ü", "é" * 50),
    (3, "https://example.org/\r\n\r\nWARC/1.1 ü", "é" * 50),
    (4, "", "x" * 99),
    (5, "https://example.org/b", "x" * 99),
    (6, "https://example.org/c", None),
    (7, "https://example.org/d", ""),
    (8, "https://example.org/e", FORGED_RECORD.decode() * 30),
    # This forged record ends at the same offset as its enclosing record, so a real record follows.
    (9, "https://example.org/f", FORGED_RECORD.decode().rstrip()),
    (
        10,
        "https://example.org/g",
        "WARC/1.1\r\nContent-Length: 999999999999999999\r\n\r\n",
    ),
    (11, "https://example.org/h", generate_text(Random(0), 4_000)),
    (None, "https://example.org/i", "no id"),
]


def encode_resource_records(blocks: list[bytes]) -> list[bytes]:
    return [
        encode_record({"WARC-Type": "resource"}, block, compress=False)
        for block in blocks
    ]


@pytest.mark.parametrize(
    ("compress", "split_bytes"), [(False, 101), (False, 10**6), (True, 333)]
)
def test_round_trip_ignores_records_embedded_in_payloads(
    spark, tmp_path, compress, split_bytes
):
    archive_dir = str(tmp_path / "with space")
    write_archives(
        create_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES).repartition(2),
        archive_dir,
        compress,
    )
    records = read_archives(list_archives(spark, archive_dir), split_bytes).collect()
    expected = [
        (n, b"" if n in (1, 3) else (html or "").encode())
        for n, _, html in EDGE_CASE_PAGES
        if n
    ]
    assert sorted(
        (int(r.headers["page-id"]), bytes(r.payload)) for r in records
    ) == sorted(expected)
    assert all(record.headers["warc-target-uri"].isprintable() for record in records)


def test_nested_archive_is_read_as_payload(spark, tmp_path):
    blocks = [gzip.compress(FORGED_RECORD) * 20, b"last"]
    members = [
        gzip.compress(record, compresslevel=0)
        for record in encode_resource_records(blocks)
    ]
    (tmp_path / "nested.warc.gz").write_bytes(b"".join(members))
    records = (
        read_archives(list_archives(spark, str(tmp_path)), 150)
        .orderBy("offset")
        .collect()
    )
    assert [(r.offset, r.payload) for r in records] == [
        (0, blocks[0]),
        (len(members[0]), b"last"),
    ]


def test_mid_line_magic_bytes_do_not_start_record():
    record_with_magic, last = encode_resource_records(
        [b"format: WARC/1.1\r\n" * 50_000, b"last"]
    )
    assert find_candidate_offsets(
        io.BytesIO(record_with_magic + last), 10**7, compressed=False
    ) == [0, len(record_with_magic)]


def test_each_record_offset_is_found_once_for_any_split_boundary():
    first, last = encode_resource_records([b"first", b"last"])
    for boundary in range(len(first + last)):
        stream = io.BytesIO(first + last)
        first_split_offsets = find_candidate_offsets(stream, boundary, compressed=False)
        stream.seek(boundary)
        assert first_split_offsets + find_candidate_offsets(
            stream, 10**3, compressed=False
        ) == [0, len(first)]


def test_written_archives_are_standard_gzip(spark, tmp_path):
    write_archives(
        create_df(spark, PAGES_SCHEMA, [(1, "https://example.org/", "<p>")]),
        str(tmp_path),
    )
    (archive,) = tmp_path.iterdir()
    header, _, body = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert header.endswith(b"Content-Length: %d" % (len(body) - 4))
    assert body.startswith(b"HTTP/1.1 200 OK") and body.endswith(b"\r\n\r\n<p>\r\n\r\n")


def test_truncated_archive_raises_when_strict_and_is_partially_read_otherwise(
    spark, tmp_path
):
    first, last = encode_resource_records([b"whole", FORGED_RECORD * 3])
    (tmp_path / "cut.warc").write_bytes(first + last[:-9])
    (tmp_path / "empty.warc").touch()
    files = list_archives(spark, str(tmp_path))
    with pytest.raises(
        InvalidRecordError, match=f"cut.warc has no record at byte {len(first)}"
    ):
        read_archives(files)
    assert [row.payload for row in read_archives(files, strict=False).collect()] == [
        b"whole"
    ]


def test_revisit_of_missing_response_has_null_payload(spark, tmp_path):
    headers = {
        "WARC-Type": "revisit",
        "WARC-Refers-To": "<urn:gone>",
        "Note": "a\r\n b",
    }
    (tmp_path / "a.warc").write_bytes(encode_record(headers, b"", compress=False))
    record = resolve_revisits(
        read_archives(list_archives(spark, str(tmp_path)))
    ).first()
    assert (record.headers["note"], *record[1:]) == ("a b", None, None, None)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_PAGES + [(12, None, "long " * 2_000_000)], []], ids=len
)
def test_query_matches_duckdb_on_edge_case_tables(spark, tmp_path, rows):
    pages = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows))
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    expected = run_duckdb_statement("archived_pages", pages=pages.toArrow())
    assert_same_result(archived_pages(spark, str(tmp_path)), expected)


def test_query_matches_duckdb(spark, sample_dir):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").toArrow()
    expected = run_duckdb_statement("archived_pages", pages=pages)
    assert_same_result(archived_pages(spark, sample_dir), expected)
