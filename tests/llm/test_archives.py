"""Tests for ARC and WARC parsing and conversion. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfstream.llm import files
from shelfstream.llm.arc import ArcRecord, CorruptSpan, read_arc
from shelfstream.llm.archive_conversion import (
    convert_archives,
    convert_crawl,
    list_captures,
)
from shelfstream.llm.warc import build_gzip_record, parse_records, read_warc
from tests.llm.corpus import count_row_tuples
from tests.results import collect_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload containing bytes that resemble a header line and a record terminator.
PAGE_BODY = (
    b"\xff\x00\nhttp://trap.example/ 192.0.2.9 19990101000000 text/html 3\nabc\n\r\n\r\nWARC/1.1\r\n"
    * 3
)


def record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    record(
        "filedesc://old.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Test\nURL IP-address Archive-date\n",
    ),
    record(
        "http://a.example/with space 192.0.2.1 19961104142103 text/html; charset=x",
        HTTP_HEADER + PAGE_BODY,
    ),
    record(
        "dns:a.example 0.0.0.0 199611041422 text/dns", b"a.example. 60 IN A 192.0.2.1"
    ),
    record("http://a.example/empty 192.0.2.1 19961104142105 no-type", b""),
    record(
        "http://a.example/small 192.0.2.1 19961104142106 text/html",
        HTTP_HEADER + b"s" * 99,
    ),
]
ARC_V2_RECORDS = [
    record(
        "filedesc://new.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 new.arc",
        b"2 0 Test\nURL\n",
    ),
    record(
        "http://b.example/é 192.0.2.2 19961001000000 text/html 200 f00d - 90 new.arc",
        b"HTTP/1.1 200\n\n" + PAGE_BODY,
    ),
    record(
        "http://b.example/small 192.0.2.2 19970101000000 text/html 302 - /to 99 new.arc",
        HTTP_HEADER + b"s" * 99,
    ),
    record(
        "http://b.example/long 192.0.2.2 19970101000000 text/html 200 - - 99 new.arc",
        HTTP_HEADER + b"l" * 3_000_000,
    ),
]


@pytest.mark.parametrize(
    "pack", [b"".join, lambda records: b"".join(map(gzip.compress, records))]
)
def test_reads_arc_v1_and_v2_by_declared_length(pack):
    records = list(read_arc(pack(ARC_V1_RECORDS + ARC_V2_RECORDS)))
    assert [item.version for item in records] == [1] * 5 + [2] * 4
    assert [item.offset for item in records[:3]] == [
        0,
        len(ARC_V1_RECORDS[0]),
        len(b"".join(ARC_V1_RECORDS[:2])),
    ]
    assert (records[1].url, records[1].block) == (
        "http://a.example/with space",
        HTTP_HEADER + PAGE_BODY,
    )
    assert records[1].header["content_type"] == "text/html; charset=x"
    assert records[2].date == datetime(1996, 11, 4, 14, 22, tzinfo=UTC)
    assert (records[7].header["result_code"], records[7].header["location"]) == (
        "302",
        "/to",
    )


@pytest.mark.parametrize(
    "broken",
    [
        b"no header\nnor this\n",
        b"http://x.example/ 192.0.2.1 19961304142103 text/html 2\nab\n",
        b"http://x.example/ 192.0.2.1 19961104142103 text/html 2\nabcdef\n",
        b"http://x.example/ 192.0.2.1 19961104142103 text/html 99999999999999\nab\n",
    ],
)
def test_reader_resumes_after_corrupt_record(broken):
    records = list(read_arc(ARC_V1_RECORDS[0] + broken + ARC_V1_RECORDS[2]))
    assert list(map(type, records)) == [ArcRecord, CorruptSpan, ArcRecord]
    assert (records[1].offset, records[2].offset) == (
        len(ARC_V1_RECORDS[0]),
        len(ARC_V1_RECORDS[0] + broken),
    )


def test_detects_truncated_gzip_and_corrupt_warc_records():
    assert list(
        map(type, read_arc(b"".join(map(gzip.compress, ARC_V1_RECORDS[:2]))[:-30]))
    ) == [ArcRecord, CorruptSpan]
    uncompressed = gzip.decompress(
        build_gzip_record({"WARC-Type": "resource"}, b"block", 1)
    )
    assert [block for _, block in parse_records(uncompressed * 2)] == [b"block"] * 2
    for corrupted in (
        uncompressed.replace(b"\nblock", b"\nblack"),
        uncompressed[:-3],
        b"junk" + uncompressed,
    ):
        with pytest.raises(ValueError):
            list(parse_records(corrupted))


def test_conversion_preserves_records_and_deduplicates_payloads(spark, tmp_path):
    source = tmp_path / "old + new"
    (source / "sub").mkdir(parents=True)
    (source / "crawl.arc").write_bytes(
        b"".join([*ARC_V1_RECORDS, ARC_V1_RECORDS[1], b"junk\n"])
    )
    (source / "sub" / "crawl.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    errors_df = convert_archives(spark, str(source), str(tmp_path / "warc"))
    assert [(row.archive, row.problem) for row in errors_df.collect()] == [
        ("crawl.arc", "no header line of version 1")
    ]

    records = collect_rows(read_warc(spark, str(tmp_path / "warc")))
    assert len({row["record_id"] for row in records}) == len(records) == 12
    by_url = {row["url"]: row for row in records}
    assert {url: row["record_type"] for url, row in by_url.items()} == {
        None: "warcinfo",
        "filedesc://old.arc": "metadata",
        "filedesc://new.arc": "metadata",
        "http://a.example/with%20space": "revisit",
        "dns:a.example": "resource",
        "http://a.example/empty": "resource",
        "http://a.example/small": "response",
        "http://b.example/%C3%A9": "response",
        "http://b.example/small": "response",
        "http://b.example/long": "response",
    }
    original = by_url["http://b.example/%C3%A9"]
    revisit = by_url["http://a.example/with%20space"]
    assert (original["payload"], revisit["payload"], revisit["refers_to"]) == (
        PAGE_BODY,
        b"",
        original["record_id"],
    )
    assert (
        original["payload_digest"]
        == revisit["payload_digest"]
        == f"sha256:{hashlib.sha256(PAGE_BODY).hexdigest()}"
    )
    assert (original["date"], original["ip_address"]) == (
        datetime(1996, 10, 1, tzinfo=UTC),
        "192.0.2.2",
    )
    assert (
        by_url["dns:a.example"]["ip_address"],
        by_url["dns:a.example"]["content_type"],
    ) == (None, "text/dns")
    captures = collect_rows(list_captures(spark, str(tmp_path / "warc")))
    assert sorted(row["payload_bytes"] for row in captures) == [
        0,
        28,
        99,
        99,
        *[len(PAGE_BODY)] * 3,
        3_000_000,
    ]

    convert_archives(spark, str(source), str(tmp_path / "once + 100% more" / "again"))
    output_dirs = [tmp_path / "warc", tmp_path / "once + 100% more" / "again"]
    first, second = (
        {path.name: path.read_bytes() for path in output_dir.iterdir()}
        for output_dir in output_dirs
    )
    assert first == second and len(first) == 2


@pytest.mark.parametrize("broken", [0, 3, 100])
def test_bit_flip_drops_only_the_affected_gzip_member(broken):
    pages = [
        record(
            f"http://a.example/{n} 192.0.2.1 19961104142103 text/html",
            HTTP_HEADER + PAGE_BODY,
        )
        for n in range(100)
    ]
    members = [gzip.compress(raw_record) for raw_record in [ARC_V1_RECORDS[0], *pages]]
    expected_urls = [
        item.url for i, item in enumerate(read_arc(b"".join(members))) if i != broken
    ]
    for offset in (0, 2, 10, 40, -6, -1):
        corrupted = bytearray(members[broken])
        corrupted[offset] ^= 4
        items = list(
            read_arc(b"".join([*members[:broken], corrupted, *members[broken + 1 :]]))
        )
        assert [
            item.url for item in items if isinstance(item, ArcRecord)
        ] == expected_urls and len(items) == 101


def test_large_archives_are_streamed_and_similar_names_do_not_collide(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "ARCHIVE_VALUE_BYTES", 10)
    source = tmp_path / "old + 100%"
    target = tmp_path / "new + 100%"
    source.mkdir()
    (source / "a.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (source / "a.arc.arc.gz").write_bytes(gzip.compress(b"".join(ARC_V2_RECORDS)))
    assert convert_archives(spark, str(source), str(target)).collect() == []
    sizes = [row.payload_bytes for row in list_captures(spark, str(target)).collect()]
    assert sorted(sizes) == [0, 28, 99, 99, len(PAGE_BODY), len(PAGE_BODY), 3_000_000]


def id_in(url: str) -> Column:
    return F.substring_index(url, "/", -1).try_cast("long")


def reference_rows(pages: list[tuple[int | None, bytes]]) -> Counter:
    original_ids, rows = {}, Counter()
    for page_id, payload in sorted(
        pages, key=lambda page: (page[0] is not None, page[0] or 0)
    ):
        dedup_fields = (
            ("revisit", original_ids[payload])
            if len(payload) >= 100 and payload in original_ids
            else ("response", None)
        )
        rows[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *dedup_fields
        ] += 1
        original_ids.setdefault(payload, page_id)
    return rows


def test_crawl_conversion_matches_reference(spark, tmp_path):
    rng = random.Random(3)
    payloads = [
        b"",
        b"s" * 99,
        b"s" * 100,
        PAGE_BODY,
        HTTP_HEADER + PAGE_BODY,
        "é".encode() * 50,
    ]
    pages = [
        (page_id, rng.choice([*payloads, rng.randbytes(150)]))
        for page_id in rng.sample(range(-99, 99), 90)
    ]
    pages += [
        *pages[:12],
        (None, PAGE_BODY),
        (None, b""),
        (501, b"l" * 3_000_000),
        (500, b"l" * 3_000_000),
    ]
    (tmp_path / "arc").mkdir()
    for file_index in range(5):
        version_block, extra_fields = [
            (ARC_V1_RECORDS[0], ""),
            (ARC_V2_RECORDS[0], " 200 - - 0 new.arc"),
        ][file_index % 2]
        header = f"http://a.example/%s 192.0.2.1 19961104142103 text/html{extra_fields}"
        records = [
            version_block,
            *(
                record(header % page_id, HTTP_HEADER + payload)
                for page_id, payload in pages[file_index::5]
            ),
        ]
        (tmp_path / "arc" / f"{file_index}.arc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    converted_df = convert_crawl(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", id_in)
    assert count_row_tuples(converted_df, *converted_df.columns[:5]) == reference_rows(
        pages
    )
    assert len(count_row_tuples(converted_df, "record_id")) == len(pages)


def test_convert_crawl_rejects_corrupt_archive(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "cut.arc").write_bytes(b"".join(ARC_V1_RECORDS)[:-30])
    with pytest.raises(ValueError, match="cut.arc is damaged"):
        convert_crawl(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", id_in)


def test_empty_source_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert (
        convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).collect()
        == []
    )
    assert list_captures(spark, str(tmp_path / "warc")).collect() == []
