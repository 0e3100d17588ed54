"""Test WARC round trips and parsing of payloads that resemble records. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib

import pytest

from eventworks.llm import warc, warc_records
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(block, length=None):
    length = len(block) if length is None else length
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n line\r\nContent-Length: %d\r\n\r\n"
        % length
    )
    return header + block + b"\r\n\r\n"


def content(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(pages_df, output_dir, split_bytes=warc.SPLIT_BYTES, **options):
    warc.write_archives(pages_df, output_dir, **options)
    return warc.index_captures(
        warc.read_archives(pages_df.sparkSession, output_dir, split_bytes)
    )


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_and_revisits_round_trip(spark, as_if_huge, tmp_path, compress):
    embedded_records = (record(b"quoted") * 40).decode()
    long_page = random_text("page", 30_000)
    originals = [
        (1, "http://a/é b\r\nWARC-Type: x", "ü"),
        (2, None, None),
        (3, "", embedded_records),
        (4, "u", long_page),
    ]
    originals += [(None, "u", "nameless"), (1, "http://a/é b\r\nWARC-Type: x", "ü")]
    revisits = [
        (5, "u", "", 2),
        (None, "u", "ü", 1),
        *((page_id, "u", "ü", 1) for page_id in range(10, 200)),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, originals + [row[:3] for row in revisits])
    ).repartition(3)
    captures_df = round_trip(
        pages_df, tmp_path / "an archive 100%", 3_000, compress=compress
    )

    expected = [
        (page_id, "response", None, *content(html)) for page_id, _, html in originals
    ]
    expected += [
        (page_id, "revisit", original_id, *content(html))
        for page_id, _, html, original_id in revisits
    ]
    assert_same_rows(captures_df.drop("path", "offset", "url"), expected)
    urls = {url for (url,) in collect_rows(captures_df.select("url"))}
    assert urls == {"http://a/%C3%A9%20b%0D%0AWARC-Type:%20x", "about:blank", "u"}


def test_small_payloads_are_not_deduplicated_and_output_is_standard_gzip(
    spark, tmp_path
):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    ).coalesce(1)
    manifest = warc.write_archives(pages_df, tmp_path / "out", min_revisit_bytes=3)
    (file,) = (tmp_path / "out").iterdir()
    assert collect_rows(manifest) == [(file.name, 4, file.stat().st_size)]
    decompressed = gzip.decompress(file.read_bytes())
    assert (
        decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n"),
        decompressed.count(b"\r\n\r\nabc\r\n\r\n"),
    ) == (3, 1)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, tmp_path / "out")


@pytest.mark.parametrize("split_bytes", [7, 200, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    inner = record(b"inner")
    # Cover embedded records that are consecutive, end exactly where the outer record does, or extend past EOF.
    blocks = [
        b"",
        inner * 5,
        b"x" + inner[:-4],
        record(b"", 10**15),
        b"WARC/WARC/1.0\r\n",
        gzip.compress(inner) * 3,
    ]
    archives = {
        "a.warc": map(record, blocks),
        "b.warc.gz": (gzip.compress(record(block), 0) for block in blocks),
    }
    expected = []
    for name, records in archives.items():
        with (tmp_path / name).open("wb") as file:
            for block, encoded in zip(blocks, records):
                expected.append(
                    (f"file:{tmp_path}/{name}", file.tell(), "folded line", block)
                )
                file.write(encoded)
    (tmp_path / "empty.warc").touch()
    records_df = warc.read_archives(spark, tmp_path, split_bytes)
    assert_same_rows(
        records_df.select("path", "offset", "fields.note", "payload"), expected
    )


@pytest.mark.parametrize("compress", [True, False])
def test_truncated_record_raises_error_with_offset(spark, tmp_path, compress):
    encoded = warc_records.encode({"WARC-Type": "resource"}, b"some payload", compress)
    (tmp_path / f"cut.warc{'.gz' * compress}").write_bytes(
        encoded + encoded[:-9] + encoded
    )
    with pytest.raises(ValueError, match=f"at offset {len(encoded)}$"):
        warc.read_archives(spark, tmp_path, 50)


def test_handles_empty_input(spark, tmp_path):
    assert (
        collect_rows(round_trip(create_df(spark, PAGES_SCHEMA, []), tmp_path / "out"))
        == []
    )
