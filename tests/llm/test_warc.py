"""Round-trip tests for dictionary-compressed WARC archives. All pages are synthetic."""

import base64
import datetime
import hashlib
import struct
from types import SimpleNamespace

import pandas as pd
import pytest
import zstandard

from retrolens.functions.columns import create_local_df
from retrolens.llm import queries, warc
from retrolens.llm.warc import ArchiveSettings
from tests.llm.corpus import LONG_TEXT, random_text
from tests.support import assert_rows

SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"


def make_templated_pages(spark, num_pages):
    pages = [
        (
            n,
            f"http://example.com/{n}",
            f"<nav>{random_text(0, 150)}</nav>{random_text(n, 20)}",
        )
        for n in range(num_pages)
    ]
    return create_local_df(spark, pages, SCHEMA).coalesce(1)


def sha1_base32(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.mark.parametrize("min_revisit_bytes, empty_refers_to", [(0, "5"), (1, None)])
def test_edge_case_pages_round_trip(
    spark, tmp_path, min_revisit_bytes, empty_refers_to
):
    expected_by_page = {
        (1, "http://example.com/a b\r\nX: é", EDGE_CASE_PAYLOAD): (
            "http://example.com/a%20b%0D%0AX:%20%C3%A9",
            "10",
        ),
        (10, "http://example.com/10", EDGE_CASE_PAYLOAD): (
            "http://example.com/10",
            None,
        ),
        (None, None, EDGE_CASE_PAYLOAD): ("about:blank", "10"),
        (4, "", None): ("about:blank", empty_refers_to),
        (5, "u", ""): ("u", None),
        (-6, "u", LONG_TEXT): ("u", None),
    }
    rows = [*expected_by_page, (10, "http://example.com/10", EDGE_CASE_PAYLOAD)]
    output_dir = f"file:{tmp_path}/a collection"
    pages_df = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload"
    )
    warc.write_archives(pages_df, output_dir, min_revisit_bytes=min_revisit_bytes)
    records_df = warc.resolve_revisits(warc.read_archives(spark, output_dir))
    expected = []
    for row in rows:
        (url, response_page_id), html = expected_by_page[row], row[2] or ""
        record_type = "revisit" if response_page_id else "response"
        expected.append(
            (
                row[0] and str(row[0]),
                url,
                record_type,
                response_page_id,
                sha1_base32(html),
                html,
            )
        )
    columns = (
        "page_id",
        "url",
        "record_type",
        "response_page_id",
        "payload_digest",
        "string(payload)",
    )
    assert_rows(records_df.selectExpr(*columns), expected)


def test_record_frame_decompresses_independently_with_embedded_dictionary(
    spark, tmp_path
):
    captured_at = datetime.datetime(2024, 5, 6, tzinfo=datetime.timezone.utc)
    manifest_pdf = warc.write_archives(
        make_templated_pages(spark, 300), str(tmp_path), captured_at=captured_at
    ).toPandas()
    location = warc.read_archives(spark, str(tmp_path)).where("page_id = 77").first()
    content = (tmp_path / location.archive).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + dictionary_size])
    )
    frame = content[location.offset : location.offset + location.length]
    record = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(
        frame, allow_extra_data=False
    )

    assert (
        magic == 0x184D2A5D
        and zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() > 0
    )
    assert (
        record.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2024-05-06T00:00:00Z\r\n" in record
    )
    assert record.endswith(f"{random_text(77, 20)}\r\n\r\n".encode())
    assert (
        manifest_pdf.records.sum() == 300
        and manifest_pdf.stored_bytes.sum()
        < 0.5 * 300 * len(zstandard.compress(record))
    )


def test_archive_rolls_over_at_size_limit(spark, tmp_path):
    manifest_df = warc.write_archives(
        make_templated_pages(spark, 60),
        str(tmp_path),
        ArchiveSettings(archive_bytes=3000),
    )
    (tmp_path / "pages-of-a-lost-task.warc.zst").write_bytes(b"made up for the test")
    assert manifest_df.count() > 3
    assert_rows(
        warc.read_archives(spark, str(tmp_path)).select("page_id"),
        [(str(n),) for n in range(60)],
    )


def test_truncated_archive_raises(spark, tmp_path):
    archive_path = (
        tmp_path
        / warc.write_archives(make_templated_pages(spark, 1), str(tmp_path))
        .first()
        .archive
    )
    # Deliberately truncate the file to simulate corruption.
    archive_path.write_bytes(archive_path.read_bytes()[:-5])
    with pytest.raises(Exception, match="ends inside the record"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives_and_overwrite_raises(spark, tmp_path):
    assert (
        warc.write_archives(make_templated_pages(spark, 0), str(tmp_path)).collect()
        == []
    )
    assert warc.read_archives(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        warc.write_archives(make_templated_pages(spark, 1), str(tmp_path))


def test_archived_pages_query_returns_payload_sizes_and_digests(spark, small):
    pages_pdf = pd.read_parquet(f"{small}/pages.parquet")
    expected = [
        (row.page_id, len(row.html.encode()), sha1_base32(row.html), "response", None)
        for row in pages_pdf.itertuples()
    ]
    assert_rows(queries.archived_pages(spark, small), expected)


@pytest.mark.parametrize(
    "folder, uri",
    [
        ("s3a://crawls/May 1", "s3://crawls/May%201"),
        ("hdfs://node:8020/5%", "hdfs://node:8020/5%25"),
    ],
)
def test_converts_spark_path_to_pyarrow_uri(monkeypatch, folder, uri):
    monkeypatch.setattr(warc.fs, "FileSystem", SimpleNamespace(from_uri=str))
    assert warc._resolve_filesystem(folder) == uri
