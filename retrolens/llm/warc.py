"""Write web pages as deduplicated, dictionary-compressed WARC archives, and read them back.

Tasks stream records directly to and from any file system that pyarrow supports. Only files listed in the
manifest belong to a collection. Spark commits the manifest from successful tasks, so orphaned files from failed
or retried tasks are never read.
"""

from __future__ import annotations

import datetime
import itertools
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count_if, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retrolens.functions.columns import column
from retrolens.llm.expressions import digest, text_or_empty
from retrolens.llm.frames import (
    salted_lookup_join,
    shuffles_released,
    with_group_aggregates,
)
from retrolens.llm.warc_format import (
    build_dictionary_frame,
    format_record,
    parse_record,
    payload_digest,
    read_frames,
    train_dictionary,
)
from retrolens.llm.words import iter_text_slices

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed in a URI in addition to letters, digits and "_.-~".
_URI_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_MANIFEST_SCHEMA = "archive string, records long, raw_bytes long, stored_bytes long"
_RECORDS_SCHEMA = (
    "archive string, offset long, length long, record_id string, record_type string, page_id string, url string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)
_BATCH_BYTES = 4 << 20
# Maps Hadoop URI schemes to their pyarrow equivalents where they differ.
_PYARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class ArchiveSettings:
    """Files roll over at ``archive_bytes``. Each trains its dictionary on its first ``training_bytes`` of records."""

    archive_bytes: int = 1 << 30
    dictionary_bytes: int = 112_640
    training_bytes: int = 4 << 20
    level: int = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    min_revisit_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to a new collection in ``folder`` and return its manifest, one row per ``archive``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes the
    response, and the others become revisit records without a payload. Null ids sort lowest, and the larger URL
    breaks ties. Fully identical rows produce identical records. Null HTML becomes an empty payload, a null URL
    becomes ``about:blank``, and invalid URI characters are percent-encoded. Other columns are ignored, and empty
    input produces no archives. Records are timestamped with ``captured_at``, which defaults to the current time.
    """
    spark = pages.sparkSession
    warc_date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty(html_column).cast("binary")
    page = struct(
        column(id_column).alias("id"), column(url_column).cast("string").alias("url")
    )
    payloads = pages.select(
        page.alias("page"), payload.alias("payload"), digest(payload).alias("digest")
    )
    aggregates = [
        F.max("page").alias("response"),
        count_if(F.length("payload") >= min_revisit_bytes).alias("copies"),
    ]
    with_responses = with_group_aggregates(
        payloads, "digest", "page", aggregates, "copies > 1", "left"
    ).drop("copies")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
        )
        records = (
            _build_record(row, warc_date)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        while training_records := _take_bytes(
            records, min(settings.training_bytes, settings.archive_bytes)
        ):
            yield pa.RecordBatch.from_pylist(
                [_write_archive(folder, training_records, records, settings)]
            )

    with shuffles_released(spark):
        with_responses.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``archive`` in a collection, with its ``records``, ``raw_bytes`` and ``stored_bytes``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record with its location, ids, type, URL, and payload digest, size and content.

    A revisit has the response's record id in ``refers_to``, and a null payload and payload size. A corrupt or
    truncated file, or a payload that does not match its digest, raises an error.
    """
    manifest = read_manifest(spark, folder).select("archive", "records")
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for entry in batch.to_pylist()
            for row in _read_archive(folder, **entry)
        )
        while chunk := _take_bytes(
            rows, _BATCH_BYTES, lambda row: row["length"] + (row["payload_bytes"] or 0)
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to their response to fill ``payload_bytes``, ``payload`` (if present) and ``response_page_id``.

    ``records`` is scanned more than once, so materialize it first.
    """
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = col("record_type") == "revisit"
    response = any_value(struct("page_id", *payload_columns)).alias("response")
    responses = (
        records.where(~is_revisit)
        .groupBy(col("record_id").alias("refers_to"))
        .agg(response)
    )
    revisits = salted_lookup_join(
        records.where(is_revisit), responses, "refers_to", "record_id", "left"
    )
    resolved_columns = {name: col(f"response.{name}") for name in payload_columns} | {
        "response_page_id": col("response.page_id")
    }
    return records.where(~is_revisit).unionByName(
        revisits.withColumns(resolved_columns).drop("response"), True
    )


def _build_record(row: dict, warc_date: str) -> bytes:
    page = row["page"]
    response = row["response"]
    payload = row["payload"]
    is_revisit = response not in (None, page)

    def build_record_id(target: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii([target['id'], target['url'], row['digest'], warc_date])).urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": None if page["id"] is None else quote(str(page["id"])),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(response)
        fields["WARC-Refers-To-Target-URI"] = _get_target_uri(response)
        fields["WARC-Refers-To-Date"] = warc_date
    return format_record(fields, b"" if is_revisit else payload, len(payload))


def _get_target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARACTERS)


def _take_bytes(items: Iterator, byte_budget: int, get_size: Callable = len) -> list:
    """Consume items up to and including the one that brings their total size to ``byte_budget``."""
    batch = []
    for item in items:
        batch.append(item)
        if (byte_budget := byte_budget - get_size(item)) <= 0:
            break
    return batch


def _write_archive(
    folder: str,
    training_records: list[bytes],
    remaining_records: Iterator[bytes],
    settings: ArchiveSettings,
) -> dict:
    """Write all ``training_records``, then ``remaining_records`` until the file is full. Return its manifest row."""
    dictionary = train_dictionary(
        training_records, settings.dictionary_bytes, settings.level
    )
    compressor = zstandard.ZstdCompressor(
        level=settings.level, dict_data=dictionary, write_checksum=True
    )
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    filename = (
        f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
    )
    record_count = 0
    raw_bytes = 0
    with filesystem.open_output_stream(
        f"{path}/{filename}", compression=None, buffer_size=1 << 20
    ) as stream:
        stored_bytes = stream.write(build_dictionary_frame(dictionary))
        for record_count, record in enumerate(
            itertools.chain(training_records, remaining_records), 1
        ):
            raw_bytes += len(record)
            stored_bytes += stream.write(compressor.compress(record))
            if stored_bytes >= settings.archive_bytes and record_count >= len(
                training_records
            ):
                break
    return {
        "archive": filename,
        "records": record_count,
        "raw_bytes": raw_bytes,
        "stored_bytes": stored_bytes,
    }


def _read_archive(folder: str, archive: str, records: int) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_stream(
        f"{path}/{archive}", compression=None, buffer_size=1 << 20
    ) as stream:
        for offset, length, record in read_frames(stream):
            records -= 1
            fields, payload = parse_record(record)
            expected_digest = fields["warc-payload-digest"].removeprefix("sha1:")
            is_revisit = fields["warc-type"] == "revisit"
            if not is_revisit and payload_digest(payload) != expected_digest:
                raise ValueError(
                    f"The payload at offset {offset} of {archive} does not match its digest."
                )
            yield {
                "archive": archive,
                "offset": offset,
                "length": length,
                "record_id": fields["warc-record-id"],
                "record_type": fields["warc-type"],
                "page_id": unquote(fields["page-id"]) if "page-id" in fields else None,
                "url": fields["warc-target-uri"],
                "refers_to": fields.get("warc-refers-to"),
                "payload_digest": expected_digest,
                "payload_bytes": None if is_revisit else len(payload),
                "payload": None if is_revisit else payload,
            }
    if records:
        raise ValueError(
            f"{archive} does not hold the number of records that the manifest lists."
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for ``folder``. Unlike URIs, Spark paths are not percent-encoded."""
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(), os.path.abspath(folder.removeprefix("file:"))
    scheme, location = folder.split("://", 1)
    return fs.FileSystem.from_uri(
        f"{_PYARROW_SCHEMES.get(scheme, scheme)}://{quote(location, safe='/:@')}"
    )
