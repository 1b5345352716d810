"""Read and write Zstandard-compressed web archives (``.warc.zst``).

An archive starts with a skippable frame containing its dictionary, followed by one frame per record. Tasks
stream their archives, so memory usage depends on the largest record rather than the file size.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.llm import warc_records
from tallylake.llm.corpus import read_table
from tallylake.operators.joins import lookup_join
from tallylake.runtime import folders
from tallylake.runtime.workspace import materialize, new_temp_path
from tallylake.sources import task_files

Item = TypeVar("Item")

SUFFIX = ".warc.zst"

_RECORD_SCHEMA = """
    path string, offset bigint, length bigint, error string, record_type string, record_id string, url string,
    headers map<string, string>, payload_bytes bigint, payload_digest string
"""
_BATCH_BYTES = 4 << 20
_TRAINING_BYTES = 1 << 20
_BUFFER_BYTES = 1 << 20
_ROW_BYTES = 1 << 10
# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all archives under a folder into one row per record, using one task per archive.

    Each row has the frame's ``path``, ``offset`` and ``length``, the record's ``record_type``, ``record_id``,
    ``url`` and ``headers`` (keyed by lowercase name), ``payload_bytes``, the base32 SHA-1 ``payload_digest`` and,
    if ``payloads`` is true, the ``payload``. A corrupt record produces a row with an ``error`` instead of the
    record's fields and does not affect other records. A folder without archives produces no rows.
    """
    schema = StructType.fromDDL(
        _RECORD_SCHEMA + (", payload binary" if payloads else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_system, location = task_files.resolve_arrow_path(path)
            with io.BufferedReader(
                file_system.open_input_file(location), _BUFFER_BYTES
            ) as file:
                rows = (
                    {"path": path, **record}
                    for record in warc_records.read_records(file)
                )
                sized_rows = (
                    (row, _ROW_BYTES + len(row.get("payload") or b"")) for row in rows
                )
                while batch := _take_bytes(sized_rows, _BATCH_BYTES):
                    yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    archives = reader.load(folder).select("path")
    return archives.repartitionByRange(
        max(len(archives.inputFiles()), 1), "path"
    ).mapInArrow(read_partition, schema)


def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_from: int | None = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``. Return each archive's ``path`` and ``records``.

    Identical payloads of at least ``revisit_from`` bytes are deduplicated: the page with the smallest ID becomes a
    response record and the others become revisit records. None disables deduplication. The IDs are stored in the
    ``Page-ID`` and ``Refers-To-Page-ID`` headers. Null html becomes an empty payload, and a null or empty URL
    becomes ``about:blank``. A row without an ID is always a response, and duplicate rows produce duplicate
    records. The folder must not already contain data.
    """
    spark = pages.sparkSession
    folder = folders.qualify_path(spark, folder)
    if folders.find_data_file(spark, folder):
        raise FileExistsError(f"{folder} already holds data.")
    folders.make_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(page, date) for batch in batches for page in batch.to_pylist()
        )
        if samples := _take_bytes(
            ((record, len(record)) for record in records), _TRAINING_BYTES
        ):
            name = f"part-{TaskContext.get().partitionId():05}{SUFFIX}"
            count = _write_archive(folder, name, samples, records, level)
            yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [count]})

    files = materialize(
        _with_originals(pages, revisit_from).mapInArrow(
            write_partition, "path string, records bigint"
        )
    )
    folders.touch(spark, f"{folder}/_SUCCESS")
    return files


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC. Return each page's payload size and digest, and the page it revisits."""
    folder = new_temp_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    records = read_warc(spark, folder, payloads=False)
    validated = records.where(
        F.assert_true(F.col("error").isNull(), F.col("error")).isNull()
    )
    page_id, refers_to = (
        F.col("headers")[name].cast("bigint")
        for name in ("page-id", "refers-to-page-id")
    )
    return validated.select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def _with_originals(pages: DataFrame, revisit_from: int | None) -> DataFrame:
    """Add the ``payload``, its SHA-256 as ``content`` and, for duplicates, the lowest-ID page as ``original``."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("binary"),
        payload.alias("payload"),
    )
    df = df.withColumn("content", F.sha2("payload", 256))
    eligible = df.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= F.lit(revisit_from))
    )
    original = F.min(F.struct("page_id", "url")).alias("original")
    duplicates = (
        eligible.groupBy("content")
        .agg(original, F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    return lookup_join(df, materialize(duplicates.drop("pages")), ["content"], "left")


def _build_record(page: dict, date: str) -> bytes:
    def make_record_id(capture: dict) -> str:
        name = f"{_encode_target_uri(capture['url'])} {capture['page_id']} {page['content']} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    original = page["original"]
    http_head = _HTTP_HEAD % len(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{warc_records.base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original is None or page["page_id"] in (None, original["page_id"]):
        return warc_records.format_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return warc_records.format_record(headers | revisit_headers, http_head)


def _encode_target_uri(url: bytes | None) -> str:
    """Percent-encode spaces, line breaks and other URL characters that are not allowed in a header."""
    return quote(url or b"about:blank", safe=_URL_PUNCTUATION)


def _write_archive(
    folder: str, name: str, samples: list[bytes], remaining: Iterable[bytes], level: int
) -> int:
    """Write to a temporary file and rename it on completion, so a retried task leaves one complete archive."""
    file_system, location = task_files.resolve_arrow_path(folder)
    temp_path = f"{location}/.{name}.{uuid.uuid4().hex}"
    dictionary_frame, compressor = warc_records.start_archive(samples, level)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        file.write(dictionary_frame)
        for count, record in enumerate(chain(samples, remaining), start=1):
            file.write(compressor.compress(record))
    file_system.move(temp_path, f"{location}/{name}")
    return count


def _take_bytes(sized_items: Iterator[tuple[Item, int]], limit: int) -> list[Item]:
    """Consume and return items until their total size reaches the limit."""
    batch = []
    for item, size in sized_items:
        batch.append(item)
        if (limit := limit - size) <= 0:
            break
    return batch
