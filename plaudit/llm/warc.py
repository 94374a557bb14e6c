"""Read and write indexed WARC 1.1 archives.

Tasks write archives in parallel, with one gzip member per record, and emit each record's file, offset, length, URL
and digest. This index is stored as a Parquet table, so records can be selected with any filter or join. Reads sort
the selected byte ranges and coalesce nearby ones into a single request; the rest of the archive is never read.

The index also acts as the manifest. Orphan files from failed tasks are not listed, so they are never read.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lag,
    lit,
    make_valid_utf8,
    sha1,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaudit.cluster import checkpoint
from plaudit.llm.scaling import look_up, get_shuffle_partitions
from plaudit.operators.lookups import join_skewed
from plaudit.sources.folders import Folder

INDEX_SCHEMA = "page_id long, url string, record_type string, payload_digest string, file string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)
MAX_FILE_BYTES = 1024**3
# A request covers records that start in the same READ_RANGE_BYTES bucket and are at most MAX_GAP_BYTES apart.
READ_RANGE_BYTES = 4 * 1024**2
MAX_GAP_BYTES = 64 * 1024
ROWS_PER_BATCH = 256
CHUNK_BYTES = 32 * 1024
GZIP_WBITS = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 4
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row and return the index. Executors need access to the folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is written as the response and
    the rest as revisits. Null html becomes an empty payload. A null url or id omits its header, and a null id ranks
    lowest. Spaces and control characters in a url are percent-encoded in the archive but not in the index. Duplicate
    rows each get a record. Extra columns are ignored, and empty input gives an empty index.
    """
    spark = pages.sparkSession
    folder = Folder(pages.sparkSession, archive_dir)
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    hashed = pages.select(
        col("page_id").cast("long"), make_valid_utf8("url").alias("url"), payload
    )
    hashed = hashed.withColumn("digest", unhex(sha1("payload")))
    by_digest = hashed.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = (
        by_digest.agg(F.max("page_id").alias("response_id"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    rows = join_skewed(hashed, checkpoint(duplicates), ["digest"], "left")
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder.write_table(
        "index",
        _map_partitions(
            rows,
            partial(_write_partition, folder.uri("archives"), date, max_file_bytes),
            INDEX_SCHEMA,
        ),
    )
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive index, resolving ``file`` to a full URI."""
    folder = Folder(spark, archive_dir)
    return folder.read_table("index", INDEX_SCHEMA).withColumn(
        "file", concat(lit(folder.uri("archives") + "/"), "file")
    )


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index the responses and revisits of existing ``.warc.gz`` files, such as crawler output, streaming each once.

    Save the result to avoid rescanning the files on later reads. A corrupt file fails the job.
    """
    files = spark.read.load(path, format="binaryFile", pathGlobFilter="*.warc.gz")
    return _map_partitions(
        files.select(col("_metadata.file_path").alias("file")),
        _index_partition,
        INDEX_SCHEMA,
    )


def read_records(
    index_rows: DataFrame, max_gap_bytes: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read the records for the given index rows. All values come from the archives; a corrupt record fails the job.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. For a revisit, ``payload`` is null and
    ``refers_to`` holds the page id of the response.
    """
    return _map_partitions(
        coalesce_byte_ranges(index_rows, max_gap_bytes), _read_ranges, RECORD_SCHEMA
    )


def read_pages(index_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the given index rows, reading each distinct payload only once."""
    requested = index_rows.select("page_id", "url", "payload_digest", "offset")
    responses = index.where("record_type = 'response'").dropDuplicates(
        ["payload_digest"]
    )
    matched_responses = responses.join(
        requested.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    payloads = read_records(matched_responses).select(
        "payload_digest", col("payload").cast("string").alias("html")
    )
    return look_up(requested, payloads, "payload_digest", spread_by="offset").select(
        "page_id", "url", "html"
    )


def coalesce_byte_ranges(
    index_rows: DataFrame, max_gap_bytes: int = MAX_GAP_BYTES
) -> DataFrame:
    """Return one row per range request, with its ``file`` and the sorted ``records`` (offset, length) it covers."""
    bucketed = index_rows.selectExpr(
        "file", "offset", "length", f"offset div {READ_RANGE_BYTES} AS stretch"
    )
    offset_window = Window.partitionBy("file", "stretch").orderBy("offset")
    gap = col("offset") - lag(col("offset") + col("length")).over(offset_window)
    return (
        bucketed.repartition(
            get_shuffle_partitions(index_rows.sparkSession), "file", "stretch"
        )
        .withColumn("is_apart", gap > max_gap_bytes)
        .withColumn("request", count_if("is_apart").over(offset_window))
        .groupBy("file", "stretch", "request")
        .agg(sort_array(collect_list(struct("offset", "length"))).alias("records"))
        .select("file", "records")
    )


def _map_partitions(df: DataFrame, partition_fn, schema: str) -> DataFrame:
    """Apply a generator function to each partition's rows as dicts, streaming in small batches to limit memory use."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for results in batched(partition_fn(rows), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_partition(
    folder_uri: str, date: str, max_file_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    fs, folder = _resolve_filesystem(folder_uri)
    for first_page in pages:
        fs.create_dir(folder)
        file_id = uuid.uuid4()
        name = f"{file_id.hex}.warc.gz"
        info = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{file_id.urn}>",
            "WARC-Date": date,
            "WARC-Filename": name,
        }
        with fs.open_output_stream(
            f"{folder}/{name}", compression=None, buffer_size=READ_RANGE_BYTES
        ) as archive:
            offset = archive.write(
                _build_gzip_member(
                    info, "application/warc-fields", b"software: plaudit\r\n"
                )
            )
            for page in chain([first_page], pages):
                entry, member = _build_record(page, date)
                yield entry | {
                    "file": name,
                    "offset": offset,
                    "length": archive.write(member),
                }
                offset += len(member)
                if offset >= max_file_bytes:
                    break


def _build_record(page: dict, date: str) -> tuple[dict, bytes]:
    page_id = page["page_id"]
    response_id = page["response_id"]
    url = page["url"]
    payload = page["payload"]
    digest = base64.b32encode(page["digest"]).decode()
    is_revisit = response_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(response_id, digest, date)
        headers["WARC-Refers-To-Page-ID"] = response_id
    http = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    entry = {
        "page_id": page_id,
        "url": url,
        "record_type": headers["WARC-Type"],
        "payload_digest": digest,
    }
    return entry, _build_gzip_member(
        headers,
        "application/http; msgtype=response",
        http if is_revisit else http + payload,
    )


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def _build_gzip_member(headers: dict, content_type: str, block: bytes) -> bytes:
    fields = headers | {"Content-Type": content_type, "Content-Length": len(block)}
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, COMPRESSION_LEVEL, GZIP_WBITS
    )


def _read_ranges(requests: Iterable[dict]) -> Iterator[dict]:
    for request in requests:
        fs, path = _resolve_filesystem(request["file"])
        spans = [
            (record["offset"], record["offset"] + record["length"])
            for record in request["records"]
        ]
        base_offset = spans[0][0]
        with fs.open_input_file(path) as archive:
            buffer = archive.read_at(spans[-1][1] - base_offset, base_offset)
        for start, end in spans:
            with _raise_on_corrupt_record(request["file"], start):
                yield _parse_record(
                    zlib.decompress(
                        buffer[start - base_offset : end - base_offset], GZIP_WBITS
                    )
                )


def _index_partition(archives: Iterable[dict]) -> Iterator[dict]:
    for archive in archives:
        fs, path = _resolve_filesystem(archive["file"])
        with fs.open_input_stream(
            path, compression=None, buffer_size=READ_RANGE_BYTES
        ) as stream:
            offset, buffer = 0, b""
            while buffer := buffer or stream.read(CHUNK_BYTES):
                with _raise_on_corrupt_record(archive["file"], offset):
                    record, length, buffer = _read_gzip_member(stream, buffer)
                    if _split_headers_and_body(record)[0]["warc-type"] in (
                        "response",
                        "revisit",
                    ):
                        yield _parse_record(record) | archive | {
                            "offset": offset,
                            "length": length,
                        }
                offset += length


def _read_gzip_member(stream: pa.NativeFile, buffer: bytes) -> tuple[bytes, int, bytes]:
    """Decompress the gzip member starting in ``buffer``. Return its data, compressed length and any leftover bytes."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    parts = [decompressor.decompress(buffer)]
    length = len(buffer)
    while not decompressor.eof:
        if not (chunk := stream.read(CHUNK_BYTES)):
            raise ValueError("the file ends within it")
        parts.append(decompressor.decompress(chunk))
        length += len(chunk)
    return (
        b"".join(parts),
        length - len(decompressor.unused_data),
        decompressor.unused_data,
    )


@contextmanager
def _raise_on_corrupt_record(file: str, offset: int) -> Iterator[None]:
    try:
        yield
    except (zlib.error, KeyError, ValueError) as error:
        raise OSError(f"Damaged record at byte {offset} of {file}: {error}") from error


def _parse_record(record: bytes) -> dict:
    headers, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["content-length"])]
    )
    declared_digest = headers.get("warc-payload-digest", "")
    if headers["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = declared_digest.removeprefix("sha1:")
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if (
        re.fullmatch("sha1:[A-Z2-7]{32}", declared_digest)
        and declared_digest != f"sha1:{digest}"
    ):
        raise ValueError("the payload does not match its digest")
    return {
        "page_id": _parse_optional_int(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "refers_to": _parse_optional_int(headers.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_optional_int(header: str | None) -> int | None:
    return int(header) if header else None


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" ") for name, _, value in fields}, body
