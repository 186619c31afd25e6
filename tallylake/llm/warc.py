"""Write pages as WARC files, normalise their compression, and read records through an index.

A WARC file compressed as a single gzip stream is not splittable, so only one task can read it.
`normalise_archives` streams such a file once, recompresses each record as its own gzip member and
lists the members in a sidecar index. Any range of records can then be read independently.

Tasks read and write the files directly, so all paths must be on storage shared by the executors.
A file is renamed to its final path only when complete. Each job returns a materialized manifest of
the files from successful task attempts; read archives through it, not by listing a folder.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.corpus import workspace
from tallylake.llm.tasks import Columns, map_partitions
from tallylake.operators.joins import KeySource, join_lookup
from tallylake.session import shuffle_partitions
from tallylake.sources.files import Folder, materialize
from tallylake.sources.listing import resolve_filesystem

ARCHIVE_BYTES = 2**30
RANGE_BYTES = 4 * 2**20
BUFFER_BYTES = 2**20
ROWS_PER_BATCH = 256
GZIP_WBITS = 16 + zlib.MAX_WBITS

# WARC 1.1 format constants, and the HTTP header stored with each page.
VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

INDEX_SUFFIX = ".idx"
# Index lines are tab-separated: the gzip member's offset and length, followed by these fields.
INDEXED_FIELDS = ("warc-type", "warc-record-id", "warc-target-uri")
RECORD_SCHEMA = (
    "archive string, offset bigint, headers map<string, string>, payload binary"
)


class CorruptArchiveError(ValueError):
    """Raised when part of an archive cannot be parsed as a WARC record."""


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per row (`page_id`, `url`, `html`) and return the `archive` paths.

    Each file is a single gzip stream of about `archive_bytes` uncompressed. Identical payloads of
    at least `revisit_bytes` are deduplicated: the page with the largest id is written as a response
    record and the rest as revisit records. Rows tied for that id are all responses, and null ids
    sort lowest. Null html is written as an empty payload, the header for a null id or url is
    omitted, and other columns are ignored.
    """
    spark = pages.sparkSession
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "url",
        "binary(coalesce(string(html), '')) AS payload",
    ).selectExpr("*", "sha1(payload) AS digest", "length(payload) AS size")
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_pages, _create_folder(spark, folder), date, archive_bytes, level
    )
    with workspace(spark) as scratch:
        digests = scratch.materialize(payloads.drop("payload"))
        originals = scratch.materialize(
            digests.filter(F.col("size") >= revisit_bytes)
            .groupBy("digest")
            .agg(
                F.max(F.struct("page_id", "url")).alias("original"),
                F.count("*").alias("copies"),
            )
            .filter("copies > 1")
            .drop("copies")
        )
        records = join_lookup(payloads, originals, "digest", KeySource(digests))
        return materialize(map_partitions(records, write, "archive string"))


def normalise_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite each distinct `archive` into `folder` with one gzip member per record and an index.

    Input files may be single-member gzip, multi-member gzip or uncompressed, and are not modified.
    The result has the `source` path, the new `archive` path, the number of `records` and an
    `error`. For a truncated or corrupt file, records before the failure are kept and `error`
    describes it. Each task holds one record in memory at a time.
    """
    spark = archives.sparkSession
    rewrite = partial(_normalise_files, _create_folder(spark, folder), level)
    schema = "source string, archive string, records bigint, error string"
    return materialize(map_partitions(_repartition_archives(archives), rewrite, schema))


def read_records(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read normalised archives in parallel, using their indexes to split them into byte ranges.

    Keys in `headers` are lowercase. For an HTTP message, `payload` is the message body.
    """
    schema = "archive string, offset bigint, lengths array<bigint>"
    ranges = map_partitions(
        _repartition_archives(archives), partial(_index_ranges, range_bytes), schema
    )
    num_partitions = shuffle_partitions(archives.sparkSession)
    return map_partitions(
        ranges.repartition(num_partitions, "archive", "offset"),
        _read_ranges,
        RECORD_SCHEMA,
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return each page's `payload_bytes`, `payload_digest`, `record_type` and `refers_to` page id.

    Size and digest are computed from the stored payload; a revisit uses its referenced response's.
    """
    page_records = materialize(
        records.selectExpr(
            "try_cast(headers['warc-page-id'] AS bigint) AS page_id",
            "bigint(length(payload)) AS size",
            "sha1(payload) AS digest",
            "headers['warc-type'] AS record_type",
            "headers['warc-record-id'] AS record_id",
            "headers['warc-refers-to'] AS original_id",
        ).filter("record_type IN ('response', 'revisit')")
    )
    responses = (
        page_records.filter("record_type = 'response'")
        .groupBy(F.col("record_id").alias("original_id"))
        .agg(F.max(F.struct("page_id", "size", "digest")).alias("original"))
    )
    return join_lookup(page_records, responses, "original_id").selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.size, size) AS payload_bytes",
        "if(record_type = 'revisit', original.digest, digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def _create_folder(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    folder.create()
    return folder.absolute


def _repartition_archives(archives: DataFrame) -> DataFrame:
    """Spread the distinct paths across partitions; data this small would otherwise get one task."""
    paths = archives.select("archive").dropna()
    return paths.repartition(
        shuffle_partitions(archives.sparkSession), "archive"
    ).distinct()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def _open(uri: str) -> io.BufferedReader:
    fs, path = resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_stream(path, compression=None), BUFFER_BYTES)


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Yield a hidden temporary file unique to this attempt, and rename it to `uri` on success."""
    fs, path = resolve_filesystem(uri)
    temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as file:
        yield file
    fs.move(temp_path, path)


def _write_pages(
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    records = (_serialize_page(page, date) for page in _rows(batches))
    for first in records:
        archive = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
        with (
            _atomic_write(archive) as file,
            gzip.GzipFile("", "wb", level, file, 0) as stream,
        ):
            bytes_written = 0
            for record in chain([first], records):
                bytes_written += stream.write(record)
                if bytes_written >= archive_bytes:
                    break
        yield {"archive": [archive]}


def _serialize_page(page: Mapping, date: str) -> bytes:
    original = page["original"] or page
    is_revisit = original["page_id"] != page["page_id"]
    block = HTTP_HEADER_TEMPLATE % page["size"] + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, page["digest"])
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([VERSION_LINE, header.encode(), b"\r\n", block, RECORD_END])


def _record_id(page: Mapping, digest: str) -> str:
    """Build a deterministic record id, so that a revisit in another task can reference it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((page['page_id'], page['url'], digest))).urn}>"


def _target_uri(page: Mapping) -> str | None:
    return page["url"] and quote(page["url"], safe=punctuation)


def _normalise_files(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row in _rows(batches):
        source = row["archive"]
        name = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
        archive = f"{folder}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
        offset, record_count, error = 0, 0, None
        with (
            _open(source) as source_file,
            _atomic_write(archive + INDEX_SUFFIX) as index_file,
            _atomic_write(archive) as archive_file,
        ):
            is_gzipped = source_file.peek(2).startswith(b"\x1f\x8b")
            stream = gzip.GzipFile(fileobj=source_file) if is_gzipped else source_file
            try:
                for fields, member in _iter_gzip_members(stream, level):
                    values = (
                        fields.get(name, "").replace("\t", " ")
                        for name in INDEXED_FIELDS
                    )
                    line = "\t".join([str(offset), str(len(member)), *values])
                    index_file.write(f"{line}\n".encode())
                    offset, record_count = (
                        offset + archive_file.write(member),
                        record_count + 1,
                    )
            except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                error = str(exc)
        yield {
            "source": [source],
            "archive": [archive],
            "records": [record_count],
            "error": [error],
        }


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and gzip member. Only `Content-Length` delimits records."""
    while header := _read_header(stream):
        fields = _parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no length")
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        member_parts = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, BUFFER_BYTES))):
                raise CorruptArchiveError("the archive ends inside a record")
            member_parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*member_parts, compressor.compress(RECORD_END), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, skipping leading blank lines. Return empty bytes at EOF."""
    while (header := stream.readline(BUFFER_BYTES)).isspace():
        pass
    if not header:
        return header
    if not header.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not start with its version")
    while len(header) < BUFFER_BYTES and (line := stream.readline(BUFFER_BYTES)):
        header += line
        if line in (b"\r\n", b"\n"):
            return header
    raise CorruptArchiveError("the head of a record does not end")


def _parse_header_fields(header: bytes) -> dict[str, str]:
    text = header.decode(errors="replace").replace("\r\n", "\n")
    lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]
    pairs = (line.partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _index_ranges(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row in _rows(batches):
        with _open(row["archive"] + INDEX_SUFFIX) as index_file:
            members = (tuple(map(int, line.split(b"\t", 2)[:2])) for line in index_file)
            for _, range_members in groupby(
                members, lambda member: member[0] // range_bytes
            ):
                offsets, lengths = zip(*range_members)
                yield {
                    "archive": [row["archive"]],
                    "offset": offsets[:1],
                    "lengths": [lengths],
                }


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield records in size-limited batches, since a range can decompress to 1000x its size."""
    records = chain.from_iterable(_read_range(**row) for row in _rows(batches))
    for first in records:
        batch, batch_bytes = [], 0
        for record, record_bytes in chain([first], records):
            batch.append(record)
            batch_bytes += record_bytes
            if batch_bytes >= RANGE_BYTES:
                break
        yield {name: [record[name] for record in batch] for name in batch[0]}


def _read_range(
    archive: str, offset: int, lengths: list[int]
) -> Iterator[tuple[dict, int]]:
    """Read consecutive gzip members and yield each record with its decompressed size."""
    fs, path = resolve_filesystem(archive)
    with fs.open_input_file(path) as file:
        members = io.BytesIO(file.read_at(sum(lengths), offset))
    for length in lengths:
        stream = io.BytesIO(zlib.decompress(members.read(length), GZIP_WBITS))
        fields = _parse_header_fields(_read_header(stream))
        block = stream.read(int(fields["content-length"]))
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if is_http else block
        record = {
            "archive": archive,
            "offset": offset,
            "headers": fields,
            "payload": payload,
        }
        yield record, stream.tell()
        offset += length
