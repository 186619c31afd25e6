"""Tests for writing, normalising and reading WARC archives. All pages and errors are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallylake.llm import queries, warc
from tests.llm.corpora import sort_null_safe, generate_text, with_conflicting_columns
from tests.samples import make_df, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def expected_pages(rows: list[tuple]) -> list[tuple]:
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (i for i, _, other_html in rows if other_html == html and i is not None),
            default=None,
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    return sort_null_safe(expected)


def record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_edge_case_pages_round_trip(without_broadcasts, tmp_path):
    fake_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 40
    htmls = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        fake_headers,
        generate_text(400_000, 1),
    ]
    rows = [
        (n, f"https://example.org/{n} é\r\nWARC-Type: x", html)
        for n, html in enumerate(htmls)
    ]
    rows += [rows[2], rows[6], (-1, None, htmls[7])]
    rows += [(None, None, "é" * 500), (None, "", "y" * 1000)]
    pages = with_conflicting_columns(make_df(without_broadcasts, PAGES_SCHEMA, rows))
    archives = warc.write_archives(
        pages, str(tmp_path / "whole files"), archive_bytes=3000
    )
    records = warc.read_records(
        warc.normalise_archives(archives, str(tmp_path / "indexed")), range_bytes=500
    )
    assert sort_null_safe(
        collect_tuples(warc.describe_pages(records))
    ) == expected_pages(rows)
    payloads = {payload.decode() for (payload,) in collect_tuples(records, "payload")}
    assert payloads == {html or "" for _, _, html in rows}


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [record(n, generate_text(n * 400, n).encode()) for n in range(30)]
    warc_bytes = b"".join(records)
    files = {
        "whole.warc.gz": gzip.compress(warc_bytes),
        "halves.warc.gz": gzip.compress(warc_bytes[:5000])
        + gzip.compress(warc_bytes[5000:]),
        "plain.warc": warc_bytes,
        "empty.warc.gz": b"",
        "cut.warc.gz": gzip.compress(warc_bytes)[:-2000],
        "garbled.warc": b"".join(records[:3]) + b"not a record\r\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    paths = make_df(
        spark, "archive string", [(None,), *zip(map(str, tmp_path.iterdir()))] * 2
    )
    report = {}
    for source, archive, count, error in collect_tuples(
        warc.normalise_archives(paths, str(tmp_path / "out"))
    ):
        report[Path(source).name] = count, error is not None
        path = archive.removeprefix("file:")
        members, lines = (
            Path(path).read_bytes(),
            Path(f"{path}.idx").read_text().splitlines(),
        )
        index = [
            (int(offset), int(size), record_id)
            for offset, size, _, record_id in map(str.split, lines)
        ]
        decompressed = [
            gzip.decompress(members[offset : offset + size])
            for offset, size, _ in index
        ]
        assert decompressed == records[:count]
        assert [record_id for *_, record_id in index] == [
            f"<urn:test:{n}>" for n in range(count)
        ]
        assert gzip.decompress(members) == b"".join(records[:count])
        assert Path(source).read_bytes() == files[Path(source).name]
    edge_case_results = {
        "empty.warc.gz": (0, False),
        "cut.warc.gz": (29, True),
        "garbled.warc": (3, True),
    }
    assert report == dict.fromkeys(files, (30, False)) | edge_case_results
    warc.normalise_archives(paths, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").iterdir())) == 2 * len(files)


def test_highly_compressed_range_is_read_in_bounded_batches(tmp_path):
    members = [gzip.compress(record(i, bytes(2**20))) for i in range(30)]
    (tmp_path / "zeros.warc.gz").write_bytes(b"".join(members))
    lengths = list(map(len, members))
    ranges = {
        "archive": [f"file:{tmp_path}/zeros.warc.gz"],
        "offset": [0],
        "lengths": [lengths],
    }
    batches = list(warc._read_ranges([pa.record_batch(ranges)]))
    assert max(sum(map(len, batch["payload"])) for batch in batches) <= warc.RANGE_BYTES
    offsets = [offset for batch in batches for offset in batch["offset"]]
    assert offsets == [sum(lengths[:i]) for i in range(30)]


def test_handles_empty_input(spark, tmp_path):
    make_df(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


def test_query_describes_every_page(spark, corpus):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus}/pages.parquet").to_pylist()
    ]
    assert sort_null_safe(
        collect_tuples(queries.archived_pages(spark, corpus))
    ) == expected_pages(rows)
