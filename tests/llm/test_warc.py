"""Tests for WARC round trips and for reading synthetically corrupted archives."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc

import pytest
from pyspark.sql.functions import lit

from boardflow.llm.warc import (
    archived_pages,
    index_pages,
    read_archives,
    write_archives,
)
from boardflow.llm.warc_format import encode_record, read_records
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_prose, stored_rows, table
from tests.samples import write_dataset

PAGES_SCHEMA = "page_id long, url string, html string"


def expected_index(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        first_id = min(
            {other_id for other_id, content in payloads if content == payload} - {None},
            default=None,
        )
        type_and_ref = (
            ("revisit", first_id)
            if len(payload) >= 100 and page_id != first_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_ref, None


def make_gzip_member(block, extra_headers="", length=None):
    header = f"WARC/1.0\r\nwarc-type: resource\r\n{extra_headers}Content-Length: {length or len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


def test_dataset_round_trips(spark, medium_data):
    pages = stored_rows(medium_data, "pages", "page_id", "url", "html")
    assert_same_rows(archived_pages(spark, medium_data), expected_index(pages))


def test_duplicates_become_revisits_and_edge_cases_round_trip(
    spark, tmp_path, both_layouts
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    long_text = generate_prose(400_000, 1)
    warc_like = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    texts = [
        at_threshold,
        below_threshold,
        below_threshold,
        None,
        "",
        warc_like,
        long_text,
        long_text,
        *[at_threshold] * 30,
    ]
    pages = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(texts, start=-1)
    ]
    pages += [pages[0], pages[-1], (None, None, at_threshold)]
    pages += [(None, "a\r\nWARC-Type: revisit", "y" * 200), (3, "", "z")]
    data_dir = write_dataset(
        tmp_path, pages=table(spark, pages, PAGES_SCHEMA).withColumn("payload", lit(1))
    )
    output_dir = tmp_path / "odd name 100%"
    assert_same_rows(
        archived_pages(spark, data_dir, str(output_dir)), expected_index(pages)
    )

    responses = (
        read_archives(spark, str(output_dir))
        .filter("record_type = 'response'")
        .collect()
    )
    assert {bytes(row.payload).decode() for row in responses} == {
        html or "" for _, _, html in pages
    }
    warc_bytes = b"".join(
        gzip.decompress(archive.read_bytes()) for archive in output_dir.iterdir()
    )
    assert warc_bytes.count(long_text.encode()) == 1 and warc_bytes.count(
        b"WARC-Record-ID"
    ) == len(pages)


def test_each_record_is_a_gzip_member_at_its_offset():
    blocks = [b"", random.Random(1).randbytes(100_000), b"last"]
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    records = list(read_records(io.BytesIO(archive)))
    assert [(record.payload, record.problem) for record in records] == [
        (block, None) for block in blocks
    ]
    for record in records:
        assert gzip.decompress(archive[record.offset :][: record.length]).endswith(
            record.payload + b"\r\n\r\n"
        )


def test_reader_reports_corrupt_records_and_continues():
    digest = base64.b32encode(hashlib.sha1(b"good").digest()).decode()
    valid_member = make_gzip_member(
        b"good", f"WARC-Block-Digest:\r\n sha1:{digest}\r\n"
    )
    corrupt_members = {
        "wrong_block_digest": make_gzip_member(
            b"evil", f"WARC-Block-Digest: sha1:{digest}\r\n"
        ),
        "wrong_payload_digest": make_gzip_member(
            b"evil", f"WARC-Payload-Digest: sha1:{digest}\r\n"
        ),
        "unknown_digest": make_gzip_member(b"good", "WARC-Block-Digest: other:00\r\n"),
        "wrong_length": make_gzip_member(b"good", length=3),
        "not_warc": gzip.compress(b"something else"),
        "corrupt_gzip": valid_member[:30] + b"\x1f\x8b\x08 noise" * 5000,
    }
    archive = (
        valid_member.join(corrupt_members.values()) + valid_member + valid_member[:-5]
    )
    records = list(read_records(io.BytesIO(archive)))
    assert [record.problem for record in records[::2]] == [
        *corrupt_members,
        "corrupt_gzip",
    ]
    assert [(record.payload, record.problem) for record in records[1::2]] == [
        (b"good", None)
    ] * len(corrupt_members)
    assert sum(record.length for record in records) == len(archive)


def test_reports_revisit_with_missing_response(spark, tmp_path):
    revisit = {
        "WARC-Type": "revisit",
        "WARC-Page-ID": 7,
        "WARC-Refers-To": "<urn:uuid:gone>",
    }
    (tmp_path / "one.warc.gz").write_bytes(encode_record(revisit, b""))
    index_df = index_pages(read_archives(spark, str(tmp_path)))
    assert_same_rows(index_df, [("7", None, None, "revisit", None, "missing_response")])
    with pytest.raises(FileExistsError):
        write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert archived_pages(
        spark, write_dataset(tmp_path, pages=table(spark, [], PAGES_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize(
    ("head", "problem"), [(b"WARC/1.1", "wrong_length"), (b"other", "not_warc")]
)
def test_reports_oversized_member_without_buffering_it(head, problem):
    # Synthetic input: 30 MB of trailing data follows a two-byte record in the same gzip member.
    padding = random.Random(1).randbytes(30 << 20)
    member = gzip.compress(
        head + b"\r\nContent-Length: 2\r\n\r\nok\r\n\r\n" + padding, 0
    )
    archive = io.BytesIO(
        member
        + encode_record({"WARC-Target-URI": padding[:50_000].hex()}, padding[:100_000])
    )
    tracemalloc.start()
    try:
        records = [
            (record.offset, record.problem, record.payload)
            for record in read_records(archive)
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert records == [(0, problem, None), (len(member), None, padding[:100_000])]
    assert peak_bytes < 2 << 20
