"""Write pages to WARC archives with payload deduplication, and read the archives back.

Tasks stream archives through Arrow file systems (local, HDFS, S3, GCS), so only a few records are held in memory
regardless of archive size.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardflow.files import Folder
from boardflow.llm.rows import bytes_or_empty, fingerprint, read_corpus_table
from boardflow.llm.warc_format import encode_record, read_records
from boardflow.operators.skew import salted_join
from boardflow.session import (
    materialize,
    materialize_and_count,
    materialize_steps,
    new_output_path,
)

MIN_REVISIT_BYTES = 100
# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ARCHIVE_COLUMNS = "archive string, n_records long"
_RECORD_COLUMNS = "archive string, offset long, length long, headers map<string,string>, payload binary, problem string"
_BUFFER_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row to a new directory and return (archive, n_records).

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written
    as a response and the others as revisits that refer to it. Rows that tie on that id are all responses, and
    null ids sort last. Null HTML becomes an empty payload, and a null URL becomes `about:blank`. Duplicate rows
    are each written with the same record id. Other columns are ignored. Empty input produces an empty directory.
    """
    folder = Folder(pages.sparkSession, output_dir)
    if folder.names("*.warc.gz"):
        raise FileExistsError(f"{output_dir} already holds archives")
    folder.create()
    output_uri = quote(folder.qualified_path(), safe="/:@")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    row_hash = lower(F.hex(fingerprint("page_id", "url", "html")))
    record_id = regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    records = pages.select(
        "page_id",
        "url",
        record_id.alias("record_id"),
        bytes_or_empty("html").alias("payload"),
    )
    records = records.withColumns(
        {"digest": sha2("payload", 256), "size": length("payload")}
    )

    def deduplicate_and_write() -> DataFrame:
        revisits = materialize(
            _find_revisits(
                records.drop("payload").where(col("size") >= min_revisit_bytes)
            )
        )
        responses = records.join(revisits.select("record_id"), "record_id", "left_anti")
        all_records = responses.unionByName(revisits, allowMissingColumns=True)
        return all_records.mapInArrow(
            lambda batches: _write_archive(batches, output_uri, warc_date),
            _ARCHIVE_COLUMNS,
        )

    return materialize_steps(pages.sparkSession, deduplicate_and_write)


def _find_revisits(records: DataFrame) -> DataFrame:
    """Return records that duplicate an earlier page's payload, with that page's record id as `refers_to`.

    Records are matched by digest, so payloads are never shuffled.
    """
    records, row_count = materialize_and_count(
        records.withColumn("row_no", monotonically_increasing_id())
    )
    first_record = F.min(struct(isnull("page_id"), "page_id", "record_id")).alias(
        "first"
    )
    originals = (
        records.groupBy("digest")
        .agg(first_record, count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = salted_join(records, originals, ["digest"], row_count=row_count).where(
        "NOT page_id <=> first.page_id"
    )
    return duplicates.withColumn("refers_to", col("first.record_id")).drop(
        "first", "copies", "row_no"
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], output_uri: str, warc_date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file, then rename it. A retried task overwrites its earlier archive."""
    records = (
        record.as_py() for batch in batches for record in batch.to_struct_array()
    )
    if not (first_record := next(records, None)):
        return
    fs, output_dir = FileSystem.from_uri(output_uri)
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    record_count = 0
    temp_path = f"{output_dir}/_{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for record in chain([first_record], records):
            archive.write(_encode_page(record, warc_date))
            record_count += 1
    fs.move(temp_path, f"{output_dir}/{filename}")
    yield pa.record_batch(
        {"archive": [f"{output_uri}/{filename}"], "n_records": [record_count]}
    )


def _encode_page(record: dict, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "revisit" if record["refers_to"] else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": record["url"] or "about:blank",
        "WARC-Page-ID": record["page_id"],
        "WARC-Refers-To": record["refers_to"],
        "WARC-Profile": REVISIT_PROFILE if record["refers_to"] else None,
        "WARC-Payload-Digest": f"sha256:{record['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['size']}\r\n\r\n"
    return encode_record(headers, http_head.encode() + (record["payload"] or b""))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the `*.warc.gz` files under `path`, one row per record. Each file is read sequentially by a single task.

    Each row has the archive, offset and length of its gzip member, its headers (common ones also as columns), its
    payload, and a `problem` that is null if the framing and declared digests are valid. Corrupt data is never
    silently skipped: it produces a row whose `problem` is corrupt_gzip, not_warc, wrong_length, wrong_block_digest,
    wrong_payload_digest or unknown_digest.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_COLUMNS))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive_uri in (
            uri for batch in batches for uri in batch["archive"].to_pylist()
        ):
            fs, file_path = FileSystem.from_uri(archive_uri)
            with io.BufferedReader(
                fs.open_input_file(file_path), _BUFFER_BYTES
            ) as file:
                for record in read_records(file):
                    rows.append({"archive": archive_uri, **vars(record)})
                    buffered_bytes += record.length + len(record.payload or b"")
                    if buffered_bytes >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    records = files.select(col("_metadata.file_path").alias("archive")).mapInArrow(
        read_partition, _RECORD_COLUMNS
    )
    header_columns = {
        "record_type": "type",
        "record_id": "record-id",
        "url": "target-uri",
        "refers_to": "refers-to",
    }
    return records.withColumns(
        {
            name: col("headers")[f"warc-{header}"]
            for name, header in header_columns.items()
        }
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to, problem) for each archived page record.

    Sizes and SHA-256 digests are computed from the payloads read. A revisit inherits them from its response, whose
    page id is returned as `refers_to`. If that response is absent, `problem` is `missing_response`. Page ids are
    strings.
    """
    page = struct(
        col("headers")["warc-page-id"].alias("id"),
        length("payload").cast("long").alias("size"),
        sha2("payload", 256).alias("digest"),
    )
    entries = records.select(
        "record_id", "record_type", "refers_to", "problem", "offset", page.alias("page")
    )
    entries, row_count = materialize_and_count(
        entries.withColumn("holder", coalesce("refers_to", "record_id"))
    )
    responses = (
        entries.where("record_type = 'response'")
        .select("holder", col("page").alias("held"))
        .distinct()
    )
    is_revisit = col("record_type") == "revisit"
    return salted_join(entries, responses, ["holder"], "left", row_count).select(
        col("page.id").alias("page_id"),
        col("held.size").alias("payload_bytes"),
        col("held.digest").alias("payload_digest"),
        "record_type",
        when(is_revisit, col("held.id")).alias("refers_to"),
        coalesce(
            "problem", when(is_revisit & isnull("held"), "missing_response")
        ).alias("problem"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read the archives back and return the page index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    output_dir = output_dir or new_output_path(spark, "archives")
    write_archives(pages, output_dir)
    id_type = pages.schema["page_id"].dataType
    index = index_pages(read_archives(spark, output_dir))
    return index.withColumns(
        {name: col(name).cast(id_type) for name in ("page_id", "refers_to")}
    )
