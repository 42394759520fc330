"""Read and write WARC 1.1 archives, deduplicating large payloads.

Only headers are shuffled by payload digest. Among captures with the same payload, the latest is written as a response
and the rest as revisit records that refer to it. On read, each revisit is joined back to its response. Payloads are not
shuffled if the revisits are small enough to broadcast. Otherwise they are shuffled once by page id, so a heavily
duplicated payload does not skew a single task.

Archives are gzip files with one member per record. I/O goes through Spark, so any storage it supports works and failed
tasks leave no partial files. Reads are streamed, so a task holds one batch of records in memory regardless of file
size.
"""

import base64
import gzip
import io
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from datetime import UTC, datetime
from itertools import groupby, takewhile
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fitloom.operators.skew import broadcast_if_small
from fitloom.storage import ensure_checkpoint_dir, glob_paths, next_version_path, rename

MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 10_000
BYTES_PER_ARCHIVE = 128 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_RECORD_SCHEMA = pa.schema(
    {"fields": pa.map_(pa.string(), pa.string())}
    | dict.fromkeys(("http_headers", "payload", "head"), pa.binary())
)
_BATCH_BYTES = 8 << 20
_COMPRESSION_LEVEL = 4
_RECORD_START = b"WARC/"
_BASE32_SHA1_PATTERN = re.compile(r"sha-?1:([a-z2-7]{32})")
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")

STORED_PAGES_SQL = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM measured
"""


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to HTTP responses dated ``captured_at``, which defaults to now.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    header_template = f"HTTP/1.1 200 OK\r\nContent-Type: {HTML_CONTENT_TYPE}\r\nContent-Length: %d\r\n\r\n"
    return pages.select(
        "page_id",
        F.col("url").cast("string"),
        F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        F.format_string(header_template, F.octet_length(payload))
        .cast("binary")
        .alias("http_headers"),
        payload.alias("payload"),
    )


def _format_header_line(name: str, value: Column) -> Column:
    """Format a header line, returning null if the value is null."""
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def _name_based_uuid(*name_parts: Column | str) -> Column:
    name_hash = F.sha1(F.concat_ws("\n", *name_parts))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def _to_archive_name(part_file: str) -> str:
    return re.sub(r"volume=(\d+)/([^/]+)\.txt$", r"\2-\1.warc.gz", part_file)


def _rename_archives(spark: SparkSession, path: str) -> None:
    """Rename the text writer's part files to use the '.warc.gz' extension that archive tools expect.

    Executors rename the files through PyArrow filesystems. If only Spark's connector supports the store or has the
    credentials for it, the driver renames the remaining files through that connector.
    """

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with suppress(OSError, pa.ArrowException):
            for part_file in (
                name for batch in batches for name in batch["path"].to_pylist()
            ):
                fs, fs_path = FileSystem.from_uri(
                    quote(re.sub("^s3a:", "s3:", part_file), safe="/:@")
                )
                fs.move(fs_path, _to_archive_name(fs_path))
        yield from batches

    # Ignore missing files so that a retried task skips the ones it has already renamed.
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="part-*.txt", ignoreMissingFiles=True
    ).select("path")
    listing.mapInArrow(rename_files, listing.schema).write.format("noop").mode(
        "append"
    ).save()
    for part_file in glob_paths(spark, f"{path}/volume=*/part-*.txt"):
        rename(spark, part_file, _to_archive_name(part_file))


def _write_records(
    records: DataFrame, path: str, max_records: int, max_bytes: int
) -> None:
    """Write each binary ``record`` as a gzip member, rolling over to a new file at ``max_records`` or ``max_bytes``."""

    def compress_to_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Gzip each record and strip the trailing zero byte, which the text writer restores as the line separator.

        A gzip member ends with the most significant byte of its uncompressed size. If that byte is nonzero, an empty
        member is appended.
        """
        offsets = [0]
        for batch in batches:
            members = (
                gzip.compress(record.as_buffer(), _COMPRESSION_LEVEL, mtime=0)
                for record in batch["record"]
            )
            lines = [
                (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
                for member in members
            ]
            offsets = np.cumsum([offsets[-1], *(len(line) + 1 for line in lines)])
            yield pa.record_batch(
                {
                    "line": pa.array(lines, pa.binary()),
                    "volume": offsets[:-1] // max_bytes,
                }
            )

    lines = records.mapInArrow(
        compress_to_lines, "line binary, volume bigint"
    ).withColumn("line", F.col("line").cast("string"))
    writer = lines.write.partitionBy("volume").option("maxRecordsPerFile", max_records)
    writer.text(path, compression="none", lineSep="\0")
    _rename_archives(records.sparkSession, path)


def write_archives(
    captures: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_records: int = RECORDS_PER_ARCHIVE,
    max_bytes: int = BYTES_PER_ARCHIVE,
) -> None:
    """Write one record per capture, with newly generated WARC headers, to archives in the new directory ``path``.

    Captures have the columns ``page_id``, ``url``, ``date``, ``http_headers`` and ``payload``. Among captures with
    identical payloads of at least ``min_revisit_bytes``, the one with the largest id is written as the response. Null
    ids sort first, and ties are broken by date and URL. Smaller payloads, including empty ones, are always stored.
    Missing URLs are replaced with a URN, and control characters and spaces in URLs with %20. Duplicate rows each get a
    record with a unique id, but a large payload still has only one response. Empty input produces a directory with no
    records.
    """
    spark = captures.sparkSession
    urn = F.concat_ws(":", F.lit("urn:page"), "page_id")
    url = F.coalesce(
        F.nullif(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.lit("")), urn
    )
    records = captures.select(
        "page_id",
        url.alias("url"),
        "date",
        "http_headers",
        "payload",
        F.sha1("payload").alias("digest"),
    ).withColumn(
        "record_id", _name_based_uuid(F.lit(path), "page_id", "url", "date", "digest")
    )

    ensure_checkpoint_dir(spark)
    capture = F.struct("page_id", "date", "url", "record_id").alias("capture")
    header_cols = [
        "digest",
        capture,
        (F.octet_length("payload") >= min_revisit_bytes).alias("is_large"),
    ]
    headers = records.select(*header_cols).checkpoint()
    duplicate_ids, all_unique = broadcast_if_small(
        headers.groupBy("capture.record_id").count().where(F.col("count") > 1)
    )
    if not all_unique:
        # Duplicate rows need a generated id. It is nondeterministic, so checkpoint to keep it stable in both passes.
        unique_id = _name_based_uuid("record_id", F.monotonically_increasing_id())
        duplicates = (
            records.join(duplicate_ids, "record_id", "left_semi")
            .withColumn("record_id", unique_id)
            .checkpoint()
        )
        records = records.join(duplicate_ids, "record_id", "left_anti").unionByName(
            duplicates
        )
        headers = records.select(*header_cols).checkpoint()
    headers = headers.where("is_large")
    # Repartition so AQE can split the skewed join when many pages share a payload.
    originals = (
        headers.groupBy("digest")
        .agg(F.max("capture").alias("original"), F.count("*").alias("n_captures"))
        .where(F.col("n_captures") > 1)
        .repartition(F.xxhash64("digest"))
    )
    revisits, _ = broadcast_if_small(
        headers.join(originals, "digest")
        .where(F.col("capture.record_id") != F.col("original.record_id"))
        .select("capture.record_id", "original")
        .distinct()
        .checkpoint()
    )

    is_revisit = F.col("original").isNotNull()
    block = F.when(is_revisit, F.col("http_headers")).otherwise(
        F.concat("http_headers", "payload")
    )
    warc_headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        _format_header_line(
            "WARC-Type", F.when(is_revisit, "revisit").otherwise("response")
        ),
        _format_header_line("WARC-Record-ID", F.col("record_id")),
        _format_header_line("WARC-Date", F.col("date")),
        _format_header_line("WARC-Target-URI", F.col("url")),
        _format_header_line("WARC-Page-ID", F.col("page_id")),
        _format_header_line("WARC-Profile", F.when(is_revisit, REVISIT_PROFILE)),
        _format_header_line("WARC-Refers-To", F.col("original.record_id")),
        _format_header_line("WARC-Refers-To-Target-URI", F.col("original.url")),
        _format_header_line("WARC-Refers-To-Date", F.col("original.date")),
        _format_header_line("WARC-Truncated", F.when(is_revisit, "length")),
        _format_header_line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _format_header_line(
            "WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1("block"))
        ),
        F.lit("Content-Type: application/http; msgtype=response"),
        _format_header_line("Content-Length", F.octet_length("block")),
    )
    blank_line = F.lit(b"\r\n\r\n")
    blocks = records.join(revisits, "record_id", "left").withColumn("block", block)
    record = F.concat(
        warc_headers.cast("binary"), blank_line, "block", blank_line
    ).alias("record")
    _write_records(blocks.select(record), path, max_records, max_bytes)


class _ChunkedArchiveReader(io.RawIOBase):
    """A readable stream that lazily reassembles a file from chunks split on ``_RECORD_START``."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self.pieces = iter(chunks)
        self.current = io.BytesIO(next(self.pieces, b""))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (n_read := self.current.readinto(buffer))
            and (chunk := next(self.pieces, None)) is not None
        ):
            self.current = io.BytesIO(_RECORD_START + chunk)
        return n_read


def parse_records(
    archive: io.BufferedReader,
) -> Iterator[tuple[dict[str, str], bytes, bytes, bytes]]:
    """Yield (fields, HTTP headers, payload, raw WARC header) for each record in an uncompressed or gzipped file.

    Field names are lowercased and folded lines are joined. Base32 SHA-1 payload digests, which most crawlers write,
    are normalized to hex.
    """
    stream = (
        gzip.GzipFile(fileobj=archive)
        if archive.peek(2).startswith(b"\x1f\x8b")
        else archive
    )
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(_RECORD_START):
            raise ValueError(f"expected a WARC record, found {version_line[:40]!r}")
        fields, name, lines = {}, "", list(takewhile(bytes.strip, stream))
        raw_header = b"".join([version_line, *lines, b"\r\n"])
        for line in (raw_line.rstrip().decode(errors="replace") for raw_line in lines):
            if fields and line[0] in " \t":
                value = f"{fields[name.lower()]} {line.lstrip()}"
            else:
                name, _, value = line.partition(":")
            fields[name.lower()] = value.strip(" \t")
        if digest := fields.get("warc-payload-digest", "").lower():
            base32_match = _BASE32_SHA1_PATTERN.fullmatch(digest)
            fields["warc-payload-digest"] = (
                f"sha1:{base64.b32decode(base32_match[1].upper()).hex()}"
                if base32_match
                else digest
            )
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        if fields.get("content-type", "").startswith("application/http"):
            payload_start = _END_OF_HTTP_HEADERS.search(block).end()
            yield fields, block[:payload_start], block[payload_start:], raw_header
        else:
            yield fields, b"", block, raw_header


def record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse ``path, piece`` rows into size-bounded record batches. Each file's rows must be contiguous and in order."""
    chunks = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["piece"])
    )
    rows, n_bytes = [], 0
    for file_path, file_chunks in groupby(chunks, itemgetter(0)):
        try:
            for record in parse_records(
                io.BufferedReader(
                    _ChunkedArchiveReader(chunk.as_py() for _, chunk in file_chunks)
                )
            ):
                rows.append(dict(zip(_RECORD_SCHEMA.names, record)))
                n_bytes += sum(map(len, record[1:])) + 1024
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        except Exception as error:
            error.add_note(f"in the archive {file_path}")
            raise
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_all_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records of every type from the archives under ``path``.

    Spark decompresses each gzip file sequentially in one task, splitting it at every possible record start. The parser
    uses Content-Length to find the true boundaries. Uncompressed files are read whole, because Spark might otherwise
    split them inside a nested archive that is just another record's payload.
    """
    gzipped = spark.read.text(
        path,
        lineSep=_RECORD_START.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    uncompressed = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    chunks = gzipped.select("_metadata.file_path", F.col("value").cast("binary")).union(
        uncompressed.select("path", "content")
    )
    return chunks.toDF("path", "piece").mapInArrow(
        record_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from the archives under ``path``. Each task reads one or more whole files.

    Returns the capture columns plus ``record_type``, ``record_id``, ``stated_digest`` and ``refers_to_record``.
    Revisits have a null payload, and responses without a digest header fall back to the payload's SHA-1. A corrupt
    archive fails the job with an error naming the file. '.warc.gz' files can be any size; '.warc' files up to 2 GB.
    """
    fields = F.col("fields")
    payload = F.when(fields["warc-type"] == "response", F.col("payload"))
    return (
        _read_all_records(spark, path)
        .where(fields["warc-type"].isin("response", "revisit"))
        .select(
            fields["warc-page-id"].try_cast("bigint").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-date"].alias("date"),
            "http_headers",
            payload.alias("payload"),
            fields["warc-type"].alias("record_type"),
            fields["warc-record-id"].alias("record_id"),
            F.coalesce(
                fields["warc-payload-digest"], F.concat(F.lit("sha1:"), F.sha1(payload))
            ).alias("stated_digest"),
            fields["warc-refers-to"].alias("refers_to_record"),
        )
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` from the response with the same digest, adding its id as ``refers_to``.

    If several responses match, the one with the largest page id is used. Unmatched revisits keep nulls.
    """
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit")
    revisit_digests, _ = broadcast_if_small(
        revisits.select("stated_digest")
        .distinct()
        .repartition(F.xxhash64("stated_digest"))
    )
    originals = (
        responses.join(revisit_digests, "stated_digest", "left_semi")
        .groupBy("stated_digest")
        .agg(F.max(F.struct("page_id", *inherited_cols)).alias("original"))
        .repartition(F.xxhash64("stated_digest"))
    )
    resolved_cols = {name: F.col("original")[name] for name in inherited_cols} | {
        "refers_to": F.col("original.page_id")
    }
    resolved = (
        revisits.join(originals, "stated_digest", "left")
        .withColumns(resolved_cols)
        .drop("original")
    )
    return responses.withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(
        resolved
    )


def deduplicate_archives(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Merge the archives under ``source`` into deduplicated archives under ``path``, and return unresolved revisits.

    Unresolved revisits have no matching response in any archive, so they have no payload and are not written. Other
    record types, such as resources, conversions and requests, are copied unchanged to the 'other' subdirectory. Their
    references to responses still use the source record ids.
    """
    captures = resolve_revisits(read_archives(spark, source))
    write_archives(captures.where(F.col("payload").isNotNull()), path)
    is_capture = F.coalesce(
        F.col("fields")["warc-type"].isin("response", "revisit"), F.lit(False)
    )
    record = F.concat("head", "http_headers", "payload", F.lit(b"\r\n\r\n")).alias(
        "record"
    )
    other_records = _read_all_records(spark, source).where(~is_capture).select(record)
    _write_records(
        other_records, f"{path}/other", RECORDS_PER_ARCHIVE, BYTES_PER_ARCHIVE
    )
    return captures.where(F.col("payload").isNull())


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and return each page's record type, reference, payload size and digest."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = next_version_path(
        spark, out_dir or f"{ensure_checkpoint_dir(spark)}/archives-{uuid4().hex}"
    )
    write_archives(pages_to_captures(pages), path)

    payload_stats = {
        "payload_bytes": F.octet_length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    records = read_archives(spark, path).withColumns(payload_stats)
    metadata = records.select(
        "page_id", *payload_stats, "record_type", "stated_digest"
    ).checkpoint()
    return resolve_revisits(metadata, list(payload_stats)).drop("stated_digest")
