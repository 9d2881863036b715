"""Web archives: a deterministic sharded WARC writer, and its reader.

Pages are range-partitioned and sorted by id, one shard per task, and each shard rolls over to a new
file by compressed size. Shards, record ids and gzip members depend only on the rows, so the output
is byte-identical regardless of input partitioning.

Each file is written under a hidden temporary name and renamed on completion. Task retries are
idempotent, as they only replace files with identical ones. The manifest is committed last, in a
single rename. Readers rely solely on it, and an archive does not exist until it has a manifest.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    make_valid_utf8,
    right,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offerloom.llm.ranges import (
    RANGE_BYTES,
    compute_range_bounds,
    range_index,
    sort_key,
)
from offerloom.llm.texts import SLICE_BYTES
from offerloom.llm.warc_records import (
    Capture,
    digest,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from offerloom.operators.keyed import lookup_join
from offerloom.session import materialize
from offerloom.stores.folder import Folder

FILE_BYTES = 1_000_000_000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
MANIFEST = "manifest"

_HEADER_BYTES = 512
_SHA1_DIGITS = 40
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    path: str,
    capture_date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = 0,
    shard_bytes: int = RANGE_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``); return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    a response record and the rest get revisit records. Null ids sort last, ties go to the smaller
    URL, and duplicate rows revisit their first occurrence. A null ``html`` becomes an empty payload
    and a null URL becomes a URN. Other columns are ignored, and empty input gives an archive with
    no files. A file exceeds ``file_bytes`` only if a single record does. ``path`` must be on
    storage shared by all executors and must not contain a committed archive.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{path} holds an archive already")
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        sort_key("page_id", sha1(payload)).alias("key"),
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    record_bytes = (length("payload") + _HEADER_BYTES).alias("record_bytes")
    metadata = materialize(records.select("key", "page_id", "url", record_bytes))
    bounds = compute_range_bounds(metadata, "key", "record_bytes", shard_bytes)
    dedup_candidates = metadata.where(
        col("record_bytes") >= min_revisit_bytes + _HEADER_BYTES
    )

    # Union the duplicate markers and sort them just before their records to avoid joining payloads.
    sorted_records = (
        records.unionByName(
            _find_duplicate_payloads(dedup_candidates), allowMissingColumns=True
        )
        .repartitionById(len(bounds) + 1, range_index(col("key"), bounds))
        .sortWithinPartitions("key", isnull("original"), "url")
    )
    archive_uri = folder.address

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        shard_id = TaskContext.get().partitionId()
        members = _assign_to_files(
            _serialize_records(rows, capture_date), shard_id, capture_date, file_bytes
        )
        for file_id, group in groupby(members, itemgetter(0)):
            entry = _write_file(archive_uri, file_id, map(itemgetter(1), group))
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)

    with folder.publishing(MANIFEST) as staging:
        sorted_records.mapInArrow(
            write_shard, from_arrow_schema(_MANIFEST_SCHEMA)
        ).write.json(staging.path)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file, records, bytes, sha256`` for each file of a committed archive."""
    return spark.read.json(
        (Folder(spark, path) / MANIFEST).path, from_arrow_schema(_MANIFEST_SCHEMA)
    )


def read_archive(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read one row per archived page, verifying digests and per-file record counts.

    The columns are ``page_id, payload_bytes, payload_digest, record_type, refers_to, url, file``
    and, if ``with_payloads`` is set, ``payload``, which is null for revisit records.
    """
    archive_uri = Folder(spark, path).address
    schema = (
        _PAGE_SCHEMA
        if with_payloads
        else _PAGE_SCHEMA.remove(_PAGE_SCHEMA.get_field_index("payload"))
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for pages in _read_file(archive_uri, entry["file"], entry["records"]):
                yield pa.RecordBatch.from_pylist(pages, schema)

    manifest = read_manifest(spark, path)
    repartitioned = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return repartitioned.mapInArrow(read_files, from_arrow_schema(schema))


def _find_duplicate_payloads(metadata: DataFrame) -> DataFrame:
    """Map each page with a duplicated payload to that payload's first occurrence, ``original``."""
    metadata = metadata.withColumn("sha1", unhex(right("key", lit(_SHA1_DIGITS))))
    first = F.min(struct("key", "page_id", "url")).alias("original")
    originals = (
        metadata.groupBy("sha1")
        .agg(first, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    pages = metadata.select("key", "sha1").distinct()
    return lookup_join(pages, originals, ["sha1"], "inner", metadata).select(
        "key", "original"
    )


def _serialize_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    """Yield one compressed record per page from the sorted page and duplicate marker rows."""
    for key, group in groupby(rows, itemgetter("key")):
        first_page, occurrence = None, 0
        for row in group:
            if row["original"]:
                first_page = row["original"]
                continue
            capture = Capture(
                row["page_id"], row["url"], digest(row["payload"]), occurrence
            )
            original = None
            if first_page and (occurrence or first_page["key"] != key):
                original = Capture(
                    first_page["page_id"], first_page["url"], capture.payload_digest
                )
            yield build_page_record(capture, row["payload"], original, date)
            occurrence += 1


def _assign_to_files(
    members: Iterable[bytes], shard_id: int, date: str, file_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Yield (file id, record) pairs, starting each file with a ``warcinfo`` record."""
    file_count, size, file_id = 0, 0, ""
    for member in members:
        if not file_count or size + len(member) > file_bytes:
            file_id = f"{shard_id:05d}-{file_count:05d}"
            warcinfo = build_warcinfo_record(f"{file_id}/{digest(member)}", date)
            file_count, size = file_count + 1, len(warcinfo)
            yield file_id, warcinfo
        size += len(member)
        yield file_id, member


def _write_file(
    archive_uri: str, file_id: str, members: Iterable[bytes]
) -> dict[str, object]:
    """Write and commit one file, and return its manifest entry."""
    fs, root = _resolve_filesystem(archive_uri)
    fs.create_dir(root)
    temp_path = f"{root}/.{file_id}-{uuid.uuid4().hex}.tmp"
    checksum = hashlib.sha256()
    count = 0
    size = 0
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=SLICE_BYTES)
    try:
        with stream:
            for member in members:
                stream.write(member)
                checksum.update(member)
                count, size = count + 1, size + len(member)
    except BaseException:
        fs.delete_file(temp_path)
        raise
    # The name includes the checksum, so a file can only be overwritten by identical content.
    file_name = f"pages-{file_id}-{checksum.hexdigest()[:12]}.warc.gz"
    fs.move(temp_path, f"{root}/{file_name}")
    return {
        "file": file_name,
        "records": count - 1,
        "bytes": size,
        "sha256": checksum.hexdigest(),
    }


def _read_file(
    archive_uri: str, file_name: str, expected_count: int
) -> Iterator[list[dict]]:
    fs, root = _resolve_filesystem(archive_uri)
    pages, buffered_bytes, count = [], 0, 0
    with fs.open_input_stream(f"{root}/{file_name}", compression=None) as stream:
        for count, page in enumerate(read_pages(stream), 1):
            if buffered_bytes >= SLICE_BYTES:
                yield pages
                pages, buffered_bytes = [], 0
            pages.append(page | {"file": file_name})
            buffered_bytes += _HEADER_BYTES + len(page["payload"] or b"")
    if count != expected_count:
        raise ValueError(
            f"{file_name} has {count} records, but the manifest lists {expected_count}"
        )
    yield pages


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri)
