"""Write and read WARC 1.1 archives, uncompressed or with one gzip member per record."""

import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from keepset.plans.storage import ensure_min_partitions, materialize
from keepset.settings import get_shuffle_partitions
from keepset.sources.folders import exists, get_qualified_uri

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_READ_BYTES = 16384
_RECORD_TERMINATOR = b"\r\n\r\n"
_RECORD_START_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/\d\.\d+\r\n")
_HEADER_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n((?:[^\r\n]++\r\n)++)\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_TARGET_URI_PATTERN = re.compile(
    rb"^WARC-Target-URI:[ \t]*<?(.*?)>?\r$", re.IGNORECASE | re.MULTILINE
)


class Extent(NamedTuple):
    """A byte range of an archive: one record, or unparseable bytes if ``block`` is None."""

    offset: int
    length: int
    url: str | None = None
    block: bytes | None = None


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    pages_per_archive: int = 2000,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as resource records in ``.warc.gz`` files.

    Returns each ``archive`` with its ``n_records`` and ``n_bytes``. ``output_dir`` must not exist
    yet and must be accessible to PyArrow on every executor. Output is deterministic, and each file
    is renamed to its final path only when complete, so task retries are idempotent.

    Every row becomes a record, including duplicates and rows with a null id. Null html is written
    as empty, a null URL is omitted, and whitespace in a URL is percent-encoded. Other columns are
    ignored.
    """
    spark = pages.sparkSession
    if exists(spark, output_dir):
        raise ValueError(f"{output_dir} exists already")
    file_system, root = FileSystem.from_uri(get_qualified_uri(spark, output_dir))
    file_system.create_dir(root)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    @arrow_udf("binary")
    def build_gzip_member(ids: pa.Array, urls: pa.Array, blocks: pa.Array) -> pa.Array:
        rows = zip(ids.to_pylist(), urls.to_pylist(), blocks.fill_null(b""))
        records = (
            _serialize_record(page_id, url, block.as_py(), warc_date)
            for page_id, url, block in rows
        )
        return pa.array(
            [zlib.compress(record, 1, _GZIP_WBITS) for record in records], pa.binary()
        )

    def write_archive(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        name = f"pages-{key[0].as_py():08}.warc.gz"
        n_records = 0
        temp_path = f"{root}/_{name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, None, buffer_size=1 << 20
        ) as stream:
            for batch in batches:
                n_records += len(batch)
                for record in batch["member"]:
                    stream.write(record.as_buffer())
            n_bytes = stream.tell()
        file_system.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {"archive": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )

    n_archives = max(math.ceil(pages.count() / pages_per_archive), 1)
    typed_pages = pages.selectExpr(
        "string(page_id)", "string(url)", "binary(string(html)) AS html"
    )
    members = ensure_min_partitions(typed_pages).select(
        expr(f"int(pmod(xxhash64(page_id, url, html), {n_archives})) AS number"),
        build_gzip_member("page_id", "url", "html").alias("member"),
    )
    partitioned = members.repartitionById(
        min(n_archives, get_shuffle_partitions(spark)), "number"
    )
    sorted_members = partitioned.sortWithinPartitions("number", "member")
    schema = "archive string, n_records bigint, n_bytes bigint"
    return materialize(
        sorted_members.groupBy("number").applyInArrow(write_archive, schema),
        "archive-list",
    )


def _serialize_record(
    page_id: str | None, url: str | None, block: bytes, warc_date: str
) -> bytes:
    digest = hashlib.sha256(block).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": url
        and re.sub(r"[\s<>]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + _RECORD_TERMINATOR


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each WARC file directly under ``input_dir`` as ``archive`` (its name) and ``content``.

    A task holds one file in memory at a time. Each file may be up to 2 GB.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(input_dir).selectExpr(
        "substring_index(path, '/', -1) AS archive", "content"
    )


def read_records(archives: DataFrame) -> DataFrame:
    """Return the ``archive``, ``offset``, ``length``, ``url`` and ``block`` of every record.

    Unparseable bytes produce a row with a null block, and parsing resumes at the next valid record.
    """
    field_types = [pa.int64(), pa.int64(), pa.string(), pa.binary()]
    extent_type = pa.struct(zip(Extent._fields, field_types))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["archive"], batch["content"]):
                extents = pa.array(
                    list(iter_extents(content.as_py() or b"")), extent_type
                )
                columns = [pa.repeat(name, len(extents)), *extents.flatten()]
                yield pa.record_batch(columns, ["archive", *Extent._fields])

    schema = "archive string, offset bigint, length bigint, url string, block binary"
    return archives.select("archive", "content").mapInArrow(parse_archives, schema)


def iter_extents(content: bytes) -> Iterator[Extent]:
    """Yield consecutive extents that cover every byte of an archive."""
    consumed = search_pos = 0
    while start_match := _RECORD_START_PATTERN.search(content, search_pos):
        parse_record = (
            _parse_gzip_record if start_match[0] == _GZIP_MAGIC else _parse_plain_record
        )
        if record := parse_record(content, start_match.start()):
            if record.offset > consumed:
                yield Extent(consumed, record.offset - consumed)
            yield record
            consumed = search_pos = record.offset + record.length
        else:
            search_pos = start_match.end()
    if consumed < len(content):
        yield Extent(consumed, len(content) - consumed)


def _parse_plain_record(content: bytes, offset: int) -> Extent | None:
    header = _HEADER_PATTERN.match(content, offset)
    length_match = header and _CONTENT_LENGTH_PATTERN.search(header[1])
    if not length_match or not content.startswith(
        _RECORD_TERMINATOR, end := header.end() + int(length_match[1])
    ):
        return None
    uri_match = _TARGET_URI_PATTERN.search(header[1])
    url = uri_match and uri_match[1].decode(errors="replace")
    return Extent(
        offset, end + len(_RECORD_TERMINATOR) - offset, url, content[header.end() : end]
    )


def _parse_gzip_record(content: bytes, offset: int) -> Extent | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    end = offset
    try:
        while not decompressor.eof and (chunk := content[end : end + _READ_BYTES]):
            parts.append(decompressor.decompress(chunk))
            end += len(chunk)
    except zlib.error:
        return None
    record = _parse_plain_record(b"".join(parts), 0) if decompressor.eof else None
    return record and record._replace(
        offset=offset, length=end - len(decompressor.unused_data) - offset
    )
