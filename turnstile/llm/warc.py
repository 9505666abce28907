"""Web archives: writing WARC files, and making monolithic ones seekable.

Some crawlers compress a whole WARC file as one gzip stream, which nothing can
read from the middle. The normaliser inflates such a stream once, from front to
back, writes every record again as a gzip member of its own and notes where each
member lies. With that index any record is one ranged read.

Archives lie in a folder that all executors reach, through ``pyarrow.fs``
(local or mounted folders, HDFS, S3 or GCS, by the scheme of the path).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.tables import join_listed, materialised
from turnstile.sources.sinks import new_job_dir

CHUNK = 1 << 20  # bytes held at a time while a record passes through
LEVEL = 4  # zlib level of written archives
READ_BYTES = 32 << 20  # compressed bytes that one reading task takes

RECORD_ID = "<urn:page:{}>"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# The profile that the WARC standard gives to records whose payload was seen before.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_id string, record_type string"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
    "payload_bytes bigint, payload binary"
)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder named with or without a scheme."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_head(
    page_id: str | None, url: str | None, refers_to: str | None, digest: str, payload_bytes: int
) -> tuple[bytes, bytes]:
    """Record header, and what stands before the payload in its block.

    A revisit carries no payload; ``Payload-Length`` (an extension field)
    keeps the length that its response has.
    """
    revisit = refers_to is not None
    block = HTTP_HEAD
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",  # pages carry no fetch time
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": str(payload_bytes),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block) + (0 if revisit else payload_bytes)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\r\n]+", " ", url)
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": RECORD_ID.format(refers_to)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode(), block


def write_monolithic(folder: str):
    """A task function that writes its pages to one archive, compressed as a whole."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        # A name for each attempt: what a lost or repeated task has written is never read.
        name, out, records = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for page_id, url, html, refers_to in batch.itertuples(index=False):
                if out is None:
                    files.create_dir(root, recursive=True)
                    sink = files.open_output_stream(f"{root}/{name}", compression=None)
                    out = gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=LEVEL, mtime=0, filename="")
                payload = (html or "").encode("utf-8", "replace")
                head, block = record_head(page_id, url, refers_to, payload_digest(payload), len(payload))
                out.write(head + block)
                if refers_to is None:
                    out.write(payload)
                out.write(b"\r\n\r\n")
                records += 1
        if out is not None:
            out.close()
            sink.close()
            yield pd.DataFrame({"archive": [name], "records": [records]})

    return write


def read_head(stream: io.BufferedIOBase) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header as written and as fields; None at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
    raw, fields = [line], {}
    while (line := stream.readline()).strip():
        raw.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return b"".join(raw) + b"\r\n", fields


def split_members(source: io.RawIOBase, sink) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Copy a WARC stream record by record, each as its own gzip member.

    Yields offset, length and header fields of each member. Holds one chunk at
    a time, also of a record larger than memory. A stream that already has
    members is read in the same way.
    """
    stream = io.BufferedReader(gzip.GzipFile(fileobj=source), CHUNK)
    offset = 0
    while (found := read_head(stream)) is not None:
        head, fields = found
        member = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        length = sink.write(member.compress(head)) or 0
        left = int(fields["content-length"])
        while left:
            chunk = stream.read(min(left, CHUNK))
            if not chunk:
                raise EOFError(f"record {fields.get('warc-record-id')} ends {left} bytes early")
            left -= len(chunk)
            length += sink.write(member.compress(chunk)) or 0
        length += sink.write(member.compress(b"\r\n\r\n") + member.flush()) or 0
        yield offset, length, fields
        offset += length


def _normalise(source_folder: str, target_folder: str):
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                files, root = open_folder(source_folder)
                target, target_root = open_folder(target_folder)
                target.create_dir(target_root, recursive=True)
                name = f"{uuid.uuid4().hex}.warc.gz"
                with (
                    files.open_input_stream(f"{root}/{archive}", compression=None) as source,
                    target.open_output_stream(f"{target_root}/{name}", compression=None) as sink,
                ):
                    rows = []
                    for offset, length, fields in split_members(source, sink):
                        rows.append(
                            (name, offset, length, fields.get("warc-record-id"), fields.get("warc-type"))
                        )
                        if len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=["archive", "offset", "length", "record_id", "record_type"])
                            rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["archive", "offset", "length", "record_id", "record_type"])

    return rewrite


def normalise_archives(archives: DataFrame, source_folder: str, target_folder: str) -> DataFrame:
    """Rewrite each archive of ``archives.archive`` with one gzip member a record; returns the offset index.

    The index is stored as Parquet in the job's folder beside the archives and
    holds one row per record. It names only archives that were written to their
    end, so leftovers of failed tasks are never read. One task takes one
    archive; a record without a Content-Length or a cut archive fails the job.
    """
    count = max(1, archives.count())
    index = archives.select("archive").repartition(count).mapInPandas(
        _normalise(source_folder, target_folder), INDEX_SCHEMA
    )
    return materialised(index, "warc_index")


def _page_number(record_id: str | None) -> int | None:
    found = re.search(r"urn:page:(-?\d+)", record_id or "")
    return int(found[1]) if found else None


def parse_record(member: bytes) -> tuple:
    """Columns of :data:`RECORD_SCHEMA` from one gzip member."""
    stream = io.BytesIO(gzip.decompress(member))
    _, fields = read_head(stream)
    block = stream.read(int(fields["content-length"]))
    payload = block.partition(b"\r\n\r\n")[2]
    kind = fields.get("warc-type")
    page, url = _page_number(fields.get("warc-record-id")), fields.get("warc-target-uri")
    if kind == "revisit":
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        return page, url, kind, _page_number(fields.get("warc-refers-to")), digest, int(fields["payload-length"]), None
    return page, url, kind, None, payload_digest(payload), len(payload), payload


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, each by one ranged read (see :data:`RECORD_SCHEMA`).

    Digest and length of a response are taken from the payload as read back,
    those of a revisit from its header. A filter on the index limits what is read.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        columns = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for archive, members in batch.sort_values(["archive", "offset"]).groupby("archive", sort=False):
                rows, held = [], 0
                with files.open_input_file(f"{root}/{archive}") as source:
                    for offset, length in zip(members["offset"], members["length"]):
                        source.seek(int(offset))
                        rows.append(parse_record(source.read(int(length))))
                        held += rows[-1][5]
                        if held > 16 * CHUNK:
                            yield pd.DataFrame(rows, columns=columns, dtype=object)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // READ_BYTES))
    return index.repartition(int(tasks), "archive", F.expr(f"offset div {READ_BYTES // 8}")).mapInPandas(
        read, RECORD_SCHEMA
    )


def archive_pages(
    pages: DataFrame, min_revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> tuple[DataFrame, str]:
    """Write one WARC record per page; returns the written archives and their folder.

    Of pages whose payloads are equal and have at least ``min_revisit_bytes``
    bytes, the one with the smallest id is written as a response and the others
    as revisits that refer to it. A null page is an empty payload. Rows that
    repeat the smallest id are responses too. A page without an id is always a
    response. An empty table gives no archive. Other columns are not read.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = materialised(
        rows.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("bytes")), "warc_digests"
    ).where((F.col("bytes") >= min_revisit_bytes) & F.col("page_id").isNotNull())
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
    revisits = materialised(
        digests.join(first.where("pages > 1"), "digest")
        .where("page_id != refers_to")
        .groupBy(F.col("page_id").alias("revisit_id"), "digest")
        .agg(F.min("refers_to").alias("refers_to")),
        "warc_revisits",
    )
    typed = join_listed(
        rows,
        revisits,
        (F.col("page_id") == F.col("revisit_id")) & (F.sha1(payload) == F.col("digest")),
        "left",
    )
    folder = new_job_dir(pages.sparkSession, "warc")
    written = materialised(
        # Ids travel as text: pandas would turn a column with nulls into floats.
        typed.select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string")).mapInPandas(
            write_monolithic(f"{folder}/whole"), "archive string, records bigint"
        ),
        "warc_written",
    )
    return written, folder
