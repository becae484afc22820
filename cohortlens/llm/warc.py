"""Write WARC archives of web pages and read them back in parallel.

Every record is a gzip member of its own, as the format asks for, so reading
can start at any member.  Spark's text source splits the archives into byte
ranges and cuts them at the gzip magic number; a task owns what begins in its
range.  The magic number may also occur inside compressed data, so a piece
counts as a record only if its header decodes, and is otherwise joined to the
pieces before it until the member is whole.  Members torn over a range's end
in this way are mended in a second, small step.

Pages with equal payloads of at least 100 bytes are stored once: the smallest
page id is the response, and the others revisit it.  Null pages count as empty.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import new_work_dir

MAGIC = b"\x1f\x8b\x08"
LEAST_SHARED = 100
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record_member(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with one record.

    Members end in a zero byte, the top of their length field, which the text
    writer adds as its line separator.  A record of 16 MB or more gets an
    empty member behind it for that.
    """
    body = b"" if refers_to is not None else payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', url or '')}", f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}",
        *([] if refers_to is None else ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]),
        "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(body)}",
    ]
    pack = lambda data: (c := zlib.compressobj(5, zlib.DEFLATED, 31)).compress(data) + c.flush()
    member = pack("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")
    return member if member[-1] == 0 else member + pack(b"")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write (page_id, url, html) as archives below ``path``."""
    pages = pages.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256))
    large = F.octet_length("html") >= LEAST_SHARED
    shared = pages.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = pages.join(shared, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = lambda x: None if pd.isna(x) else int(x)
        for batch in batches:
            yield pd.DataFrame({"value": [
                record_member(whole(i), url, (html or "").encode(), digest, whole(first))[:-1]
                for i, url, html, digest, first in batch.itertuples(index=False)]})

    rows = rows.select("page_id", "url", "html", "digest", "refers_to").mapInPandas(members, "value binary")
    rows.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def _parse(member: bytes) -> tuple[tuple, bytes] | None:
    """The record of the first gzip member and the bytes behind it; None if it isn't whole."""
    unpack = zlib.decompressobj(31)
    try:
        data = unpack.decompress(member)
    except zlib.error:
        return None
    if not unpack.eof:
        return None
    if not data:
        return (), unpack.unused_data
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith("WARC/"):
        return None
    fields = dict(x.split(": ", 1) for x in lines[1:] if ": " in x)
    number = lambda x: int(m[1]) if (m := re.search(r"(-?\d+)>?$", x or "")) else None
    payload = rest[:int(fields["Content-Length"])]
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")
    record = (number(fields.get("WARC-Record-ID")), fields.get("WARC-Target-URI"), fields["WARC-Type"], number(fields.get("WARC-Refers-To")),
              int(fields.get("X-Payload-Length", len(payload))), digest, payload)
    return record, unpack.unused_data


def _take_records(held: bytes) -> tuple[list[tuple], bytes]:
    """All whole records at the start of ``held``, and what is left."""
    found = []
    while held and (first := _parse(held)) is not None:
        record, held = first
        found += [record] * bool(record)
    return found, held


def _starts_member(piece: bytes) -> bool:
    """Whether a piece begins with a gzip header whose data decode to a record or to nothing."""
    try:
        start = zlib.decompressobj(31).decompress(piece, 5)
    except zlib.error:
        return False
    return start in (b"", b"WARC/")


def _join_pieces(pieces: Iterator[tuple[str, int, bytes]]) -> Iterator[tuple]:
    """Records, and as (file, start, nth, bytes) what is not whole within its byte range."""
    place, held, nth = None, b"", 0
    for file, start, piece in pieces:
        if (file, start) != place:
            if held:
                yield (*place, nth, held)
            place, held, nth = (file, start), b"", 0
        if not piece:
            continue
        if held and _starts_member(MAGIC + piece) and _parse(held) is None and _parse(MAGIC + piece) is not None:
            yield (*place, nth, held)
            held, nth = b"", nth + 1
        records, held = _take_records(held + MAGIC + piece)
        yield from records
    if held:
        yield (*place, nth, held)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``."""
    lines = spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
    pieces = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("piece"))
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]

    def frame(found: list[tuple]) -> pd.DataFrame:
        rows = [(*x, None, None, None, None) if len(x) == 7 else (*[None] * 7, *x) for x in found]
        out = pd.DataFrame(rows, columns=[*names, "file", "start", "nth", "torn"])
        return out.astype({c: "Int64" for c in ("page_id", "refers_to", "payload_bytes", "start", "nth")})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []
        size = 0
        for x in _join_pieces(r for b in batches for r in b.itertuples(index=False, name=None)):
            found.append(x)
            size += len(x[-1])
            if size > 16_000_000 or len(found) >= 5000:
                yield frame(found)
                found, size = [], 0
        yield frame(found)

    def mend(torn: pd.DataFrame) -> pd.DataFrame:
        held, found = b"", []
        for piece in torn.sort_values(["start", "nth"])["torn"]:
            records, held = _take_records(held + piece)
            found += records
        if held:
            raise ValueError(f"{torn['file'].iloc[0]} ends within a record")
        return frame(found)[names]

    both = pieces.mapInPandas(read, f"{RECORD_SCHEMA}, file string, start long, nth long, torn binary")
    mended = both.where("torn is not null").groupBy("file").applyInPandas(mend, RECORD_SCHEMA)
    return both.where("torn is null").select(*names).unionByName(mended)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each record."""
    path = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
