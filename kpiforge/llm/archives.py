"""Convert legacy ARC archives to WARC, and read both.

Archives are read line by line through Spark, from any store it can open, and cut into records by the
lengths that their headers declare, so memory holds one record and payloads may contain anything. They
must be compressed with gzip, as is usual, so that Spark never splits a file.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.frequent_keys import with_group_winner
from kpiforge.llm.storage import stored

# Fields of an ARC header line by the version that the file's first record states.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
CAPTURE = "url string, ip string, date string, mime string, number long, http binary, payload binary, payload_digest string"
CAPTURE_TYPES = pa.schema([*((name, pa.string()) for name in ("url", "ip", "date", "mime")), ("number", pa.int64()),
                           ("http", pa.binary()), ("payload", pa.binary()), ("payload_digest", pa.string())])
RECORD = "number long, payload_bytes long, payload_digest string, record_type string, record_id string, original_id string"
RECORD_TYPES = pa.schema([("number", pa.int64()), ("payload_bytes", pa.int64()), *(
    (name, pa.string()) for name in ("payload_digest", "record_type", "record_id", "original_id"))])
MIN_REVISIT_BYTES = 100
BATCH_ROWS, BATCH_BYTES = 500, 4 << 20


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches of at most `BATCH_ROWS` rows or about `BATCH_BYTES` of binary values."""
    kept: list[tuple] = []
    size = 0
    for row in rows:
        kept.append(row)
        size += sum(len(value) for value in row if isinstance(value, bytes))
        if len(kept) >= BATCH_ROWS or size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*kept), schema.types)], schema=schema)
            kept, size = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*kept), schema.types)], schema=schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files below `path`, in order within each file."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))


class LineStream:
    """The bytes of one file after another, from the rows of `read_lines`."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.rows = (row for batch in batches for row in zip(batch["file"].to_pylist(), batch["line"].to_pylist()))
        self.file, self.line = next(self.rows, (None, None))

    def next_line(self) -> bytes:
        """The next line of the current file without its break; the file's end counts as empty lines."""
        file, line = self.file, self.line
        self.file, self.line = next(self.rows, (None, None))
        self.ended = self.file != file
        return line

    def take(self, length: int) -> bytes:
        """The next `length` bytes; what is left of their last line comes next."""
        parts, size, self.ended = [], 0, False
        while size < length and self.file is not None and not self.ended:
            if size + len(self.line) + 1 > length:
                parts.append(self.line[: length - size])
                self.line = self.line[length - size :]
                size = length
            else:
                parts.append(self.next_line() + b"\n")
                size += len(parts[-1])
        return b"".join(parts)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with the empty line after them, and the body; a block that is not HTTP is all body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, body = block.partition(b"\r\n\r\n")
    return head + gap, body


def header_value(headers: bytes, name: str) -> str | None:
    """The first value of a header, in HTTP or WARC headers."""
    for line in headers.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def arc_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record but the one that describes the file.

    Fields are counted from the right, because a URL may hold spaces. Lines that are no header are skipped.
    """
    stream, version, file = LineStream(batches), "1", None
    while stream.file is not None:
        if stream.file != file:
            file, version = stream.file, "1"
        line = stream.next_line().decode("utf-8", "replace").rstrip("\r")
        described = line.startswith("filedesc://")
        names = ARC_FIELDS["1" if described else version]
        values = line.rsplit(" ", len(names) - 1)
        if len(values) < len(names) or not values[-1].isdigit():
            continue
        block = stream.take(int(values[-1]))
        if described:
            version = block.decode("utf-8", "replace").split(" ", 1)[0]
            version = version if version in ARC_FIELDS else "1"
        else:
            yield dict(zip(names, values)), block


def read_captures(spark: SparkSession, path: str, number_header: str) -> DataFrame:
    """All captures of ARC archives, with the number that an HTTP header gives each."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for fields, block in arc_records(batches):
            http, payload = split_http(block)
            number = header_value(http, number_header)
            yield (fields["url"], fields["ip"], fields["date"], fields["type"], int(number) if number else None, http, payload,
                   hashlib.sha256(payload).hexdigest())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(rows(batches), CAPTURE_TYPES)

    return read_lines(spark, path).mapInArrow(run, CAPTURE)


@dataclass(frozen=True)
class WarcRecord:
    """One record, with identifiers and times made from what an ARC header holds."""

    capture: dict
    original: int | None

    @staticmethod
    def identifier(number: int | None, digest: str, url: str = "", date: str = "") -> str:
        name = f"{number}/{digest}" if number is not None else f"{url} {date} {digest}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"

    def to_bytes(self) -> bytes:
        """The record without the two line breaks that end it."""
        c = self.capture
        date = c["date"].ljust(14, "0")
        http = bool(c["http"])
        revisit = self.original is not None
        block = c["http"] + (b"" if revisit else c["payload"])
        headers = {
            "WARC-Type": "revisit" if revisit else "response" if http else "resource",
            "WARC-Record-ID": self.identifier(c["number"], c["payload_digest"], c["url"], c["date"]),
            "WARC-Target-URI": c["url"], "WARC-IP-Address": c["ip"],
            "WARC-Date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
            "Content-Type": "application/http; msgtype=response" if http else c["mime"],
            "WARC-Payload-Digest": f"sha256:{c['payload_digest']}",
            "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
        if revisit:
            headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                        "WARC-Refers-To": self.identifier(self.original, c["payload_digest"])}
        head = "".join(f"{name}: {value}\r\n" for name, value in (headers | {"Content-Length": str(len(block))}).items())
        return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def convert(spark: SparkSession, arc_path: str, warc_path: str, number_header: str = "X-Capture-Number") -> None:
    """Write the captures below `arc_path` as WARC archives to the new folder `warc_path`.

    Of captures with equal payloads of at least 100 bytes, the one with the smallest number is stored
    whole and the others refer to it. A capture without a number is always stored whole.
    """
    captures = read_captures(spark, arc_path, number_header)
    known = stored(captures.where("number is not null").select(
        "number", "payload_digest", F.octet_length("payload").alias("size")), "payload-digests")
    large = known.where(F.col("size") >= MIN_REVISIT_BYTES)
    again = with_group_winner(large, "payload_digest", "number").where("number != first_id").select(
        "number", F.col("first_id").alias("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [WarcRecord(capture, capture.pop("original")).to_bytes() for capture in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])

    records = captures.join(again, "number", "left").mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string")).write.options(
        compression="gzip", lineSep="\r\n\r\n", **{"zlib.compress.level": "BEST_SPEED"}).text(warc_path)


def warc_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
    """Headers and block of every WARC record."""
    stream = LineStream(batches)
    while stream.file is not None:
        lines = [stream.next_line()]
        if not lines[0].startswith(b"WARC/"):
            continue
        while lines[-1] not in (b"\r", b"") and stream.file is not None:
            lines.append(stream.next_line())
        headers = b"\n".join(lines)
        yield headers, stream.take(int(header_value(headers, "Content-Length") or 0))


def read_warc(spark: SparkSession, path: str, number_header: str = "X-Capture-Number") -> DataFrame:
    """List the records of WARC archives.

    Returns `number`, `payload_bytes` and `payload_digest` of the full payload, also where a record only
    refers to it, `record_type`, and `refers_to`, the number of the record that holds the payload.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for headers, block in warc_records(batches):
            http, payload = split_http(block)
            kind, number = header_value(headers, "WARC-Type"), header_value(http, number_header)
            size, digest = len(payload), (header_value(headers, "WARC-Payload-Digest") or "").removeprefix("sha256:")
            if kind == "revisit":
                size = int(header_value(http, "Content-Length") or 0)
            else:
                digest = hashlib.sha256(payload).hexdigest()
            yield (int(number) if number else None, size, digest, kind, header_value(headers, "WARC-Record-ID"),
                   header_value(headers, "WARC-Refers-To"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(listed(batches), RECORD_TYPES)

    rows = read_lines(spark, path).mapInArrow(run, RECORD)
    rows = stored(rows, "warc-records")
    meant = rows.where("original_id is not null").select(F.col("original_id").alias("record_id")).distinct()
    originals = rows.join(meant, "record_id").select(F.col("record_id").alias("original_id"), F.col("number").alias("refers_to"))
    return rows.drop("record_id").join(originals, "original_id", "left").drop("original_id")
