"""Web pages in WARC 1.1 archives that are compressed yet open to random access.

Records are grouped into frames, each a Zstandard stream of its own. A seek table at the end of the
file, itself a frame that decoders skip, lists the frames' sizes (the public "seekable format").
The index says for each record in which frame it is and where in the frame, so reading one record
takes one short read and one small decompression. Payloads seen before are stored as revisits.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import saved, spread

FRAME_BYTES = 1 << 20
SKIPPED_FRAME, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "record_id string, bundle string, frame_start long, frame_bytes long, offset long, length long"
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _id(name: str) -> str:
    return f"<urn:record:{quote(name, safe='')}>"


def _name(id_: str | None) -> str | None:
    return None if id_ is None else unquote(id_.removeprefix("<urn:record:").removesuffix(">"))


def _record(row: dict, date: str) -> bytes:
    revisit = row["refers_to"] is not None
    body = HTTP if revisit else HTTP + (row["payload"] or b"")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _id(row["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "urn:unknown", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Payload-Length": row["payload_bytes"],
        "WARC-Profile": REVISIT if revisit else None,
        "WARC-Refers-To": _id(row["refers_to"]) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of a decompressed frame, one after the other."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start, size = end + 4, int(fields["Content-Length"])
        payload = data[data.index(b"\r\n\r\n", start) + 4 : start + size]
        revisit = fields["WARC-Type"] == "revisit"
        yield {
            "record_id": _name(fields["WARC-Record-ID"]),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": _name(fields.get("WARC-Refers-To")),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": int(fields["WARC-Payload-Length"]) if revisit else len(payload),
            "payload": None if revisit else payload,
        }
        at = start + size + 4


class BundleWriter:
    """Writes records to one bundle and says where each of them is."""

    def __init__(self, uri: str):
        import zstandard

        files, path = pafs.FileSystem.from_uri(uri)
        self._uri, self._file = uri, files.open_output_stream(path, compression=None)
        self._compress = zstandard.ZstdCompressor(level=3).compress
        self._frame, self._held, self._written, self._sizes = [], 0, 0, []

    def add(self, name: str, record: bytes) -> list[dict]:
        """Add a record; returns the places of the frame that it filled, if it did."""
        self._frame.append((name, record))
        self._held += len(record)
        return self._flush() if self._held >= FRAME_BYTES else []

    def _flush(self) -> list[dict]:
        if not self._frame:
            return []
        data = self._compress(b"".join(record for _, record in self._frame))
        places, offset = [], 0
        for name, record in self._frame:
            places.append({"record_id": name, "bundle": self._uri, "frame_start": self._written, "frame_bytes": len(data), "offset": offset, "length": len(record)})
            offset += len(record)
        self._file.write(data)
        self._sizes.append((len(data), self._held))
        self._written += len(data)
        self._frame, self._held = [], 0
        return places

    def close(self) -> list[dict]:
        places = self._flush()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self._sizes)
        footer = struct.pack("<IBI", len(self._sizes), 0, SEEK_TABLE)
        self._file.write(struct.pack("<II", SKIPPED_FRAME, len(entries) + len(footer)) + entries + footer)
        self._file.close()
        return places


def frames_of(uri: str) -> list[tuple[int, int]]:
    """(start, compressed bytes) of a bundle's frames, from its seek table."""
    files, path = pafs.FileSystem.from_uri(uri)
    with files.open_input_file(path) as file:
        size = file.size()
        count, _, mark = struct.unpack("<IBI", file.read_at(9, size - 9))
        if mark != SEEK_TABLE:
            raise ValueError(f"{uri} has no seek table")
        sizes = struct.unpack(f"<{2 * count}I", file.read_at(8 * count, size - 9 - 8 * count))[::2]
    starts = [0]
    for compressed in sizes:
        starts.append(starts[-1] + compressed)
    return list(zip(starts, sizes))


def read_frame(uri: str, start: int, size: int) -> bytes:
    import zstandard

    files, path = pafs.FileSystem.from_uri(uri)
    with files.open_input_file(path) as file:
        return zstandard.ZstdDecompressor().decompressobj().decompress(file.read_at(size, start))


def read_record(place: dict) -> dict:
    """One record by its row of the index."""
    frame = read_frame(place["bundle"], place["frame_start"], place["frame_bytes"])
    return next(parse_records(frame[place["offset"] : place["offset"] + place["length"]]))


def with_revisits(pages: DataFrame, key: str, payload: str, min_bytes: int = 100) -> DataFrame:
    """Add ``payload_digest`` (SHA-256, hex), ``payload_bytes`` and ``refers_to``: of rows with equal
    payloads of at least ``min_bytes``, all refer to the smallest key, and its own row to nothing.

    A null payload counts as empty. A null key refers to nothing and is never referred to. The smallest
    keys are written before their join, so that Spark can deal out the rows of one common payload.
    """
    data = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.withColumns({"payload_digest": F.sha2(data, 256), "payload_bytes": F.octet_length(data).cast("long")})
    rows = rows.drop("refers_to")
    firsts = rows.filter(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(F.min(key).alias("__first"), F.count(key).alias("__n"))
    rows = rows.join(saved(firsts.filter("__n > 1").drop("__n"), "first-payloads"), "payload_digest", "left")
    return rows.withColumn("refers_to", F.when(F.col("__first") != F.col(key), F.col("__first"))).drop("__first")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row to bundles in ``folder`` and return the index, see ``INDEX``.

    Each task writes bundles of its own, under new names. Only bundles in the index count, so what
    a lost or repeated task leaves behind is never read.
    """
    rows = with_revisits(pages.select(key, url, payload), key, payload)
    rows = rows.select(
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("record_id"),
        F.col(url).cast("string").alias("url"),
        F.when(F.col("refers_to").isNull(), F.col(payload).cast("binary")).alias("payload"),
        "payload_digest",
        "payload_bytes",
        F.col("refers_to").cast("string").alias("refers_to"),
    )
    files, path = pafs.FileSystem.from_uri(folder)
    files.create_dir(path)
    schema = pa.schema([("record_id", pa.string()), ("bundle", pa.string()), *((c, pa.int64()) for c in ("frame_start", "frame_bytes", "offset", "length"))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            places = []
            for at in range(batch.num_rows):
                writer = writer or BundleWriter(os.path.join(folder, f"{uuid.uuid4().hex}.warc.zst"))
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                places += writer.add(row["record_id"], _record(row, date))
            yield pa.RecordBatch.from_pylist(places, schema)
        if writer:
            yield pa.RecordBatch.from_pylist(writer.close(), schema)

    return saved(rows.mapInArrow(write, INDEX), "archive-index")


def read_archives(bundles: DataFrame, payloads: bool = True) -> DataFrame:
    """All records, see ``RECORDS``, of the archives named in column ``bundle``. Of responses, digest
    and length are those of the payload as read. Without ``payloads``, these are left null."""

    def list_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("bundle").to_pylist():
                frames = frames_of(uri)
                starts, sizes = [start for start, _ in frames], [size for _, size in frames]
                yield pa.RecordBatch.from_pydict({"bundle": [uri] * len(starts), "start": pa.array(starts, pa.int64()), "size": pa.array(sizes, pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in RECORDS.split(", "))])
        for batch in batches:
            for place in batch.to_pylist():
                records = list(parse_records(read_frame(place["bundle"], place["start"], place["size"])))
                for record in records:
                    if record["record_type"] == "response":
                        record["payload_digest"] = sha256(record["payload"]).hexdigest()
                    if not payloads:
                        record["payload"] = None
                yield pa.RecordBatch.from_pylist(records, schema)

    frames = bundles.select("bundle").distinct().mapInArrow(list_frames, "bundle string, start long, size long")
    return spread(frames, 32, "bundle", "start").mapInArrow(read, RECORDS)
