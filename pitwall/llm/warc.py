"""Web archives of pages, with an index of byte ranges to read records by.

Every record is a gzip member of its own, so that any record can be read by its offset and
length. The index table lists them with URL and digest; readers sort the wanted records by
file and offset and fetch neighbouring ones in one read.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import saved

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records up to so many bytes apart are read together, up to so many bytes at once.
GAP, MOST_AT_ONCE = 64 << 10, 8 << 20


def _record(page: dict, date: str) -> bytes:
    """A response record, or a revisit record that has the response's headers but no payload."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page['page_id']}>"),
            ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if page["url"] is not None:
        head.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])))
    if revisit:
        head += [("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<urn:page:{page['refers_to']}>")]
    whole = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(whole.encode() + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page below ``folder`` and return the index of the records.

    The payload is the html in UTF-8; NULL is empty. Of pages with equal payloads of at least
    ``least_bytes`` bytes, the one with the smallest page_id is a response and the others
    revisit it. The index has path, offset, length, url, sha1, page_id.

    Rows that repeat the smallest page_id are all responses, as are equal payloads without any
    page_id. Other columns are not read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = None
        for batch in batches:
            if file is None and batch.num_rows:
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                name, offset = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
                file = store.open_output_stream(f"{root}/{name}", compression=None)
            for i in range(0, batch.num_rows, 256):
                index = []
                for page in batch.slice(i, 256).to_pylist():
                    file.write(record := _record(page, date))
                    index.append({"path": f"{folder}/{name}", "offset": offset, "length": len(record), "url": page["url"],
                                  "sha1": page["sha1"], "page_id": page["page_id"]})
                    offset += len(record)
                yield pa.RecordBatch.from_pylist(index, schema)
        if file:
            file.close()

    schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
                        ("sha1", pa.string()), ("page_id", pa.int64())])
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha1(html).alias("sha1"),
                        F.octet_length(html).cast("long").alias("payload_bytes"))
    repeated = saved(rows.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1")
                     .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    typed = rows.join(repeated, "sha1", "left").withColumn("refers_to", F.expr("if(page_id <=> first_id, null, first_id)"))
    return saved(typed.drop("first_id").mapInArrow(write, "path string, offset long, length long, url string, sha1 string, page_id long"),
                 "warc-index")


def _parsed(record: bytes) -> dict:
    """Page id, payload size and digest, type, reference and payload of one record."""
    head, block = zlib.decompress(record, 31).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    page, to = (fields.get(k, "").removeprefix("<urn:page:").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return {"page_id": int(page) if page != "None" else None, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
            "refers_to": int(to) if to else None, "html": payload.decode() if fields["WARC-Type"] == "response" else None}


def read_warc(index: DataFrame) -> DataFrame:
    """The records that rows of an index point to: page_id, payload_bytes, payload_digest,
    record_type, refers_to and html (NULL for revisits)."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for batch in batches:
            spans: list[list[dict]] = []
            for row in batch.to_pylist():
                last = spans[-1][-1] if spans else None
                if last and last["path"] == row["path"] and row["offset"] - last["offset"] - last["length"] <= GAP \
                        and row["offset"] + row["length"] - spans[-1][0]["offset"] <= MOST_AT_ONCE:
                    spans[-1].append(row)
                else:
                    spans.append([row])
            for span in spans:
                if path != span[0]["path"]:
                    store, name = fs.FileSystem.from_uri(path := span[0]["path"])
                    file = store.open_input_file(name)
                start = span[0]["offset"]
                data = file.read_at(span[-1]["offset"] + span[-1]["length"] - start, start)
                yield pa.RecordBatch.from_pylist(
                    [_parsed(data[r["offset"] - start:r["offset"] - start + r["length"]]) for r in span], schema)

    # The index is small, but what it points to is not: a given number keeps its partitions apart.
    archives = max(1, index.select("path").distinct().count())
    ordered = index.select("path", "offset", "length").repartition(archives, "path").sortWithinPartitions("path", "offset")
    return ordered.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                    "refers_to long, html string")
