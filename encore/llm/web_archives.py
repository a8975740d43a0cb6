"""Write web pages to WARC archives and read them back.

Pages are numbered in the order of their ids and dealt to shards by that
number, so the same pages always give the same files.  A task writes a shard in
order and begins another file when the compressed size of one is reached.
Files get temporary names; they count once they are renamed and the manifest
that lists them is written, so a lost or repeated task leaves no half archive.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.arrays import pieces
from encore.operators.numbering import number_rows
from encore.session import fresh_path
from encore.sources.plays import read_table

MANIFEST = "shard int, number int, written string, file string, records long, bytes long, sha256 string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
#: Shards at most; their first ids go to every task.
MOST_SHARDS = 10_000
#: Payloads below this size are never written as references to others.
LEAST_SHARED = 100


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder that driver and executors share."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def record(page: dict, date: str) -> bytes:
    """One record of an archive, compressed as a member of its own."""
    payload = (page["html"] or "").encode()
    digest = page["digest"]
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] is not None else "response",
        "WARC-Record-ID": f"<urn:uuid:{_record_id(page['page_id'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": "" if page["page_id"] is None else page["page_id"],
        "Payload-Length": len(payload),
    }
    if page["refers_to"] is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:uuid:{_record_id(page['refers_to'])}>"
        headers["Refers-To-Page-ID"] = page["refers_to"]
        payload = b""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    headers |= {"Content-Type": "application/http;msgtype=response", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def _record_id(page_id: int | None) -> uuid.UUID:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}")


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 64 << 20, shard_pages: int = 2_000, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page below ``folder`` and return the manifest of its files.

    ``pages`` has page_id, url and html; other columns are left out.  The
    payload is the html in UTF-8, empty for null.  Of equal payloads of at
    least 100 bytes the page with the smallest page_id is a response and the
    others are revisits that refer to it.  ``date`` is the time of capture that
    the headers carry.  page_id must be unique; a row without one is written as
    a response.  ``folder`` must be new and reachable from all executors.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"))
    facts = pages.where("page_id is not null").select("page_id", "digest", F.octet_length(html).alias("n")).checkpoint()
    shared = facts.where(F.col("n") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("c")).where("c > 1")
    references = facts.join(shared, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()

    numbered = number_rows(facts.select("page_id", "digest"), [F.col("page_id"), F.col("digest")])
    each = max(shard_pages, -(-facts.count() // MOST_SHARDS))
    edges = numbered.where(F.col("idx") % each == 0).select("page_id").toArrow().column(0).to_numpy()
    edges = np.sort(edges)[1:]

    @F.pandas_udf("int")
    def shard(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, page_id.fillna(-(2**63)).astype("int64"), side="right"))

    # References travel as rows of their own that sort before their pages, so
    # that the payloads are shuffled only once.
    rows = pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(references, allowMissingColumns=True)
    rows = rows.withColumn("shard", shard("page_id")).repartition("shard")
    rows = rows.sortWithinPartitions("shard", F.col("page_id").asc_nulls_last(), "digest", F.col("refers_to").asc_nulls_last(), "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        store.create_dir(f"{root}/unfinished", recursive=True)
        entry, out, check, reference = None, None, None, {}

        def ended() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([entry | {"sha256": check.hexdigest()}], schema=_schema(MANIFEST))

        for piece in pieces(batches, "html", 1 << 20):
            for page in piece.to_pylist():
                if page["refers_to"] is not None:
                    reference = page
                    continue
                if reference and (page["page_id"], page["digest"]) == (reference["page_id"], reference["digest"]):
                    page["refers_to"] = reference["refers_to"]
                if entry and (page["shard"] != entry["shard"] or entry["bytes"] >= file_bytes):
                    yield ended()
                    entry = {"shard": page["shard"], "number": entry["number"] + 1 if page["shard"] == entry["shard"] else 0}
                elif not entry:
                    entry = {"shard": page["shard"], "number": 0}
                if "written" not in entry:
                    name = f"pages-{entry['shard']:06d}-{entry['number']:04d}"
                    entry |= {"written": f"unfinished/{name}-{uuid.uuid4().hex}", "file": f"{name}.warc.gz", "records": 0, "bytes": 0}
                    out, check = store.open_output_stream(f"{root}/{entry['written']}", compression=None), hashlib.sha256()
                data = record(page, date)
                out.write(data)
                check.update(data)
                entry["records"] += 1
                entry["bytes"] += len(data)
        if entry:
            yield ended()

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                # A repeated task finds its files renamed already.
                if store.get_file_info(f"{root}/{entry['written']}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{entry['written']}", f"{root}/{entry['file']}")
            yield batch

    written = rows.mapInArrow(write, MANIFEST).checkpoint()
    written.mapInArrow(publish, MANIFEST).drop("written").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _schema(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files in the manifest of ``folder``, each payload checked against its digest.

    A revisit has no payload of its own; its size and digest are those of the
    page that it refers to.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as archive:
                    for row in records(archive):
                        rows.append(row)
                        size += len(row["payload"] or b"")
                        if size > 1 << 22 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema=_schema(RECORDS))
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_schema(RECORDS))

    # With a number given, Spark leaves the tasks as they are: about one per file.
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(read, RECORDS)


def records(archive: gzip.GzipFile) -> Iterator[dict]:
    """Parse the records of one archive that :func:`write_archives` wrote."""
    while archive.readline():
        headers = {}
        while line := archive.readline().rstrip(b"\r\n"):
            key, _, value = line.decode().partition(":")
            headers[key] = value.strip()
        block = archive.read(int(headers["Content-Length"]))
        archive.read(4)
        payload, digest = block.partition(b"\r\n\r\n")[2], headers["WARC-Payload-Digest"].partition(":")[2]
        response = headers["WARC-Type"] == "response"
        if response and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{headers['WARC-Record-ID']}: the payload does not match its digest")
        yield {
            "page_id": int(headers["Page-ID"]) if headers["Page-ID"] else None,
            "payload_bytes": len(payload) if response else int(headers["Payload-Length"]),
            "payload_digest": digest,
            "record_type": headers["WARC-Type"],
            "refers_to": None if response else int(headers["Refers-To-Page-ID"]),
            "url": headers["WARC-Target-URI"],
            "payload": payload if response else None,
        }


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages of a folder to archives in the shared folder and list the records read back."""
    target = fresh_path(spark, "web-archives")
    write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(spark, target).drop("url", "payload")
