"""Write pages to WARC files, deterministically and in shards, and read them back.

Records are dealt to shards by page id, between exact quantiles of the ids, and sorted. So the same
pages give the same files, as long as the number of shards stays. Every task writes gzip
members, one per record, and starts a new file once the current one reaches
`roll_bytes` compressed. Headers, lengths and digests are made anew from the
payload. Of equal payloads of `least_bytes` or more only the one with the
smallest page id is stored; others become revisit records that refer to it.

A file is written under a temporary name and moved when complete; a repeated task
writes the same bytes to the same name. The manifest, written last, lists the
files that count. The folder must be shared by all workers.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize
from orderlens.operators.ordering import exact_percentiles

ROLL_BYTES = 64 << 20
LEAST_BYTES = 100
WRITTEN_AT = "1970-01-01T00:00:00Z"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit keeps the digest and length of the payload it leaves out."""
    kind = "response" if refers_to is None else "revisit"
    http = _HTTP % len(payload)
    block = http + payload if refers_to is None else http
    headers = [
        ("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", f"sha256:{digest}"), ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _writer(folder: str, roll_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        shard, number, out, size, records = TaskContext.get().partitionId(), 0, None, 0, 0  # the task's place is its shard
        pending = f"{root}/pending-{uuid.uuid4().hex}"

        def close() -> pa.RecordBatch:
            out.close()
            name = f"shard-{shard:06d}-{number:05d}.warc.gz"
            store.move(pending, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"file": [name], "records": [records], "bytes": [size]})

        linked, links = None, {}  # the page of the last link rows, and its digests stored with other pages
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")]
            for i in range(batch.num_rows):
                page_id, url, payload, digest, refers_to = (c[i].as_py() for c in columns)
                if page_id != linked:
                    linked, links = page_id, {}
                if refers_to is not None:
                    links[digest] = refers_to
                    continue
                member = _member(_record(page_id, url, payload, digest, links.get(digest), date))
                if out is None:
                    out = store.open_output_stream(pending)
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= roll_bytes:
                    yield close()
                    number, out, size, records = number + 1, None, 0, 0
        if out is not None:
            yield close()
    return write


def write_archives(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, least_bytes: int = LEAST_BYTES,
                   date: str = WRITTEN_AT) -> DataFrame:
    """Write `pages` (page_id, url, html) to WARC files in the new folder `folder`; return the manifest.

    The manifest has file, records and bytes and lies in `folder`/manifest. A
    null html is an empty payload. Repeated page ids, which are numbers, get a record each. An empty table
    gives an empty manifest. Fails when the folder has a manifest already. There are
    `spark.sql.shuffle.partitions` shards.
    """
    spark = pages.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    digests = rows.where(F.length("payload") >= least_bytes).select("page_id", "digest")
    shared = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "refers_to")
    links = digests.join(shared, "digest").where("refers_to < page_id").distinct()
    # Links travel as rows of their own, ahead of their page, so that payloads are shuffled only once.
    records = rows.withColumn("refers_to", F.lit(None).cast(pages.schema["page_id"].dataType)).unionByName(
        links, allowMissingColumns=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = exact_percentiles(pages, "page_id", [i / parts for i in range(1, parts + 1)])
    edges = materialize(edges.select(F.array(*edges.columns).alias("edges"))).scalar()  # one list, a number per shard
    shard = F.size(F.filter("edges", lambda edge: edge < F.col("page_id")))
    placed = records.select("*", edges.alias("edges")).withColumn("shard", F.coalesce(shard, F.lit(0)))
    ordered = placed.drop("edges").repartitionById(parts, "shard").sortWithinPartitions(
        "page_id", F.col("refers_to").isNull(), "digest", "url")
    written = ordered.mapInArrow(_writer(folder, roll_bytes, date), "file string, records long, bytes long")
    written.write.mode("errorifexists").json(f"{folder}/manifest")
    return spark.read.schema("file string, records long, bytes long").json(f"{folder}/manifest")


def _members(stream) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    data, unpacker, found = stream.read(1 << 20), zlib.decompressobj(31), []
    while data:
        found.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(found)
            unpacker, found = zlib.decompressobj(31), []
        data = data or stream.read(1 << 20)
    if found:
        raise ValueError("the archive ends inside a record")


def parse_record(record: bytes) -> dict:
    """Fields of one record; the digest of a stored payload is computed and must match its header."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rsplit(b": ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its header")
    number = lambda name: fields[name][len("<urn:page:"):-1] if name in fields else None
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_bytes": size, "payload_digest": digest, "refers_to": number("WARC-Refers-To"), "payload": payload}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """Read the archives that the manifest of `folder` lists: one row per record.

    Files are streamed, so memory follows the largest record. Payloads, if asked for, are null for revisits.
    """
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to"] + ["payload"] * with_payload

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"]:
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for record in _members(stream):
                        row = parse_record(record)
                        row["payload"] = row["payload"] if row["record_type"] == "response" else None
                        rows.append([row[n] for n in names])
                        held += len(record) * with_payload + 500
                        if held > 8 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.schema("file string").json(f"{folder}/manifest")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = files.repartition(parts, "file").mapInPandas(
        read, "page_id string, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to string" + ", payload binary" * with_payload)
    whole = lambda c: F.col(c).try_cast("long").alias(c)
    return text.select(whole("page_id"), *names[1:5], whole("refers_to"), *names[6:])
