"""Writing web pages to WARC archives, and reading them back.

Records are range-sorted by page id into shards of similar size. The bounds
come from exact byte counts over ranges of ids, so the same pages always
give the same shards. Each shard is written by one task as gzip members, one
per record, and a new file starts when the compressed size reaches the limit.

A task writes under a temporary name and renames each finished file; a retry
repeats the same bytes under the same name. The files count only once the
manifest, written by Spark when all tasks have ended, lists them. Readers start
from the manifest.

Equal payloads of at least ``REVISIT_BYTES`` are stored once, with the largest
page id; the others become ``revisit`` records that name it. They keep the HTTP
header, and with it the length of the payload.

Archive folders may be in any store that ``pyarrow.fs`` opens and all
executors reach.

Odd rows: null html is an empty payload, a null url is left out, a null page
id is written and read as null. Rows that repeat the largest page id of a
payload are all written in full.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.joins import join_narrow
from tillroll.session import new_work_dir
from tillroll.tables import read_table

REVISIT_BYTES = 1000
#: Uncompressed bytes of a shard, and compressed bytes at which a file ends; pages shrink to a fifth or so.
SHARD_BYTES, FILE_BYTES = 64 << 20, 8 << 20
#: About so many ranges of ids over which bytes are counted to place the bounds of the shards.
RANGES = 8192
DATE = "2000-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, records long, compressed_bytes long"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _sha1(digest: bytes) -> str:
    return "sha1:" + b32encode(digest).decode()


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record; with ``refers_to`` it is a revisit without payload."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "WARC-Payload-Digest": _sha1(hashlib.sha1(payload).digest()),
        "WARC-Block-Digest": _sha1(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed stream; raises on a damaged block."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = _fields(stream)
        block = stream.read(int(fields["content-length"]))
        if _sha1(hashlib.sha1(block).digest()) != fields["warc-block-digest"] or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged WARC record {fields['warc-record-id']}")
        yield fields, block


def _fields(stream) -> dict[str, str]:
    pairs = (line.decode().rstrip("\r\n").partition(":") for line in iter(stream.readline, b"\r\n"))
    return {name.lower(): value.strip() for name, _, value in pairs}


def with_refers_to(pages: DataFrame) -> DataFrame:
    """``(page_id, url, html, refers_to)``: the page that holds the same payload, for all but that page itself."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    large = pages.where((F.octet_length("html") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
    stored = large.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    other = F.when(F.coalesce(F.col("page_id") != F.col("stored"), F.col("stored").isNotNull()), F.col("stored"))
    return join_narrow(pages, stored, ["digest"], "left").select("page_id", "url", "html", other.alias("refers_to"))


def _with_shard(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """``pages`` with a ``shard`` by ranges of ``page_id``, and the number of shards.

    Ranges lie between quantiles of the ids, taken from a sample by hash, so they
    hold about as many pages each, wherever the ids lie. A range with more than
    a shard's bytes is dealt over several by hash.
    """
    ids = pages.select("page_id").where("page_id is not null")
    share = min(1.0, RANGES / max(1, ids.count()))
    sample = ids.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct()
    bounds = np.sort(np.array([r.page_id for r in sample.collect()], np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids, "right") + 1)

    # Range 0 is for pages without an id.
    part = F.when(F.col("page_id").isNotNull(), range_of(F.coalesce("page_id", F.lit(0)))).otherwise(0)
    lengths = pages.select("page_id", (F.octet_length("html") + 500).alias("size"))
    sizes = dict(lengths.groupBy(part).agg(F.sum("size")).collect())
    first, parts, shard, filled = [], [], 0, 0
    for r in range(len(bounds) + 2):
        size = sizes.get(r, 0)
        if filled and filled + size > shard_bytes:
            shard, filled = shard + 1, 0
        first.append(shard)
        parts.append(max(1, -(-size // shard_bytes)))
        shard, filled = shard + parts[-1] - 1, filled + size
    places = pages.sparkSession.createDataFrame(list(zip(range(len(first)), first, parts)), "part int, first int, parts int")
    dealt = F.col("first") + F.pmod(F.xxhash64("page_id", "url"), "parts").cast("int")
    return pages.withColumn("part", part).join(F.broadcast(places), "part").withColumn("shard", dealt).drop("part", "first", "parts"), shard + 1


def _writer(folder: str, file_bytes: int):
    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        out, shard, number, done = None, None, 0, []

        def finish() -> None:
            if out is not None:
                out.close()
                name = f"pages-{shard:06d}-{number:04d}.warc.gz"
                store.move(temporary, f"{root}/{name}")
                done.append((name, records, size))

        for row in (r for part in parts for r in part.itertuples(index=False)):
            if out is None or row.shard != shard or size >= file_bytes:
                finish()
                number = number + 1 if row.shard == shard else 0
                shard, records, size = row.shard, 0, 0
                temporary = f"{root}/_{uuid.uuid4().hex}.tmp"
                out = store.open_output_stream(temporary, compression=None)
            whole = (None if pd.isna(v) else int(v) for v in (row.page_id, row.refers_to))
            page_id, refers_to = whole
            member = gzip.compress(record(page_id, row.url, row.html, refers_to), 6, mtime=0)
            out.write(member)
            records, size = records + 1, size + len(member)
        finish()
        yield pd.DataFrame(done, columns=["file", "records", "compressed_bytes"])

    return write


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives under ``folder``; returns the manifest.

    The manifest lists ``file``, ``records`` and ``compressed_bytes``; it is
    also stored as ``folder/manifest``.
    """
    spark = pages.sparkSession
    placed, shards = _with_shard(with_refers_to(pages), shard_bytes)
    # Whole numbers as text, since pandas would turn a column with nulls into floating point.
    texts = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}
    ordered = placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "page_id", "url", "html").withColumns(texts)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ordered.mapInPandas(_writer(folder, file_bytes), _MANIFEST).write.json(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST).json(f"{folder}/manifest")


def _reader(folder: str):
    def page(name: str | None) -> str | None:
        return (name or "").removeprefix("<urn:page:").rstrip(">") or None

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for file in (f for part in parts for f in part["file"]):
            with store.open_input_stream(f"{root}/{file}", compression=None) as raw, gzip.open(raw) as stream:
                rows = []
                for fields, block in read_records(stream):
                    http = io.BytesIO(block)
                    http.readline()
                    length = int(_fields(http)["content-length"])
                    digest = b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
                    kind = fields["warc-type"]
                    if kind == "response" and hashlib.sha1(http.read(length)).digest() != digest:
                        raise ValueError(f"damaged payload of {fields['warc-record-id']}")
                    names = page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, page(fields.get("warc-refers-to"))
                    rows.append((*names, length, b16encode(digest).decode().lower()))
                yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"])

    return read


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives that the manifest of ``folder`` lists, with digests checked."""
    manifest = spark.read.schema(_MANIFEST).json(f"{folder}/manifest")
    text_ids = _RECORD.replace("page_id long", "page_id string").replace("refers_to long", "refers_to string")
    records = manifest.repartition(max(1, manifest.count())).mapInPandas(_reader(folder), text_ids)
    return records.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back: payload size and digest, and which pages repeat another."""
    target = new_work_dir(spark, "web-archives")
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(spark, target).drop("url")
