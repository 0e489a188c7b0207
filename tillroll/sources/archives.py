"""ZIP archives of daily order files.

Spark has no ZIP reader, so archives are opened on the executors with
``mapInArrow``: each task receives archive rows (name and bytes, as read by
``read_archives`` from storage) and yields one small Arrow batch per member,
so an archive's members stream out one at a time instead of being gathered
anywhere. An archive that cannot be opened yields a single row carrying the
error instead of members. A ZIP does not split, so one archive is the unit of
parallelism; loads write the member rows once and parse them from that
table, with the file scan's parallelism rather than one task per archive.
"""

from __future__ import annotations

import io
import logging
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.session import new_work_dir
from tillroll.sources import documents

# The functions here run in Python workers on the executors; pickling this module
# by value ships them whole, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

MEMBER_SCHEMA = (
    "archive_name string, entry_idx int, entry_name string, is_dir boolean, n_bytes bigint, content binary, error string"
)

_ARROW_SCHEMA = pa.schema(
    [
        ("archive_name", pa.string()),
        ("entry_idx", pa.int32()),
        ("entry_name", pa.string()),
        ("is_dir", pa.bool_()),
        ("n_bytes", pa.int64()),
        ("content", pa.binary()),
        ("error", pa.string()),
    ]
)


def _batch(name, idx, entry, is_dir, n, content, error) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {
            "archive_name": [name],
            "entry_idx": [idx],
            "entry_name": [entry],
            "is_dir": [is_dir],
            "n_bytes": [n],
            "content": [content],
            "error": [error],
        },
        schema=_ARROW_SCHEMA,
    )


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("archive_name").to_pylist()
        blobs = batch.column("content")
        for i, name in enumerate(names):
            blob = blobs[i].as_py()
            try:
                archive = zipfile.ZipFile(io.BytesIO(blob or b""))
                members = archive.infolist()
            except (zipfile.BadZipFile, OSError, ValueError, EOFError) as e:
                yield _batch(name, None, None, None, None, None, f"cannot open archive: {e}")
                continue
            for idx, info in enumerate(members):
                try:
                    content, error = archive.read(info), None
                except (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError) as e:  # RuntimeError: encrypted
                    content, error = None, f"cannot read member: {e}"
                yield _batch(name, idx, info.filename, info.filename.endswith("/"), info.file_size, content, error)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """ZIP files under ``path`` from storage as ``(archive_name, content)`` rows."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", True)
        .load(path)
        .select(F.col("path").alias("archive_name"), "content")
    )


def archive_members(archives: DataFrame) -> DataFrame:
    """Every member of every archive, plus one error row per archive that cannot be opened."""
    return archives.select("archive_name", "content").mapInArrow(_unzip, MEMBER_SCHEMA)


def members_found(members: DataFrame) -> DataFrame:
    """The members of archives that open, in the archive's own member order (from ``archive_members`` output)."""
    return members.where(F.col("entry_idx").isNotNull()).select("archive_name", "entry_idx", "entry_name", "is_dir", "n_bytes", "content")


def zip_archive_scan(archives: DataFrame) -> DataFrame:
    """One row per member of each archive that opens, in the archive's own member order."""
    return members_found(archive_members(archives))


def unopenable_archives(members: DataFrame) -> DataFrame:
    """Archives that could not be opened, with the reason (from ``archive_members`` output)."""
    return members.where(F.col("entry_idx").isNull()).select("archive_name", F.col("error").alias("reason"))


def daily_members(members: DataFrame) -> DataFrame:
    """Members whose base name is a daily file (not directories, not ``__MACOSX``), as ``(path, body)`` documents."""
    return members.where(
        F.col("entry_idx").isNotNull() & ~F.col("is_dir") & documents.is_daily_file("entry_name")
    ).select(
        "archive_name",
        "entry_idx",
        F.col("entry_name").alias("path"),
        F.col("content").cast("string").alias("body"),
        "error",
    )


def zip_archive_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Members of all archives; those that cannot be opened are logged by name.

    Archives are unpacked once, into a table that the report and the result are
    both read from.
    """
    path = f"{new_work_dir(spark, 'zip_archive_scan')}/members"
    # Members can be large, so the writer looks at its size after every few of them.
    archive_members(tables.feed_archives(spark, folder)).write.option("parquet.block.size.row.check.min", 10).parquet(path)
    members = spark.read.schema(MEMBER_SCHEMA).parquet(path)
    unopened = unopenable_archives(members)
    if n := unopened.count():
        log.warning("%d archives cannot be opened (listed in %s), among them %s", n, path, [r[0] for r in unopened.limit(20).collect()])
    return members_found(members)
