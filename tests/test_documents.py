"""Document and archive sources against a plain-Python reading of the same bodies."""

from __future__ import annotations

import datetime as dt
import decimal
import io
import json
import re
import zipfile

import pyarrow.parquet as pq
import pytest

from tillroll.sources import archives
from tillroll.tables import table_path

DAILY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.json$")

# Made-up bodies for the test: broken, truncated, trailing text, non-object, wrong shapes.
ODD_FILES = [
    ("in/2017-10-31.json", '{"orders": [{"id": 1, "total_price": "10.105", "line_items": [{"id": 5}]}, {"id": 1, "total_price": 7.5, "note": null}]}'),
    ("in/2017-11-01.json", '{"orders": [{"id": 2, "total_price": "x", "source_name": "web", "tags": "a, b"}]}'),
    ("in/2017-11-02.json", '{"orders": []}'),
    ("in/2017-11-03.json", '{"orders": [{"id": 3'),
    ("in/2017-11-04.json", '{"orders": [{"id": 4}]} trailing'),
    ("in/2017-11-05.json", ""),
    ("in/2017-02-30.json", '{"orders": [{"id": 6}]}'),
    ("in/2017-11-06.JSON", '{"orders": [{"id": 7}]}'),
    ("in/__MACOSX/2017-11-07.json", '{"orders": [{"id": 8}]}'),
    ("in/orders-latest.json", '{"orders": [{"id": 9}, 5]}'),
    ("in/2017-11-08.json", '[{"orders": []}]'),
    ("in/2017-11-09.json", '{"orders": {"id": 10}}'),
    ("in/2017-11-10.json", '  {"orders": [{"id": 11, "tags": ["x"], "source_name": null}]}\n'),
]


def _readable(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    if isinstance(doc, dict) and isinstance(doc.get("orders"), list):
        return doc["orders"]
    return None


def _is_daily(path):
    name = path.split("/")[-1]
    if not DAILY.match(name) or "__MACOSX" in path.split("/"):
        return False
    try:
        dt.date.fromisoformat(name[:10])
    except ValueError:
        return False
    return True


def _files(spark, folder):
    return spark.read.parquet(table_path(folder, "feed_files")), pq.read_table(table_path(folder, "feed_files")).to_pylist()


def _odd(spark):
    return spark.createDataFrame(ODD_FILES, "path string, body string"), [{"path": p, "body": b} for p, b in ODD_FILES]


@pytest.fixture(params=["table", "odd"])
def files(request, spark, folder):
    return _files(spark, folder) if request.param == "table" else _odd(spark)


def _money(v):
    if v is None or isinstance(v, bool):
        return None
    text = v if isinstance(v, str) else json.dumps(v)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        try:
            text = format(decimal.Decimal(text), "f")
        except decimal.InvalidOperation:
            return None
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
            return None
    return decimal.Decimal(text).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries:
            z.writestr(name, data)
    return buf.getvalue()


def test_zip_archive_scan_against_zipfile(spark, folder):
    good = _zip([("data/", b""), ("2017-11-01.json", b'{"orders": []}'), ("__MACOSX/._2017-11-01.json", b"\x00\x05"),
                 ("2017-10-31.json", b'{"orders": [{"id": 1')])
    made_up = [("made/up-1.zip", good), ("made/cut-short.zip", good[: len(good) // 2]), ("made/empty.zip", b"")]
    stored = pq.read_table(table_path(folder, "feed_archives")).to_pylist()
    rows = made_up + [(r["archive_name"], r["content"]) for r in stored]
    df = spark.createDataFrame(rows, "archive_name string, content binary")
    got = sorted(
        (r.archive_name, r.entry_idx, r.entry_name, r.is_dir, r.n_bytes, bytes(r.content))
        for r in archives.zip_archive_scan(df).collect()
    )
    want, bad = [], set()
    for name, blob in rows:
        try:
            z = zipfile.ZipFile(io.BytesIO(blob))
            infos = z.infolist()
        except zipfile.BadZipFile:
            bad.add(name)
            continue
        for i, info in enumerate(infos):
            want.append((name, i, info.filename, info.filename.endswith("/"), info.file_size, z.read(info)))
    assert got == sorted(want)
    reported = {r.archive_name for r in archives.unopenable_archives(archives.archive_members(df)).collect()}
    assert reported == bad and "made/cut-short.zip" in bad


def test_read_archives_round_trip(spark, tmp_path):
    good = _zip([("2017-11-01.json", b'{"orders": [{"id": 1}]}'), ("data/", b"")])
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "first.zip").write_bytes(good)
    (tmp_path / "a" / "broken.zip").write_bytes(good[:30])
    (tmp_path / "a" / "notes.txt").write_text("not an archive")
    members = archives.archive_members(archives.read_archives(spark, str(tmp_path)))
    rows = members.collect()
    opened = sorted((r.archive_name.split("/")[-1], r.entry_name) for r in rows if r.entry_idx is not None)
    failed = sorted(r.archive_name.split("/")[-1] for r in rows if r.entry_idx is None)
    assert opened == [("first.zip", "2017-11-01.json"), ("first.zip", "data/")]
    assert failed == ["broken.zip"]
