"""Stored-table repairs and contact periods on small made-up rows with results written by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll import tables
from tillroll.operators import contacts, reports


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2018, 1, day, hour, tzinfo=dt.timezone.utc)


def _feed(spark, like, rows):
    """Feed records from ``(batch_id, id, user_id, processed_at, updated_at, phone)``; other fields are filled in."""
    df = spark.createDataFrame(rows, "batch_id bigint, id bigint, user_id bigint, processed_at string, updated_at string, phone string")
    known = {
        "entry_idx": F.lit(0), "order_pos": F.lit(0), "file_name": F.lit("2018-01-01.json"), "total_price": F.lit("1.005"),
        "line_items": F.array().cast(like.schema["line_items"].dataType),
    }
    fields = [F.col(f.name) if f.name in df.columns else known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in like.schema]
    return df.select(*fields)


def test_contact_details_that_return_form_a_new_period(spark, small_folder):
    t = "2018-01-0{}T00:00:00Z".format
    rows = [(1, 1, 1, t(1), None, "a"), (1, 2, 1, t(2), None, "a"), (1, 3, 1, t(3), None, None), (1, 4, 1, t(4), None, "a"),
            (2, 5, 1, t(4), None, "b"), (1, 6, 2, t(1), None, None), (1, 7, None, t(1), None, "x")]
    history = contacts.user_contact_history(_feed(spark, tables.order_feed(spark, small_folder), rows))
    day = lambda c: F.dayofmonth(c).alias(c)
    got = history.select("user_id", day("valid_from"), day("valid_to"), "phone", "n_orders").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 3, "a", 2), (1, 3, 4, None, 1), (1, 4, None, "a", 1), (2, 1, None, None, 1)]


def test_calendar_shows_missing_and_repeated_files(spark):
    rows = [(1, 0, "2018-02-27.json", 1), (1, 0, "2018-02-27.json", 1), (2, 4, "2018-02-27.json", None), (3, 0, "2018-03-01.json", 5),
            (3, 1, "2018-02-30.json", 6), (3, 2, "notes.json", 7)]
    feed = spark.createDataFrame(rows, "batch_id bigint, entry_idx int, file_name string, id bigint")
    got = [(str(r[0]), *r[1:]) for r in reports.file_delivery_calendar(feed).orderBy("file_date").collect()]
    assert got == [("2018-02-27", 2, 3, 1, 1, 2), ("2018-02-28", 0, 0, 0, None, None), ("2018-03-01", 1, 1, 1, 3, 3)]
    assert not reports.file_delivery_calendar(feed.limit(0)).count()
