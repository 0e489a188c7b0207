"""Buyers, prices over time and shared-out sales on small made-up rows, with results written by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll import tables
from tillroll.operators import baskets, buyers, graph, history, sales
from tillroll.operators.sequence import with_latest

LINES = "array<struct<variant_id:bigint,quantity:bigint,price:string>>"
T = "2018-01-{:02}T00:00:00Z".format


def _at(day: int) -> dt.datetime:
    return dt.datetime(2018, 1, day, tzinfo=dt.timezone.utc)


def _feed(spark, folder, columns, rows):
    """Feed records with the given columns; the others are filled in so that a record is valid."""
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], f"order_pos int, {columns}")
    like = tables.order_feed(spark, folder).schema
    if "line_items" in df.columns:
        fields = like["line_items"].dataType.elementType.names
        full = ", ".join(f"'{f}', {'x.' + f if f in ('variant_id', 'quantity', 'price') else 'null'}" for f in fields)
        df = df.withColumn("line_items", F.expr(f"transform(line_items, x -> named_struct({full}))"))
    known = {"batch_id": F.lit(1), "entry_idx": F.lit(0), "file_name": F.lit("2018-01-01.json"), "total_price": F.lit("1"), "processed_at": F.lit(T(1)), "line_items": F.array()}
    return df.select(*[(F.col(f.name) if f.name in df.columns else known.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name) for f in like])


def test_latest_known_row_with_one_hot_key(spark):
    rows = [(1 if i % 3 else 2 + i % 5, (i * 7919) % 1000, i, i % 40 == 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, id bigint, sale boolean")
    got = with_latest(df, "k", ["t", "id"], F.col("sale"), ["id"], num_partitions=16)
    before = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("latest_id", F.last(F.when(F.col("sale"), F.col("id")), True).over(before))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_price_comes_from_the_last_sale_strictly_before(spark, small_folder):
    feed = _feed(spark, small_folder, f"id bigint, processed_at string, line_items {LINES}", [
        (1, T(5), [(7, 1, "9.995"), (None, 1, "1"), (8, 1, "x"), (7, 1, None)]), (2, T(4), [(7, 1, "2")]), (3, "2018-02-31T00:00:00Z", [(7, 1, "2")])])
    orders = spark.createDataFrame([(10, _at(4)), (10, _at(9)), (11, _at(4)), (12, _at(5)), (13, None), (14, _at(1))], "order_id bigint, processed_at timestamp")
    lines = [(10, 7, "3"), (11, 7, "4"), (11, 7, "4"), (12, 7, "5"), (13, 7, "6"), (99, 7, "7"), (14, None, "8"), (14, 8, None)]
    lines = spark.createDataFrame(lines, "order_id bigint, variant_id bigint, price string").withColumn("price", F.col("price").cast("decimal(18,2)"))
    got = history.price_at_order_time(feed, orders, lines).select("order_id", "line_pos", F.col("order_price").cast("string"), F.col("stored_price").cast("string"), F.dayofmonth("stored_at"))
    assert sorted(map(tuple, got.collect())) == [
        (1, 0, "10.00", "4.00", 4), (1, 1, "1.00", None, None), (1, 2, None, None, None), (1, 3, None, "4.00", 4), (2, 0, "2.00", None, None), (3, 0, "2.00", None, None)]


def test_changes_lead_from_the_first_version_to_the_last(spark, small_folder):
    columns = f"id bigint, total_price string, note string, confirmed boolean, line_items {LINES}"
    rows = [(1, "12.3", None, True, [(1, 1, "1")]), (2, "1", "a", None, []), (1, "12.30", "b", True, [(1, 1, "1.0")]), (1, "12.30", "b", None, [(1, 1, "1.0")]),
            (None, "1", None, None, None), (None, "2", None, None, None), (2, "1", "a", None, [])]
    got = history.order_field_changes(_feed(spark, small_folder, columns, rows)).collect()
    assert sorted((r.order_id, r.order_pos, r.field_name, r.old_value, r.new_value) for r in got) == [
        (1, 2, "line_items", None, None), (1, 2, "note", None, "b"), (1, 2, "total_price", "12.3", "12.30"), (1, 3, "confirmed", "true", None)]


def test_buyers_without_a_second_order_still_wait(spark, small_folder):
    """Waits of 1, 1 and 3 days; two buyers wait for 2 and 9 days so far."""
    stored = [(1, 10, _at(1)), (1, 11, _at(2)), (1, 12, _at(2)), (2, 20, _at(3)), (2, 20, _at(9)), (3, 30, _at(1)), (5, 50, _at(8)), (None, 90, _at(30)), (6, 60, None)]
    orders = spark.createDataFrame(stored, "user_id bigint, order_id bigint, processed_at timestamp")
    feed = _feed(spark, small_folder, "id bigint, user_id bigint, processed_at string, total_price string",
                 [(21, 2, T(4), "1"), (31, 3, T(4), "1"), (60, 6, T(1), "1"), (70, 7, T(1), "no"), (71, 7, T(1), "1"), (72, None, T(9), "1"), (80, 5, T(10), "x"), (51, 8, T(10), "1")])
    got = [(r.days, r.at_risk, r.n_reordered, round(r.reordered_share, 9)) for r in buyers.reorder_survival(feed, orders).orderBy("days").collect()]
    # At risk after a day: users 1, 2, 3, 5 and 7; user 8 ordered at the very end.
    assert got == [(1, 5, 2, 0.4), (3, 2, 1, 0.7)]


def test_every_pair_one_slip_apart_is_found(spark, small_folder):
    pick = random.Random(4)
    mails = [(pick.randint(1, 60), "".join(pick.choices("abé𝒳", k=pick.randint(0, 4)))) for _ in range(150)] + [(None, "ab"), (1, None)]
    feed = _feed(spark, small_folder, "user_id bigint, contact_email string", [(u, m and f" {m.upper()}\t") for u, m in mails[:80]])
    snapshot = spark.createDataFrame(mails[80:], "user_id bigint, contact_email string")

    def slips(s):
        letters = "abé𝒳"
        cut = [(s[:i], s[i:]) for i in range(len(s) + 1)]
        out = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters} | {a + c + b[1:] for a, b in cut if b for c in letters}
        return (out | {a + b[1] + b[0] + b[2:] for a, b in cut if len(b) > 1}) - {s}

    used = {(u, m) for u, m in mails if u is not None and m}
    want = sorted((u, v, a, b) for u, a in used for v, b in used if u < v and b in slips(a))
    got = buyers.likely_same_buyer(feed, snapshot).select("user_a", "user_b", "email_a", "email_b")
    assert sorted(map(tuple, got.collect())) == want and len(want) > 300


def test_one_refusal_at_the_latest_time_keeps_an_address_off(spark, small_folder):
    said = "user_id bigint, contact_email string, processed_at string, buyer_accepts_marketing boolean, customer_locale string"
    feed = _feed(spark, small_folder, said, [
        (1, " A@x", T(2), True, " EN "), (2, "a@X ", T(2), True, "de"), (None, "a@x", T(1), False, "aa"), (3, "b@x", T(3), True, None), (4, "b@x", T(3), None, None),
        (5, "c@x", T(3), True, ""), (5, "d@x", "soon", True, None), (6, "", T(3), True, None)])
    snapshot = spark.createDataFrame([(7, "c@x", "fr", False, _at(2)), (8, "e@x", "fr", True, None)],
                                     "user_id bigint, contact_email string, customer_locale string, buyer_accepts_marketing boolean, max_processed_at timestamp")
    got = buyers.marketing_mailing_list(feed, snapshot).select("contact_email", F.dayofmonth("consented_at"), "customer_locale", "n_users").collect()
    assert sorted(map(tuple, got)) == [("a@x", 2, "de", 2), ("c@x", 3, None, 2)]


def test_shares_add_up_to_the_cent(spark, small_folder):
    columns = f"id bigint, total_discounts string, total_tax string, line_items {LINES}"
    rows = [(1, "1.00", "-0.05", [(1, 1, "1"), (2, 1, "1"), (3, 1, "1")]), (2, "0.03", None, [(1, 2, "0"), (2, None, "5")]), (3, "1", "x", [(1, -1, "4"), (2, 3, "0.335")]), (4, "5", "1", [])]
    got = sales.net_sales_lines(_feed(spark, small_folder, columns, rows)).orderBy("order_id", "line_pos").collect()
    assert [(r.order_id, r.line_pos, *(str(r[c]) for c in ("gross", "discount", "tax", "net"))) for r in got] == [
        (1, 0, "1.00", "0.34", "-0.02", "0.64"), (1, 1, "1.00", "0.33", "-0.02", "0.65"), (1, 2, "1.00", "0.33", "-0.01", "0.66"),
        (2, 0, "0.00", "0.02", "0.00", "-0.02"), (2, 1, "0.00", "0.01", "0.00", "-0.01"), (3, 0, "-4.00", "0.00", "0.00", "-4.00"), (3, 1, "1.02", "1.00", "0.00", "0.02")]


def test_subtotals_tell_missing_values_from_totals(spark, small_folder):
    feed = _feed(spark, small_folder, "id bigint, user_id bigint, customer_locale string, confirmed boolean, total_price string",
                 [(1, 1, "EN", True, "1"), (2, 1, None, True, "2"), (3, 2, " ", True, "4"), (4, None, "en", None, "8"), (4, 9, "en", None, "16")])
    cube = {tuple(r)[:6]: tuple(map(int, tuple(r)[6:])) for r in sales.revenue_cube(feed).collect()}
    assert cube[None, None, None, True, True, True] == (4, 3, 23)
    assert cube[None, None, None, True, False, True] == (2, 2, 6)
    assert cube[None, "en", None, True, False, False] == (1, 1, 16)
    assert cube["2018_01", "en", None, False, False, True] == (2, 2, 17)
    assert len(cube) == 2 * (1 + 2 + 2 + 3)


def test_sequences_equal_a_plain_search(spark, small_folder):
    pick = random.Random(6)
    rows = [(i, pick.choice([None, *range(12)]) if i % 3 else 1, T(pick.randint(1, 28)), [(pick.choice([1, 2, 3, 4, None]), 1, "1") for _ in range(pick.randint(0, 3))]) for i in range(160)]
    feed = _feed(spark, small_folder, f"id bigint, user_id bigint, processed_at string, line_items {LINES}", rows)
    orders = {}
    for position, (_, user, at, lines) in enumerate(rows):
        if user is not None and any(v for v, *_ in lines):
            orders.setdefault(user, []).append((at, position, {v for v, *_ in lines if v}))
    bought = {}
    for user, own in orders.items():
        baskets_ = [b for *_, b in sorted(own, key=lambda o: o[:2])]
        for start in range(len(baskets_)):
            runs = [()]
            for basket in baskets_[start : start + 6]:
                runs = [r + (v,) for r in runs for v in basket]
                for run in runs:
                    bought.setdefault(run, set()).add(user)
    want = {run: len(users) for run, users in bought.items() if len(run) > 1 and len(users) >= 4}
    got = {tuple(r.variants): r.n_buyers for r in baskets.purchase_sequences(feed, 4).collect()}
    assert got == want and max(map(len, want)) in (3, 4, 5)
    assert not baskets.purchase_sequences(feed, 1000).count()


def test_a_long_chain_of_accounts_is_one_group(spark):
    n = 20_000
    chain = spark.range(n).select(F.col("id").alias("user_id"), F.explode(F.expr("array(string(id), string(id + 1))")).alias("email"))
    apart = spark.createDataFrame([(n + 5, "x"), (n + 7, "x"), (n + 9, "y")], "user_id bigint, email string")
    labels = graph.connected_users(chain.repartition(16).union(apart)).groupBy("label").count().collect()
    assert sorted(map(tuple, labels)) == [(0, n), (n + 5, 2), (n + 9, 1)]


def test_importance_solves_its_equations(spark, small_folder):
    """Scores as in the solved linear system; one variant only leads, one only follows, one does neither."""
    pick = random.Random(8)
    rows = [(i, pick.choice([1, 1, 1, 2, 3, 4, None]), T(1 + i % 28), [(pick.choice([2, 3, 4, 6, 7, None]), 1, "1") for _ in range(pick.randint(0, 3))]) for i in range(120)]
    rows += [(200, 50, T(1), [(1, 1, "1")]), (201, 50, T(2), [(5, 1, "1")]), (202, 51, T(1), [(9, 1, "1")])]
    got = baskets.variant_importance(_feed(spark, small_folder, f"id bigint, user_id bigint, processed_at string, line_items {LINES}", rows)).collect()
    orders = {}
    for at, (_, user, time, lines) in enumerate(rows):
        items = {v for v, _, _ in lines if v is not None}
        if user is not None and items:
            orders.setdefault(user, []).append((time, at, items))
    ids = sorted({v for own in orders.values() for _, _, items in own for v in items})
    links = np.zeros((len(ids), len(ids)))
    for own in orders.values():
        own.sort(key=lambda o: o[:2])
        for a, b in {(a, b) for (_, _, x), (_, _, y) in zip(own[:-1], own[1:], strict=True) for a in x for b in y}:
            links[ids.index(a), ids.index(b)] += 1
    led = links.sum(0)
    weights = np.where(led > 0, links / np.maximum(led, 1), 1 / len(ids))
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * weights, np.full(len(ids), 0.15 / len(ids)))
    assert {r.variant_id for r in got} == set(ids)
    assert all(abs(r.score / want[ids.index(r.variant_id)] - 1) < 1e-6 for r in got)
    assert baskets.variant_importance(_feed(spark, small_folder, "id bigint", [(1,)])).count() == 0
