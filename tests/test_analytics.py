"""Basket analysis, sketches and account linking against brute force and their stated error bounds."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.compare import duck
from tillroll import tables
from tillroll.functions import sql_statements as rs
from tillroll.operators import baskets, graph, sketches

COUNTED_BASKETS_SQL = f"""WITH {rs.COUNTED_ORDERS}
SELECT id AS order_id, list_distinct(list_filter(list_transform(line_items, lambda x: x.variant_id), lambda v: v IS NOT NULL)) AS items,
  list_transform(line_items, lambda x: [x.variant_id, coalesce(x.quantity, 0)]) AS lines,
  {rs.month_label('file_name')} AS year_month, price
FROM counted"""


def _counted(folder):
    return duck(folder).execute(COUNTED_BASKETS_SQL).fetchall()


def test_frequent_variant_sets_brute_force(spark, folder):
    got = {tuple(r.items): r.n_orders for r in baskets.frequent_variant_sets(tables.order_feed(spark, folder), 10).collect()}
    sets = [frozenset(r[1]) for r in _counted(folder)]
    want, level = {}, [frozenset([v]) for v in {v for s in sets for v in s}]
    while level:
        counts = {c: sum(1 for s in sets if c <= s) for c in level}
        frequent = [c for c, n in counts.items() if n >= 10]
        want.update({tuple(sorted(c)): counts[c] for c in frequent})
        nxt = {a | b for a, b in itertools.combinations(frequent, 2) if len(a | b) == len(a) + 1}
        level = list(nxt)
    assert got == want


def test_heavy_hitters_within_bounds(spark, folder):
    got = {r.variant_id: r.units_est for r in baskets.approx_variant_heavy_hitters(tables.order_feed(spark, folder)).collect()}
    units = Counter()
    for _, _, lines, _, _ in _counted(folder):
        for v, q in lines:
            units[v] += q
    total = sum(units.values())
    true = {v: u for v, u in units.items() if v is not None}
    for v, u in true.items():
        if u >= 0.01 * total:
            assert v in got
        if u < 0.005 * total:
            assert v not in got
    for v, est in got.items():
        assert abs(est - true[v]) <= 0.001 * total


def test_approx_distinct_users_within_five_percent(spark, folder):
    got = {r.year_month: r.n_users_est for r in sketches.approx_monthly_distinct_users_job(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT year_month, count(DISTINCT user_id) FROM loaded_orders GROUP BY year_month").fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= max(0.05 * n, 1 if n < 20 else 0)


def test_quantiles_within_rank_error(spark, folder):
    got = {r.year_month: (r.p50, r.p90, r.p99) for r in sketches.approx_order_value_quantiles_job(spark, folder).collect()}
    values = defaultdict(list)
    for _, _, _, month, price in _counted(folder):
        values[month].append(float(price))
    assert set(got) == set(values)
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, est in zip((0.5, 0.9, 0.99), got[month]):
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (month, q, est)


def _union_find_groups(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = defaultdict(set)
    for user, email in rows:
        if user is None or email is None:
            continue
        e = email.strip().lower()
        if e:
            by_email[e].add(user)
            find(user)
    for users in by_email.values():
        first, *rest = users
        for u in rest:
            a, b = find(first), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(set)
    for u in parent:
        comps[find(u)].add(u)
    return {u: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for u in c}


def test_shared_contact_groups_against_union_find(spark, folder):
    feed = tables.order_feed(spark, folder)
    got = {r.user_id: (r.group_id, r.group_size) for r in graph.shared_contact_user_groups(feed).collect()}
    rows = [(r.user_id, r.contact_email) for r in feed.select("user_id", "contact_email").collect()]
    assert got == _union_find_groups(rows)


def test_shared_contact_groups_chain(spark):
    """A chain linked only through intermediate accounts forms one group; made-up addresses."""
    rows = [(1, "a@x"), (2, " A@X "), (2, "b@x"), (3, "B@x\t"), (4, "c@x"), (5, None), (None, "c@x"), (6, "  ")]
    feed = spark.createDataFrame(rows, "user_id bigint, contact_email string")
    got = {r.user_id: (r.group_id, r.group_size) for r in graph.shared_contact_user_groups(feed).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}
