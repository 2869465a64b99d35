"""Identity clusters against a brute-force union-find over the same customer rows."""

import re

import pytest

from orderlake.plans.customers import customer_identity_clusters
from orderlake.sources.tables import read_table


def _clusters_brute_force(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    def link(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_key = {}
    for r in rows:
        cid = r["customer_id"]
        if cid is None:
            continue
        find(cid)
        keys = []
        if r["email"] is not None:
            keys.append(("e", re.sub(r"^\s+|\s+$", "", r["email"]).lower()))
        if r["first_name"] is not None and r["last_name"] is not None and r["zip_code"] is not None:
            name = re.sub(r"^\s+|\s+$", "", r["first_name"] + " " + r["last_name"]).lower()
            keys.append(("n", name, r["zip_code"]))
        for k in keys:
            if k in first_by_key:
                link(cid, first_by_key[k])
            else:
                first_by_key[k] = cid
    comps = {}
    for n in list(parent):
        comps.setdefault(find(n), []).append(n)
    return {n: (root, len(members)) for root, members in comps.items() if len(members) > 1 for n in members}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_root, folder):
    customers = read_table(spark, f"{data_root}/{folder}", "customers")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customer_identity_clusters(customers).collect()}
    want = _clusters_brute_force([r.asDict() for r in customers.collect()])
    assert got == want
    assert got


def test_order_sessions_end_after_half_an_hour_and_cross_midnight(spark):
    import datetime as dt

    from orderlake.plans.customers import customer_order_sessions

    def at(day, hour, minute):
        return dt.datetime(2025, 3, day, hour, minute)

    rows = [
        (1, 7, at(8, 23, 30), 1.005),
        (2, 7, at(8, 23, 59), 2.0),
        (3, 7, at(9, 0, 28), 3.0),  # 29 minutes later, on the next day
        (4, 7, at(9, 0, 58), 4.0),  # exactly 30 minutes later
        (4, 7, at(9, 0, 58), 4.0),
        (5, 8, at(9, 0, 28), None),
        (6, None, at(9, 0, 28), 5.0),
    ]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, order_date timestamp_ntz, total_amount double")
    found = sorted((r.customer_id, r.session_start, r.session_end, r.orders, float(r.total_amount)) for r in customer_order_sessions(orders).collect())
    assert found == [
        (7, at(8, 23, 30), at(9, 0, 28), 3, 6.01),
        (7, at(9, 0, 58), at(9, 0, 58), 1, 4.0),
        (8, at(9, 0, 28), at(9, 0, 28), 1, 0.0),
    ]


def test_days_between_orders_with_a_hot_customer(spark):
    import datetime as dt
    import random

    from orderlake.plans.customers import days_between_orders
    from orderlake.schemas import RAW

    rnd = random.Random(2)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for oid in range(1, 1501):
        cust = 1 if oid % 3 == 0 else rnd.randint(2, 60)
        when = base + dt.timedelta(seconds=rnd.randint(0, 86400 * 40)) if oid % 7 else base + dt.timedelta(days=3)
        rows.append((oid, cust, when))
    rows.append((2000, None, base))
    fields = {f.name: None for f in RAW["order_headers"].fields}
    data = [tuple({**fields, "order_id": o, "customer_id": c, "order_date": t, "subtotal": 0.0, "total_amount": 0.0}[f] for f in fields) for o, c, t in rows]
    df = spark.createDataFrame(data + data[:10], RAW["order_headers"])
    got = {r.order_id: (r.prev_order_id, r.gap_seconds) for r in days_between_orders(df).collect()}
    want = {}
    by_customer = {}
    for o, c, t in rows:
        if c is not None:
            by_customer.setdefault(c, []).append((t, o))
    for seq in by_customer.values():
        seq.sort()
        for (t0, o0), (t1, o1) in zip(seq, seq[1:]):
            want[o1] = (o0, int((t1 - t0).total_seconds()))
    assert got == want
