"""Distributed operators against brute-force versions on rows the tests build."""

import random

from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.operators.keys import not_in, orphans
from orderlake.operators.positions import global_positions
from orderlake.operators.sampling import stratified_sample
from orderlake.operators.topk import top_n, top_n_per_group


def test_global_positions_match_sorted_order(spark):
    rnd = random.Random(7)
    # One value holds a third of the rows, to exercise a hot leading key.
    data = [(i, 5 if i % 3 == 0 else rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(data, "id long, v long")
    out = global_positions(df, [F.col("v").desc(), F.col("id").asc()], "pos", partitions=7).collect()
    expected = {row[0]: n + 1 for n, row in enumerate(sorted(data, key=lambda r: (-r[1], r[0])))}
    assert {r.id: r.pos for r in out} == expected


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(1, 400), rnd.randint(1, 400)) for _ in range(300)]
    edges += [(1000 + i, 1001 + i) for i in range(40)]  # a long path
    edges += [(2000, 2000)]  # a self-loop only
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    nodes = {x for e in edges if e[0] != e[1] for x in e}
    truth = _union_find([e for e in edges if e[0] != e[1]], nodes)
    assert got == truth


def test_top_n_per_group_matches_sort(spark):
    rnd = random.Random(5)
    data = [(i, "hot" if i % 2 else f"g{i % 7}", rnd.randint(0, 30)) for i in range(2000)]
    df = spark.createDataFrame(data, "id long, g string, v long")
    got = {(r.g, r["rank"]): r.id for r in top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 3, "id", salt=8).collect()}
    want = {}
    for g in {d[1] for d in data}:
        best = sorted([d for d in data if d[1] == g], key=lambda d: (-d[2], d[0]))[:3]
        for n, d in enumerate(best):
            want[(g, n + 1)] = d[0]
    assert got == want


def test_top_n_numbers_winners(spark):
    df = spark.createDataFrame([(i, i % 10) for i in range(100)], "id long, v long")
    got = [(r["rank"], r.id) for r in top_n(df, [F.col("v").desc(), F.col("id").asc()], 4).orderBy("rank").collect()]
    assert got == [(1, 9), (2, 19), (3, 29), (4, 39)]


def test_stratified_sample_is_independent_of_partitioning(spark):
    df = spark.createDataFrame([(i, ["A", "B", None][i % 3]) for i in range(20000)], "k long, s string")
    one = {r.k for r in stratified_sample(df.repartition(1), "k", "s", 0.05, seed=11).collect()}
    many = {r.k for r in stratified_sample(df.repartition(13), "k", "s", 0.05, seed=11).collect()}
    other = {r.k for r in stratified_sample(df, "k", "s", 0.05, seed=12).collect()}
    assert one == many
    assert one != other
    assert 800 < len(one) < 1200


def test_not_in_has_sql_null_semantics(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    with_null = spark.createDataFrame([(1,), (None,)], "k long")
    empty = spark.createDataFrame([], "k long")
    assert sorted(r.k for r in not_in(child, "k", parent, "k").collect()) == [2]
    assert not_in(child, "k", with_null, "k").collect() == []
    assert sorted((r.k is None, r.k) for r in not_in(child, "k", empty, "k").collect()) == [(False, 1), (False, 2), (True, None)]


def test_orphans_skip_null_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k long")
    parent = spark.createDataFrame([(1,), (None,)], "k long")
    assert sorted(r.k for r in orphans(child, "k", parent, "k").collect()) == [2, 2]


def _pairs_brute_force(lines, min_orders):
    from itertools import combinations

    baskets = {}
    for _item, order, product in lines:
        baskets.setdefault(order, set()).add(product)
    per_product, pairs = {}, {}
    for products in baskets.values():
        for p in products:
            per_product[p] = per_product.get(p, 0) + 1
        for a, b in combinations(sorted(products), 2):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
    return {k: (v, per_product[k[0]], per_product[k[1]]) for k, v in pairs.items() if v >= min_orders}


def test_pair_affinity_with_large_baskets_matches_brute_force(spark):
    from orderlake.plans.baskets import product_pair_affinity

    rnd = random.Random(11)
    lines, item = [], 0
    for order in range(400):
        size = 60 if order < 6 else rnd.randint(1, 5)  # six very large baskets
        for product in rnd.sample(range(1, 80), size):
            item += 1
            lines.append((item, order, product))
    rows = [(i, o, p, 1, 1.0, 0.0, 1.0) for i, o, p in lines]
    df = spark.createDataFrame(rows, "item_id long, order_id long, product_id long, quantity long, unit_price double, discount double, subtotal double")
    got = {
        (r.product_a, r.product_b): (r.pair_orders, r.orders_a, r.orders_b)
        for r in product_pair_affinity(df, min_orders=4).collect()
    }
    assert got == _pairs_brute_force(lines, 4) != {}
