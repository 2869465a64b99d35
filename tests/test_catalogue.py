"""Prices over time, costs of the day, and whole orders; rows are made up for the tests."""

import datetime as dt
from bisect import bisect_right
from decimal import Decimal

from orderlake.operators.asof import as_of_join
from orderlake.plans.catalogue import order_line_margin, product_price_history
from orderlake.plans.documents import order_documents, read_json, write_json
from orderlake.schemas import RAW
from tests.fixtures import small_tables


def day(month, number, hour=0):
    return dt.datetime(2025, month, number, hour)


def test_as_of_join_matches_a_plain_loop(spark):
    start = dt.datetime(2024, 11, 3)
    history = [(n % 5, start + dt.timedelta(hours=37 * n * (1 + n % 5)), n) for n in range(60)]
    rows = [(n, n % 6, start + dt.timedelta(hours=11 * n - 40)) for n in range(900)] + [(1000 + n, k, t) for n, (k, t, _) in enumerate(history)]
    found = as_of_join(
        spark.createDataFrame(rows, "id int, key int, time timestamp_ntz"), spark.createDataFrame(history, "key int, since timestamp_ntz, value int"), "key", "time", "since"
    )
    for row in found.collect():
        own = sorted((t, v) for k, t, v in history if k == row.key)
        at = bisect_right([t for t, _ in own], row.time)
        assert (row.since, row.value) == (own[at - 1] if at else (None, None))
    assert found.count() == len(rows)
    nothing = spark.createDataFrame([], "key int, since timestamp_ntz, value int")
    assert as_of_join(found.select("id", "key", "time"), nothing, "key", "time", "since").where("value is null").count() == len(rows)


def test_prices_that_return_missing_ones_and_corrections(spark):
    rows = [
        (1, 7, day(1, 1), 10.0, 1.0), (2, 7, day(2, 1), 10.004, 1.0), (3, 7, day(3, 1), 120.0, 1.0), (4, 7, day(3, 1), 12.0, 1.0), (4, 7, day(3, 1), 12.0, 1.0),
        (5, 7, day(4, 1), None, 1.0), (6, 7, day(5, 1), 10.0, 1.0), (7, 8, day(2, 1), None, 1.0), (8, 9, day(2, 1), 5.0, 1.0), (9, 9, day(2, 1), None, 1.0),
    ]
    ten, twelve = Decimal("10.00"), Decimal("12.00")
    found = sorted(map(tuple, product_price_history(spark.createDataFrame(rows, RAW["product_exports"])).collect()))
    assert found == [(7, day(1, 1), day(3, 1), ten, None), (7, day(3, 1), day(5, 1), twelve, ten), (7, day(5, 1), None, ten, twelve)]


def test_margins_use_the_cost_at_the_time_of_the_order(spark):
    tables = small_tables(spark)
    exports = [
        (1, 1, day(1, 1, 9), None, 5.0), (2, 1, day(1, 1, 9), None, 4.005), (3, 1, day(1, 3, 10), None, 1.0),  # the order of line 5 was an hour earlier
        (4, 2, day(1, 1), None, 70.0), (5, 2, day(1, 2), None, None), (6, 3, day(1, 9), None, 1.0),
    ]
    exports = spark.createDataFrame(exports, RAW["product_exports"])
    found = {r.item_id: (r.unit_cost, r.margin) for r in order_line_margin(tables["order_items"], tables["order_headers"], exports).collect()}
    cost = Decimal("4.01")
    assert found == {
        1: (cost, Decimal("18.10") - 2 * cost), 2: (Decimal(70), Decimal(30)), 3: (None, None), 4: (Decimal(70), Decimal(90)), 5: (cost, Decimal("10.05") - cost), 6: (None, None),
    }


def test_order_records_survive_json(spark, scratch):
    records = order_documents(small_tables(spark))
    write_json(records, f"{scratch}/json")
    write_json(records, f"{scratch}/json")
    back = {r.order_id: r for r in read_json(spark, f"{scratch}/json", records.schema).collect()}
    assert back == {r.order_id: r for r in records.collect()} and len(back) == 6
    assert [(x.item_id, x.product_name) for x in back[1].lines] == [(1, "Lamp"), (2, "Desk")]
    assert [x.payment_id for x in back[1].payments] == [1, 2]
    assert back[5].lines == [] and back[4].payments == []
    assert back[2].order_date == dt.datetime(2025, 1, 2, 9, 0, 0, 1)
