"""Small hand-made shop tables, built in the test session.

Names, emails and amounts are made up for the tests.  They cover namesakes,
a sort tie, a split payment, a refund, an order with no payment, a paid order
without lines, a NULL last name, a lower-case status and repeated rows.
"""

import datetime as dt

from orderlake.schemas import RAW


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def small_tables(spark):
    c, p, o, i, y = (RAW[t] for t in ("customers", "products", "order_headers", "order_items", "payments"))
    t = dt.datetime
    customers = [
        _row(c, customer_id=1, first_name="Ada", last_name="Lin", email="a@example.com", date_registered=dt.date(2025, 1, 3)),
        _row(c, customer_id=2, first_name="Ada", last_name="Lin", email="b@example.com"),
        _row(c, customer_id=3, first_name="Bo", last_name="Ray", email="c@example.com"),
        _row(c, customer_id=4, first_name="Cy", last_name="Oak", email="d@example.com"),
        _row(c, customer_id=5, first_name="Di", last_name=None, email="e@example.com"),
        _row(c, customer_id=5, first_name="Di", last_name=None, email="e@example.com"),
    ]
    products = [
        _row(p, product_id=1, product_name="Lamp", price=10.05, category="Home"),
        _row(p, product_id=2, product_name="Desk", price=100.0, category="Home"),
        _row(p, product_id=3, product_name="Lamp", price=12.0, category="Home"),
        _row(p, product_id=4, product_name="Rug", price=5.0, category="Rugs"),
    ]
    orders = [
        _row(o, order_id=1, customer_id=1, order_date=t(2025, 1, 1, 9), status="Delivered", total_amount=100.0, subtotal=90.0),
        _row(o, order_id=2, customer_id=2, order_date=t(2025, 1, 2, 9, 0, 0, 1), status="Pending", total_amount=9.05, subtotal=9.05),
        _row(o, order_id=3, customer_id=3, order_date=t(2025, 1, 2, 9, 0, 0, 1), status="cancelled", total_amount=300.0, subtotal=300.0),
        _row(o, order_id=4, customer_id=3, order_date=t(2025, 1, 3, 9), status="Returned", total_amount=5.0, subtotal=5.0),
        _row(o, order_id=4, customer_id=3, order_date=t(2025, 1, 3, 9), status="Returned", total_amount=5.0, subtotal=5.0),
        _row(o, order_id=5, customer_id=1, order_date=t(2025, 1, 4, 9), status="Shipped", total_amount=5.0, subtotal=0.0),
        _row(o, order_id=6, customer_id=5, order_date=t(2025, 1, 5, 9), status="Shipped", total_amount=1.0, subtotal=1.0),
    ]
    items = [
        _row(i, item_id=1, order_id=1, product_id=1, quantity=2, unit_price=9.05, discount=10.0, subtotal=18.1),
        _row(i, item_id=2, order_id=1, product_id=2, quantity=1, unit_price=100.0, discount=0.0, subtotal=100.0),
        _row(i, item_id=3, order_id=2, product_id=3, quantity=1, unit_price=12.0, discount=0.0, subtotal=12.0),
        _row(i, item_id=4, order_id=3, product_id=2, quantity=3, unit_price=100.0, discount=0.0, subtotal=300.0),
        _row(i, item_id=5, order_id=4, product_id=1, quantity=1, unit_price=10.05, discount=0.0, subtotal=10.05),
        _row(i, item_id=5, order_id=4, product_id=1, quantity=1, unit_price=10.05, discount=0.0, subtotal=10.05),
        _row(i, item_id=6, order_id=6, product_id=4, quantity=1, unit_price=5.0, discount=None, subtotal=5.0),
    ]
    payments = [
        _row(y, payment_id=1, order_id=1, amount=60.0, status="Completed", payment_date=t(2025, 1, 1, 10), recorded_at=t(2025, 1, 1, 10, 5)),
        _row(y, payment_id=2, order_id=1, amount=40.0, status="Completed", payment_date=t(2025, 1, 2, 10), recorded_at=t(2025, 1, 4, 10)),
        _row(y, payment_id=2, order_id=1, amount=40.0, status="Completed", payment_date=t(2025, 1, 2, 10), recorded_at=t(2025, 1, 4, 10)),
        _row(y, payment_id=3, order_id=2, amount=9.05, status="Completed", payment_date=t(2025, 1, 2, 11), recorded_at=t(2025, 1, 2, 11)),
        _row(y, payment_id=4, order_id=3, amount=300.0, status="Refunded", payment_date=t(2025, 1, 2, 12), recorded_at=t(2025, 1, 2, 12)),
        _row(y, payment_id=5, order_id=5, amount=5.0, status="Completed", payment_date=t(2025, 1, 4, 10), recorded_at=t(2025, 1, 4, 10)),
        _row(y, payment_id=6, order_id=6, amount=1.0, status="completed", payment_date=t(2025, 1, 5, 10), recorded_at=t(2025, 1, 5, 10)),
    ]
    return {
        "customers": spark.createDataFrame(customers, c),
        "products": spark.createDataFrame(products, p),
        "order_headers": spark.createDataFrame(orders, o),
        "order_items": spark.createDataFrame(items, i),
        "payments": spark.createDataFrame(payments, y),
    }
