"""Synthetic shop tables of any size, generated on the executors.

Every value is a keyed draw: a hash of the seed, a column tag and the row key,
so the same parameters give the same rows at any partitioning and on any
cluster, and no random stream passes through the driver.  Money is drawn in
cents and times in microseconds, so no float rounding is involved.

* Customers, products and orders are ``spark.range`` rows with drawn columns.
* Each order gets 1-5 different products, sampled without replacement by
  Floyd's algorithm (Bentley and Floyd, "A Sample of Brilliance", CACM 1987)
  inside an ``aggregate`` over a ``sequence``: no cross join, no retry loop.
* Line and payment ids run 1..M without gaps: each order's number of lines
  and payments is a draw on its id, so its first child id is a prefix sum
  over blocks of consecutive orders (never a single-partition window).
* SKU and transaction codes are unique by construction: the id is permuted by
  an affine map modulo the number of codes and written in the code's digits
  and letters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.time import micros_between
from orderlake.schemas import CATEGORIES, ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES, RAW, TABLES
from orderlake.session import ensure_checkpoint_dir

# Word lists for generated text (invented names and places, US state names).
FIRST_NAMES = ("Ada", "Bo", "Cy", "Dee", "Eli", "Fay", "Gus", "Hal", "Ivy", "Jo", "Kai", "Lu", "Max", "Nia", "Oto", "Pia", "Quin", "Rae", "Sol", "Tia", "Uma", "Vic", "Wes", "Xia", "Yul", "Zed")
LAST_NAMES = ("Lin", "Ray", "Oak", "Fox", "Hale", "Ives", "Moss", "Nash", "Penn", "Quay", "Rook", "Shaw", "Tate", "Vale", "Webb", "York", "Ash", "Birch", "Cole", "Dunn")
STREETS = ("Main St", "Oak Ave", "Pine Rd", "Lake Dr", "Hill Ln", "Park Blvd", "Cedar Ct", "Elm Way", "River Rd", "Mill St")
CITIES = ("Springfield", "Riverton", "Lakeside", "Fairview", "Georgetown", "Franklin", "Clinton", "Madison", "Arlington", "Salem")
US_STATES = (
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado", "Connecticut", "Delaware", "Florida", "Georgia",
    "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa", "Kansas", "Kentucky", "Louisiana", "Maine", "Maryland",
    "Massachusetts", "Michigan", "Minnesota", "Mississippi", "Missouri", "Montana", "Nebraska", "Nevada", "New Hampshire", "New Jersey",
    "New Mexico", "New York", "North Carolina", "North Dakota", "Ohio", "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island", "South Carolina",
    "South Dakota", "Tennessee", "Texas", "Utah", "Vermont", "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
)
COUNTRIES = ("Canada", "Mexico", "Brazil", "France", "Germany", "Japan", "Kenya", "India", "Norway", "Chile", "Spain", "Peru")
ADJECTIVES = ("Smart", "Durable", "Compact", "Classic", "Modern", "Rugged", "Sleek", "Handy", "Quiet", "Bright")
NOUNS = ("Lamp", "Desk", "Rug", "Kettle", "Jacket", "Drill", "Novel", "Leash", "Blender", "Tent", "Puzzle", "Helmet")
TIERS = ("Basic", "Deluxe", "Premium", "Pro", "Standard")
BRAND_WORDS = ("Acme", "Northwind", "Globex, Inc.", "Initech", "Umbrella", "Hooli", "Vandelay, Ltd.", "Stark", "Wayne", "Tyrell")
PHONE_FORMATS = ("({a}) {b}-{c}", "{a}-{b}-{c}", "{a}.{b}.{c}", "+1-{a}-{b}-{c}", "{a}-{b}-{c} x{d}")

SKU_CODES = 10_000 * 26**3  # SKU-dddd-LLL
TXN_CODES = 10**10  # TXN-dddddddddd
MULTIPLIER = 3**18  # coprime to both code counts; keeps a * id inside a bigint


@dataclass(frozen=True)
class GenerationConfig:
    customers: int
    products: int
    orders: int
    seed: int = 42
    as_of: dt.datetime = dt.datetime(2025, 1, 1)
    min_items: int = 1
    max_items: int = 5


def draw(seed: int, tag: str, *keys: Column) -> Column:
    """A repeatable non-negative 60-bit integer from the seed, a column tag and the row keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}:{tag}"), *[k.cast("bigint") for k in keys]), 4)


def draw_range(seed: int, tag: str, lo: int, hi: int, *keys: Column) -> Column:
    """A uniform integer in [lo, hi]."""
    return F.lit(lo) + F.pmod(draw(seed, tag, *keys), F.lit(hi - lo + 1))


def choice(seed: int, tag: str, values, *keys: Column) -> Column:
    """A uniform pick from ``values`` (repeat an entry to weight it)."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(draw(seed, tag, *keys), F.lit(len(values))) + 1).cast("int"))


def _code(seed: int, tag: str, key: Column, modulus: int) -> Column:
    offset = int.from_bytes(tag.encode(), "big") * 7919 + seed
    return F.pmod(F.lit(MULTIPLIER) * key + F.lit(offset % modulus), F.lit(modulus))


def sku_code(seed: int, key: Column) -> Column:
    idx = _code(seed, "sku", key, SKU_CODES)
    digits = F.lpad((idx / F.lit(26**3)).cast("bigint").cast("string"), 4, "0")
    rest = F.pmod(idx, F.lit(26**3))
    letters = [
        F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (F.pmod((rest / F.lit(26**p)).cast("bigint"), F.lit(26)) + 1).cast("int"), 1)
        for p in (2, 1, 0)
    ]
    return F.concat(F.lit("SKU-"), digits, F.lit("-"), *letters)


def txn_code(seed: int, key: Column) -> Column:
    return F.concat(F.lit("TXN-"), F.lpad(_code(seed, "txn", key, TXN_CODES).cast("string"), 10, "0"))


def _micros(d: dt.datetime) -> int:
    return int((d - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000 + d.microsecond


def _epoch() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def _ts(micros: Column) -> Column:
    """A zone-less timestamp ``micros`` microseconds after 1970-01-01 00:00 (no time-zone shift)."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def _as_micros(ts: Column) -> Column:
    return micros_between(ts, _epoch())


DAY_US = 86_400 * 1_000_000


def gen_customers(spark: SparkSession, cfg: GenerationConfig) -> DataFrame:
    s = cfg.seed
    k = F.col("id")
    phone = F.format_string(
        "%03d-%03d-%04d", draw_range(s, "ph1", 200, 999, k), draw_range(s, "ph2", 200, 999, k), draw_range(s, "ph3", 0, 9999, k)
    )
    return spark.range(1, cfg.customers + 1).select(
        k.alias("customer_id"),
        choice(s, "first", FIRST_NAMES, k).alias("first_name"),
        choice(s, "last", LAST_NAMES, k).alias("last_name"),
        F.concat(F.lit("user"), draw_range(s, "mail", 1, 10**9, k).cast("string"), F.lit("@example.com")).alias("email"),
        phone.alias("phone"),
        F.concat(draw_range(s, "house", 1, 9999, k).cast("string"), F.lit(" "), choice(s, "street", STREETS, k)).alias("address"),
        choice(s, "city", CITIES, k).alias("city"),
        choice(s, "state", US_STATES, k).alias("state"),
        F.lpad(draw_range(s, "zip", 0, 99999, k).cast("string"), 5, "0").alias("zip_code"),
        choice(s, "country", COUNTRIES, k).alias("country"),
        F.date_sub(F.lit(cfg.as_of.date()), draw_range(s, "reg", 0, 729, k).cast("int")).alias("date_registered"),
        (F.pmod(draw(s, "active", k), F.lit(4)) != 0).alias("is_active"),
    )


def gen_products(spark: SparkSession, cfg: GenerationConfig) -> DataFrame:
    if cfg.products > SKU_CODES:
        raise ValueError(f"at most {SKU_CODES} products have distinct SKU codes")
    s = cfg.seed
    k = F.col("id")
    price_cents = draw_range(s, "price", 599, 99999, k)
    price = (price_cents / F.lit(100)).cast("decimal(18,2)")
    ratio = draw_range(s, "ratio", 30, 70, k)
    name = F.concat(choice(s, "adj", ADJECTIVES, k), F.lit(" "), choice(s, "noun", NOUNS, k), F.lit(" "), choice(s, "tier", TIERS, k))
    description = F.concat(
        F.lit("A "), F.lower(choice(s, "adj2", ADJECTIVES, k)), F.lit(" item, built to last.\nCare: wipe clean; \"do not\" immerse.")
    )
    return spark.range(1, cfg.products + 1).select(
        k.alias("product_id"),
        name.alias("product_name"),
        choice(s, "category", CATEGORIES, k).alias("category"),
        description.alias("description"),
        price.cast("double").alias("price"),
        F.round(price * ratio / F.lit(100), 2).cast("double").alias("cost"),
        draw_range(s, "stock", 0, 500, k).alias("stock_quantity"),
        sku_code(s, k).alias("sku"),
        choice(s, "brand", BRAND_WORDS, k).alias("brand"),
        F.date_sub(F.lit(cfg.as_of.date()), draw_range(s, "created", 0, 364, k).cast("int")).alias("created_date"),
        (F.pmod(draw(s, "pactive", k), F.lit(4)) != 0).alias("is_active"),
    )


def _order_heads(spark: SparkSession, cfg: GenerationConfig) -> DataFrame:
    s = cfg.seed
    k = F.col("id")
    start = _micros(cfg.as_of) - 365 * DAY_US
    return spark.range(1, cfg.orders + 1).select(
        k.alias("order_id"),
        draw_range(s, "buyer", 1, cfg.customers, k).alias("customer_id"),
        _ts(F.lit(start) + draw_range(s, "odate", 0, 365 * DAY_US - 1, k)).alias("order_date"),
        choice(s, "status", ORDER_STATUSES, k).alias("status"),
        F.concat(draw_range(s, "shouse", 1, 9999, k).cast("string"), F.lit(" "), choice(s, "sstreet", STREETS, k)).alias("shipping_address"),
        choice(s, "scity", CITIES, k).alias("shipping_city"),
        choice(s, "sstate", US_STATES, k).alias("shipping_state"),
        F.lpad(draw_range(s, "szip", 0, 99999, k).cast("string"), 5, "0").alias("shipping_zip"),
        choice(s, "scountry", COUNTRIES, k).alias("shipping_country"),
        (draw_range(s, "ship", 0, 2599, k) / F.lit(100)).cast("decimal(18,2)").alias("shipping_cost"),
        (draw_range(s, "tax", 0, 5000, k) / F.lit(100)).cast("decimal(18,2)").alias("tax_amount"),
    )


#: Parents in one block, which one task numbers.
BLOCK_SIZE = 1_000_000


def first_child_ids(parents: DataFrame, key: str, count: Column) -> DataFrame:
    """For parents keyed 1..n, the id of each parent's first child when children are numbered 1..M.

    Child ids follow parent ids, so a parent's first id is one plus the number
    of children of all smaller parents: a prefix sum.  Parents are cut into
    contiguous blocks of ``BLOCK_SIZE``; a window inside each block (one task
    per block) gives the prefix within the block, and the block totals, one row
    for each million parents, give each block's offset.
    """
    with_block = parents.select(key, count.alias("_children"), ((F.col(key) - 1) / F.lit(BLOCK_SIZE)).cast("bigint").alias("_block"))
    inside = Window.partitionBy("_block").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = with_block.withColumn("_before", F.coalesce(F.sum("_children").over(inside), F.lit(0)))
    totals = with_block.groupBy("_block").agg(F.sum("_children").alias("_total"))
    offsets = totals.select(
        "_block",
        F.coalesce(F.sum("_total").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_block").select(
        key, (F.col("_offset") + F.col("_before") + F.lit(1)).alias("_first_id")
    )


def sample_products(seed: int, key: Column, k: Column, n: int) -> Column:
    """``k`` distinct product ids from 1..n for each row, by Floyd's algorithm over ``sequence(n-k+1, n)``."""
    steps = F.when(k > 0, F.sequence(F.lit(n) - k + 1, F.lit(n))).otherwise(F.array().cast("array<bigint>"))

    def step(acc, j):
        t = F.lit(1) + F.pmod(draw(seed, "pick", key, j), j)
        return F.when(F.array_contains(acc, t), F.array_append(acc, j)).otherwise(F.array_append(acc, t))

    return F.aggregate(steps.cast("array<bigint>"), F.array().cast("array<bigint>"), step)


def gen_order_items(orders: DataFrame, products: DataFrame, cfg: GenerationConfig) -> DataFrame:
    s = cfg.seed
    o = F.col("order_id")
    count = F.least(draw_range(s, "nitems", cfg.min_items, cfg.max_items, o), F.lit(cfg.products))
    picks = orders.select("order_id", F.posexplode(sample_products(s, o, count, cfg.products)).alias("pos", "product_id"))
    prices = products.select("product_id", F.col("price").cast("decimal(18,2)").alias("_price"))
    discount = choice(s, "disc", (0, 0, 0, 0, 10, 15, 20, 25), o, F.col("pos")).cast("decimal(5,2)")
    quantity = draw_range(s, "qty", 1, 5, o, F.col("pos"))
    unit = F.round(F.col("_price") * (F.lit(100) - F.col("discount")) * F.lit(0.01).cast("decimal(3,2)"), 2).cast("decimal(18,2)")
    priced = picks.select("order_id", "pos", "product_id", quantity.alias("quantity"), discount.alias("discount")).join(
        prices, "product_id", "left"
    ).withColumn("_price", F.coalesce("_price", F.raise_error(F.concat(F.lit("no price for product "), F.col("product_id").cast("string"))).cast("decimal(18,2)")))
    priced = priced.withColumn("unit_price", unit)
    firsts = first_child_ids(orders, "order_id", count)
    numbered = priced.join(firsts, "order_id").withColumn("item_id", F.col("_first_id") + F.col("pos"))
    return numbered.select(
        "item_id",
        "order_id",
        "product_id",
        "quantity",
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("discount").cast("double").alias("discount"),
        (F.col("unit_price") * F.col("quantity")).cast("decimal(18,2)").cast("double").alias("subtotal"),
    )


def gen_orders(heads: DataFrame, items: DataFrame) -> DataFrame:
    """Order headers with subtotal (sum of lines, 0 if none) and total = subtotal + shipping + tax."""
    sums = items.groupBy("order_id").agg(F.sum(F.col("subtotal").cast("decimal(18,2)")).alias("_sub"))
    joined = heads.join(sums, "order_id", "left")
    sub = F.coalesce("_sub", F.lit(0)).cast("decimal(18,2)")
    return joined.select(
        *[c for c in RAW["order_headers"].fieldNames() if c not in ("subtotal", "total_amount", "shipping_cost", "tax_amount")],
        F.col("shipping_cost").cast("double").alias("shipping_cost"),
        F.col("tax_amount").cast("double").alias("tax_amount"),
        sub.cast("double").alias("subtotal"),
        (sub + F.col("shipping_cost") + F.col("tax_amount")).cast("decimal(18,2)").cast("double").alias("total_amount"),
    )


def gen_payments(orders: DataFrame, cfg: GenerationConfig) -> DataFrame:
    """One full payment for 3 orders in 4 (any status), else two Completed legs of 60% and the rest."""
    if 2 * cfg.orders > TXN_CODES:
        raise ValueError(f"at most {TXN_CODES // 2} orders have payments with distinct transaction codes")
    s = cfg.seed
    o = F.col("order_id")
    total = F.col("total_amount").cast("decimal(18,2)")
    first = F.round(total * F.lit(0.6).cast("decimal(2,1)"), 2).cast("decimal(18,2)")
    start = _as_micros(F.col("order_date"))
    split = F.pmod(draw(s, "split", o), F.lit(4)) == 0
    single_date = start + draw_range(s, "pay1", 0, 7 * DAY_US, o)
    leg1_date = start + draw_range(s, "leg1", 0, 3 * DAY_US, o)
    leg2_date = leg1_date + F.pmod(draw(s, "leg2", o), start + F.lit(7 * DAY_US) - leg1_date + 1)
    legs = F.when(
        split,
        F.array(
            F.struct(F.lit(0).alias("leg"), leg1_date.alias("at"), first.alias("amount"), F.lit("Completed").alias("status")),
            F.struct(F.lit(1).alias("leg"), leg2_date.alias("at"), (total - first).cast("decimal(18,2)").alias("amount"), F.lit("Completed").alias("status")),
        ),
    ).otherwise(
        F.array(F.struct(F.lit(0).alias("leg"), single_date.alias("at"), total.alias("amount"), choice(s, "pstatus", PAYMENT_STATUSES, o).alias("status")))
    )
    rows = orders.select("order_id", F.explode(legs).alias("p")).select("order_id", "p.*")
    firsts = first_child_ids(orders, "order_id", F.when(split, F.lit(2)).otherwise(F.lit(1)))
    numbered = rows.join(firsts, "order_id").withColumn("payment_id", F.col("_first_id") + F.col("leg"))
    lag = draw_range(s, "lag", 1, 600 * 1_000_000, F.col("payment_id"))
    return numbered.select(
        "payment_id",
        "order_id",
        _ts(F.col("at")).alias("payment_date"),
        choice(s, "method", PAYMENT_METHODS, F.col("payment_id")).alias("payment_method"),
        F.col("amount").cast("double").alias("amount"),
        "status",
        txn_code(s, F.col("payment_id")).alias("transaction_id"),
        _ts(F.col("at") + lag).alias("recorded_at"),
    )


def generate_tables(spark: SparkSession, cfg: GenerationConfig) -> dict[str, DataFrame]:
    """The five mutually consistent tables.

    Lines feed the order totals and the orders feed the payments, so both are
    checkpointed once to the shared folder instead of being recomputed for
    every table that depends on them.
    """
    ensure_checkpoint_dir(spark)
    customers = gen_customers(spark, cfg)
    products = gen_products(spark, cfg)
    heads = _order_heads(spark, cfg)
    items = gen_order_items(heads, products, cfg).checkpoint(eager=True)
    orders = gen_orders(heads, items).checkpoint(eager=True)
    payments = gen_payments(orders, cfg)
    return {"customers": customers, "products": products, "order_headers": orders, "order_items": items, "payments": payments}


GENERATED_NAMES = {"customers": "customers", "products": "products", "order_headers": "orders", "order_items": "order_items", "payments": "payments"}


def generate_dataset(spark: SparkSession, cfg: GenerationConfig, csv_dir: str) -> DataFrame:
    """Generate the tables, export each as CSV with a header, and count the rows written."""
    from functools import reduce

    from orderlake.sources.csv import read_csv, write_csv

    tables = generate_tables(spark, cfg)
    parts = []
    for t in TABLES:
        path = f"{csv_dir.rstrip('/')}/{GENERATED_NAMES[t]}"
        write_csv(tables[t], path)
        parts.append(
            read_csv(spark, path, RAW[t]).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(GENERATED_NAMES[t]).alias("table_name"), "row_count")
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def sizes_from(tables: dict[str, DataFrame]) -> tuple[int, int, int]:
    """Distinct customer, product and order ids of the given tables (three one-row aggregates)."""
    return tuple(
        tables[t].agg(F.count_distinct(k)).first()[0]
        for t, k in (("customers", "customer_id"), ("products", "product_id"), ("order_headers", "order_id"))
    )


def run_generate_dataset(spark, data_dir):
    """Tables as large as the landing tables (seed 42, as of 2025-01-01), exported as CSV."""
    from orderlake.session import new_work_dir
    from orderlake.sources.tables import read_tables

    n_customers, n_products, n_orders = sizes_from(read_tables(spark, data_dir, ["customers", "products", "order_headers"]))
    cfg = GenerationConfig(customers=n_customers, products=n_products, orders=n_orders)
    return generate_dataset(spark, cfg, f"{new_work_dir(spark, 'generate_dataset')}/csv")
