"""Customer names that differ by little, found by the letter pairs they share.

Comparing every name with every other is out of the question, and single letter
pairs are too common to join on.  Names that are similar enough share many
pairs, so they also share several of their rarest ones: those combinations are
the join keys (prefix filtering with more than one shared element).  They miss
no similar name.  Most names that meet this way are far apart all the same; a
short mark of each name's pairs tells that at once, so that only the others are
kept as candidates and compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import name_key
from orderlake.sources.tables import read_table

#: Least similarity, in percent: letter pairs in both names among those in at least one.
LEAST_PERCENT = 65

#: Every pick of one, two or three elements of an array p, in its order, each joined to one text.
PICKS = {
    1: "p",
    2: "flatten(transform(p, (a, i) -> transform(slice(p, i + 2, size(p)), b -> a || b)))",
    3: """flatten(transform(p, (a, i) -> flatten(transform(slice(p, i + 2, size(p)), (b, j) ->
          transform(slice(p, i + j + 3, size(p)), c -> a || b || c)))))""",
}


def letter_pairs(name: str) -> Column:
    """The different pairs of neighbouring characters in a name."""
    c = F.col(name)
    pairs = F.transform(F.sequence(F.lit(1), F.length(c) - 1), lambda i: F.substring(c, i, F.lit(2)))
    return F.when(F.length(c) > 1, F.array_distinct(pairs)).otherwise(F.array().cast("array<string>"))


def pair_marks(pair: str) -> Column:
    """An aggregate over a name's letter pairs: a number of 64 bits in which each pair sets one, chosen by its hash."""
    return F.bit_or(F.expr(f"shiftleft(1L, pmod(hash({pair}), 64))"))


def _shared(size: Column) -> Column:
    """How many rare pairs make a key when the larger name has ``size`` pairs: few in long names, which have too many picks."""
    return F.when(size == 1, 1).when(size <= 3, 2).when(size <= 24, 3).when(size <= 60, 2).otherwise(1)


def _keys(names: DataFrame, least_common: Column, shared: Column) -> DataFrame:
    """One row per name and pick of ``shared`` pairs among its rarest.

    Of two names with ``least_common`` pairs in common, the first ``shared``
    of these lie within the first size - least_common + shared pairs.
    """
    prefix = F.slice("pairs", F.lit(1), F.col("size") - least_common + shared)
    rows = names.select("name", "size", "accounts", "marks", shared.alias("shared"), prefix.alias("p"))
    picks = F.when(F.col("shared") == 1, F.expr(PICKS[1])).when(F.col("shared") == 2, F.expr(PICKS[2])).otherwise(F.expr(PICKS[3]))
    return rows.select("name", "size", "accounts", "marks", F.explode(picks).alias("key"))


def _percent_of(percent: int, whole: int, size: Column) -> Column:
    """``size * percent / whole``, rounded up, in whole numbers."""
    return F.floor((size * percent + (whole - 1)) / whole).cast("int")


def _with_pairs(names: DataFrame) -> DataFrame:
    """``names`` with their letter pairs, rarest first, the number of these and their marks; names without a pair are dropped."""
    pairs = names.select("name", "accounts", F.explode(letter_pairs("name")).alias("pair"))
    rarity = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    ranked = F.transform(F.array_sort(F.collect_list(F.struct("n", "pair"))), lambda x: x["pair"])
    names = pairs.join(rarity, "pair").groupBy("name", "accounts").agg(ranked.alias("pairs"), pair_marks("pair").alias("marks"))
    return names.withColumn("size", F.size("pairs"))


def candidates(names: DataFrame, least_percent: int) -> DataFrame:
    """Every two names, ``low`` and ``high``, that may be similar enough, once, and the number of letter pairs of both together."""
    names, size = _with_pairs(names), F.col("size")
    # The smaller of two names shares 2t/(1+t) of its pairs or more, the larger t of its own.  The larger one decides how
    # many make a key, so a name has keys for every size that its larger partner can have.
    sizes = F.array_distinct(F.array(_shared(size), _shared(F.floor(size * 100 / least_percent))))
    smaller = names.withColumn("_shared", F.explode(sizes))
    smaller = _keys(smaller, _percent_of(2 * least_percent, 100 + least_percent, size), F.col("_shared"))
    larger = _keys(names, _percent_of(least_percent, 100, size), _shared(size))
    a, b = F.struct("a.name", "a.accounts"), F.struct("b.name", "b.accounts")
    in_order = (F.col("a.size") < F.col("b.size")) | ((F.col("a.size") == F.col("b.size")) & (F.col("a.name") < F.col("b.name")))
    near = F.col("b.size") * least_percent <= F.col("a.size") * 100
    # A bit that only one name has set comes from a pair that only this name has, so there are at least as many such pairs
    # as such bits; similar names have (1-t)/(1+t) of all their pairs at most in one of them alone.
    apart = F.bit_count(F.col("a.marks").bitwiseXOR(F.col("b.marks")))
    alike = apart * (100 + least_percent) <= (F.col("a.size") + F.col("b.size")) * (100 - least_percent)
    found = smaller.alias("a").join(larger.alias("b"), (F.col("a.key") == F.col("b.key")) & in_order & near & alike)
    # Two names often share several keys, and comparing them is the costly part, so each two are reduced to one row first.
    # (The sizes are aggregated, not grouped by: otherwise the comparison would be moved ahead of the grouping.)
    found = found.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"), (F.col("a.size") + F.col("b.size")).alias("sizes"))
    return found.groupBy("low", "high").agg(F.max("sizes").alias("sizes"))


def similar_customer_names(customers: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Every two different names with at least the given similarity, with the number of accounts that carry each.

    Names are compared trimmed and in lower case; names of one character have no
    letter pairs and resemble none.
    """
    names = customers.select(name_key().alias("name"), "customer_id").where(F.col("name").isNotNull())
    names = names.groupBy("name").agg(F.count_distinct("customer_id").alias("accounts"))
    found = candidates(names, least_percent)
    found = found.withColumn("common", F.size(F.array_intersect(letter_pairs("low.name"), letter_pairs("high.name"))))
    found = found.where(F.col("common") * (100 + least_percent) >= F.col("sizes") * least_percent)
    return found.select(
        F.col("low.name").alias("name_a"),
        F.col("high.name").alias("name_b"),
        (F.col("common") / (F.col("sizes") - F.col("common"))).alias("similarity"),
        F.col("low.accounts").alias("accounts_a"),
        F.col("high.accounts").alias("accounts_b"),
    )


def run_similar_customer_names(spark, data_dir):
    return similar_customer_names(read_table(spark, data_dir, "customers"))


# Reference SQL (DuckDB) over the raw tables registered as views: counts the common letter pairs of all names that share any.
SIMILAR_CUSTOMER_NAMES_SQL = r"""
WITH names AS (
        SELECT lower(regexp_replace(first_name || ' ' || last_name, '^\s+|\s+$', '', 'g')) AS name, COUNT(DISTINCT customer_id) AS accounts
        FROM customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY 1),
     places AS (SELECT name, accounts, UNNEST(range(1, length(name))) AS i FROM names),
     pairs AS (SELECT DISTINCT name, accounts, substring(name, i, 2) AS pair FROM places),
     sized AS (SELECT *, COUNT(*) OVER (PARTITION BY name) AS size FROM pairs),
     both_names AS (
        SELECT a.name AS name_a, b.name AS name_b, a.accounts AS accounts_a, b.accounts AS accounts_b, a.size + b.size AS sizes, COUNT(*) AS common
        FROM sized a JOIN sized b ON a.pair = b.pair AND a.name < b.name GROUP BY ALL)
SELECT name_a, name_b, common / (sizes - common) AS similarity, accounts_a, accounts_b
FROM both_names WHERE common * 100 >= (sizes - common) * 65
"""
