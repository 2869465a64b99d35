"""Similar names are those that comparing all names with each other finds."""

import random

import pytest

from orderlake.plans.similar_names import candidates, similar_customer_names


def _pairs(name):
    return {name[i : i + 2] for i in range(len(name) - 1)}


def _brute_force(rows, percent):
    accounts = {}
    for customer, first, last in rows:
        if first is not None and last is not None:
            accounts.setdefault(f"{first} {last}".strip().lower(), set()).add(customer)
    names = sorted(n for n in accounts if _pairs(n))
    found = set()
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            common, either = len(_pairs(a) & _pairs(b)), len(_pairs(a) | _pairs(b))
            if common * 100 >= either * percent:
                found.add((a, b, round(common / either, 9), len(accounts[a]), len(accounts[b])))
    return found


@pytest.mark.parametrize("percent", [65, 80])
def test_finds_what_comparing_all_names_finds(spark, percent):
    # Made-up names of all lengths, most of them misspelled copies of others.
    draw = random.Random(7)
    names = [("", "x"), ("a", ""), ("", ""), (None, "Lin"), ("Zoë", "Šimić"), ("Zoe", "Šimić"), ("ab", "a"), ("ba", "b"), (" Ada", "Lin "), ("ada", "lin")]
    for length in (1, 2, 3, 5, 8, 12, 16, 24, 30, 45, 60, 90):
        for _ in range(4):
            name = [draw.choice("abcdefghiklmnoprstuvwxyzäöü ") for _ in range(length)]
            for _ in range(6):
                copy = list(name)
                for _ in range(draw.randrange(1 + length // 6)):
                    copy[draw.randrange(len(copy))] = draw.choice("aeinrst")
                names.append(("".join(copy[: length // 2]), "".join(copy[length // 2 :])))
    rows = [(i % 200, *name) for i, name in enumerate(names)]
    got = similar_customer_names(spark.createDataFrame(rows, "customer_id long, first_name string, last_name string"), percent).collect()
    assert len(got) == len(set(got))
    expected = _brute_force(rows, percent)
    assert len(expected) > 25
    assert {(r.name_a, r.name_b, round(r.similarity, 9), r.accounts_a, r.accounts_b) for r in got} == expected


def test_names_that_share_only_rare_pairs_are_no_candidates(spark):
    # Made-up names: the first two share "zqxj", which no other has; the others make the rest of them common.
    names = ["zqxj abcdefg", "zqxj hiklmno", "abcdefg hiklmno", "hiklmno abcdefg", "abcdefg and hiklmno"]
    found = candidates(spark.createDataFrame([(name, 1) for name in names], "name string, accounts long"), 65).collect()
    found = {(r.low.name, r.high.name) for r in found}
    assert ("abcdefg hiklmno", "hiklmno abcdefg") in found
    assert ("zqxj abcdefg", "zqxj hiklmno") not in found


def test_repeated_and_missing_names(spark):
    rows = [(1, "Ann", "Smith"), (1, "Ann", "Smith"), (2, "ANN ", "Smith"), (3, None, "Smith"), (4, "Anna", None), (5, "Ann", "Smyth"), (6, " ann", "smith ")]
    got = similar_customer_names(spark.createDataFrame(rows, "customer_id long, first_name string, last_name string"), 50).collect()
    assert {(r.name_a, r.name_b, r.accounts_a, r.accounts_b) for r in got} == {
        ("ann  smith", "ann smith", 1, 2), ("ann  smith", "ann smyth", 1, 1), ("ann smith", "ann smyth", 2, 1)
    }
