"""City spellings: planted variants, and the components that join them."""

from __future__ import annotations

import random

from churnscope.functions.components import connected_components
from churnscope.operators.cities import city_spellings

BUYERS = [
    ("SP", 1, "São Paulo"),
    ("SP", 1, "sao paulo"),
    ("sp ", 1, "  SAO   PAULO / SP"),
    ("SP", 1, "sao paolo"),
    ("SP", 2, "sao paulo"),
    ("SP", 2, "saopaul"),  # two edits from "sao paulo", so linked through the second zip code
    ("SP", 3, "sao paullox"),  # alone in its zip code
    ("RJ", 1, "sao paulo"),
    (None, 1, "sao paulo"),
    (None, 1, "são paulo"),
    ("SP", 1, None),
    ("SP", 1, " / SP"),
    ("SP", 4, "bb"),
    ("SP", 4, "aa"),
]
SELLERS = [("SP", 1, "Sao Paulo"), ("sp", 9, "sao paullox")]


def test_variants_of_a_city_share_its_most_frequent_name(spark):
    buyers = spark.createDataFrame(BUYERS, "customer_state string, customer_zip_code_prefix int, customer_city string")
    sellers = spark.createDataFrame(SELLERS, "seller_state string, seller_zip_code_prefix int, seller_city string")
    found = {(r["state"], r["spelling"]): (r["records"], r["city"]) for r in city_spellings(buyers, sellers).collect()}
    assert found == {
        ("SP", "São Paulo"): (1, "sao paulo"),
        ("SP", "sao paulo"): (2, "sao paulo"),
        ("SP", "  SAO   PAULO / SP"): (1, "sao paulo"),
        ("SP", "sao paolo"): (1, "sao paulo"),
        ("SP", "saopaul"): (1, "sao paulo"),
        ("SP", "Sao Paulo"): (1, "sao paulo"),
        ("SP", "sao paullox"): (2, "sao paullox"),
        ("RJ", "sao paulo"): (1, "sao paulo"),
        (None, "sao paulo"): (1, "sao paulo"),
        (None, "são paulo"): (1, "sao paulo"),
        # Two letters apart and equally frequent: the first in order names both.
        ("SP", "bb"): (1, "aa"),
        ("SP", "aa"): (1, "aa"),
    }


def test_components_match_union_find(spark):
    draw = random.Random(2)
    links = [(f"{a:03}", f"{b:03}") for a, b in ((draw.randrange(200), draw.randrange(200)) for _ in range(120))]
    links += [(f"x{i:03}", f"x{i + 1:03}") for i in range(60)] + [("y", f"y{i}") for i in range(40)]
    root = {n: n for pair in links for n in pair if pair[0] != pair[1]}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        if a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    found = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(found) == len(root)
    assert {r["node"]: r["component"] for r in found} == {n: find(n) for n in root}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
