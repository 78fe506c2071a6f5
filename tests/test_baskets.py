"""Products bought by the same persons, against plain counting, with very large baskets."""

import random
from collections import Counter, defaultdict

import pytest

from marketlens.operators import baskets


def _plain(bought, top_n):
    persons, buyers = defaultdict(set), Counter()
    for person, product in bought:
        persons[person].add(product)
    for products in persons.values():
        buyers.update(products)
    shared = defaultdict(Counter)
    for products in persons.values():
        for a in products:
            shared[a].update(products - {a})
    out = set()
    for a, found in shared.items():
        best = sorted(found, key=lambda b: (-found[b], buyers[b], b))[:top_n]
        out |= {(a, r, b, found[b], found[b] / buyers[a]) for r, b in enumerate(best, 1)}
    return out


def _random_baskets(seed, persons, products, large):
    r = random.Random(seed)
    rows = {(f"p{i}", f"x{int(r.random() ** 2 * products)}") for i in range(persons) for _ in range(r.randint(1, 6))}
    for i, size in enumerate(large):
        rows |= {(f"reseller{i}", f"x{x}") for x in r.sample(range(products + 50), size)}
    return sorted(rows)


@pytest.mark.parametrize("large_basket", [3, 12, 1000])
def test_pairs_equal_plain_counting(spark, large_basket):
    rows = _random_baskets(1, 150, 60, (40, 80, 25))
    df = spark.createDataFrame(rows, "customer_unique_id string, product_id string")
    got = baskets.also_bought_products(df, top_n=4, large_basket=large_basket).collect()
    assert {tuple(r) for r in got} == _plain(rows, 4) and len(got) == len(_plain(rows, 4))


def test_one_person_with_thousands_of_products(spark):
    rows = _random_baskets(2, 300, 4000, (4000,))
    df = spark.createDataFrame(rows, "customer_unique_id string, product_id string")
    got = {tuple(r) for r in baskets.also_bought_products(df).collect()}
    persons, buyers = defaultdict(set), Counter(p for _, p in rows)
    for person, product in rows:
        persons[product].add(person)
    held = {p for person, p in rows if person == "reseller0"}
    assert len(held) == 4000 and all(sum(x == a for x, *_ in got) == 5 for a in sorted(held)[::100])
    shared = {(a, b): n for a, _, b, n, _ in got}
    assert all(len(persons[a] & persons[b]) == n for (a, b), n in shared.items())
    for a in sorted(buyers)[::40]:
        best = sorted((b for b in buyers if b != a and persons[a] & persons[b]), key=lambda b: (-len(persons[a] & persons[b]), buyers[b], b))[:5]
        assert [b for x, _, b, _, _ in sorted(got) if x == a] == best


def test_products_bought_alone_and_unknown_persons(spark):
    lines = [("a", "x"), ("a", "x"), ("b", "x"), ("b", "y"), (None, "z"), (None, "x"), ("c", "alone")]
    df = spark.createDataFrame(lines, "customer_unique_id string, product_id string")
    found = baskets.also_bought_products(baskets.persons_products(df)).collect()
    assert {tuple(r) for r in found} == {("x", 1, "y", 1, 0.5), ("y", 1, "x", 1, 1.0)}
    assert baskets.also_bought_products(baskets.persons_products(df.limit(0))).count() == 0
