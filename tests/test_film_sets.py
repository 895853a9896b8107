"""Films rented together: every set, of any size, against a plain count over customers."""

import random
from itertools import combinations

import duckdb
from pyspark.sql import functions as F

from roomreel.jobs import films_rented_together as job
from roomreel.plans.film_sets import FILM_PAIRS_RENTED_TOGETHER_SQL, _pairs_worth_counting, films_rented_together


def _plain(baskets, min_customers, min_share):
    films = sorted({f for b in baskets.values() for f in b})
    renters = {f: {c for c, b in baskets.items() if f in b} for f in films}
    out = {}
    for size in range(2, len(films) + 1):
        for films_of in combinations(films, size):
            n = len(set.intersection(*(renters[f] for f in films_of)))
            share = n / max(len(renters[f]) for f in films_of)
            if n >= min_customers and share >= min_share:
                out[films_of] = (n, share)
    return out


def _rows(spark, baskets, min_customers, min_share):
    # Copy 10 * f and 10 * f + 1 are of film f; copy 5 is unknown.  All rentals are made up.
    films = {f for b in baskets.values() for f in b}
    rentals = [(c, 10 * f + (c + i) % 2) for c, b in baskets.items() for f in b for i in range(1 + (c + f) % 3)]
    rental = spark.createDataFrame(rentals + [(None, 10), (1, 5), (1, None)], "customer_id bigint, inventory_id bigint")
    inventory = spark.createDataFrame([(10 * f + i, f) for f in films for i in (0, 1)] + [(7, None)],
                                      "inventory_id bigint, film_id bigint")
    found = films_rented_together(spark, rental, inventory, min_customers, min_share).collect()
    assert len({tuple(r.films) for r in found}) == len(found)
    return {tuple(r.films): (r.renters, r.share) for r in found}


def test_sets_of_all_sizes_match_a_plain_count(spark):
    rng = random.Random(5)
    tastes = [(1, 2, 3, 4, 5), (4, 5, 6), (7, 8)]
    baskets = {c: {f for f in rng.choice(tastes) if rng.random() < 0.9} | {rng.randint(1, 9)} for c in range(1, 61)}
    for c in (1, 2, 3):
        baskets[c] = set(range(1, 10))  # customers who rented everything
    expected = _plain(baskets, 4, 0.3)
    assert max(map(len, expected)) >= 4
    assert _rows(spark, baskets, 4, 0.3) == expected


def test_limits_are_inclusive_and_nothing_is_no_error(spark):
    baskets = {c: {1, 2} if c <= 2 else {1} for c in range(1, 11)}
    assert _rows(spark, baskets, 2, 0.2) == {(1, 2): (2, 0.2)}
    assert _rows(spark, baskets, 3, 0.2) == {}


def test_pairs_that_cannot_reach_the_share_are_not_counted(spark):
    # Films 1 and 2 have 20 customers each and share customer 7, who isn't among the busiest three of either.
    baskets = {c: {1 if c <= 3 else 2, 11, 12} for c in range(1, 7)} | {7: {1, 2}}
    baskets |= {c: {1 + c % 2} for c in range(10, 42)}
    rented = spark.createDataFrame([(c, f) for c, b in baskets.items() for f in b], "customer_id bigint, film_id bigint")
    popular = rented.groupBy("film_id").agg(F.count("*").alias("customers"))
    assert [tuple(r) for r in _pairs_worth_counting(rented, popular, 4, 0.3).collect()] == [(11, 12, 6)]


def test_pairs_match_sql_and_smaller_sets_are_listed(spark, sf001):
    found = {tuple(r.films): (r.renters, round(r.share, 9)) for r in job(spark, sf001).collect()}
    con = duckdb.connect()
    for name in ("rental", "inventory"):
        con.execute(f"CREATE VIEW {name} AS FROM '{sf001}/{name}.parquet'")
    pairs = {tuple(f): (n, round(s, 9)) for f, n, s in con.execute(FILM_PAIRS_RENTED_TOGETHER_SQL).fetchall()}
    assert {f: v for f, v in found.items() if len(f) == 2} == pairs
    for films, (renters, share) in found.items():
        for smaller in combinations(films, len(films) - 1):
            if len(smaller) > 1:
                assert found[smaller][0] >= renters and found[smaller][1] >= share
