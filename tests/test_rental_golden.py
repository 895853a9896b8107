"""Hand-derived results on tiny rental tables built here (all rows are made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from roomreel.plans import rental_reports as rr

START = dt.datetime(2005, 5, 24)


@pytest.fixture(scope="module")
def t(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    rentals = [(1, 10, 1, 3618), (2, 20, 2, 3600), (3, 20, 1, None), (4, 10, 3, 7200),
               (5, 30, 4, 3600), (6, 20, 4, 1)]
    return {
        "category": df([(1, "Children"), (2, "Drama"), (3, "Unused")], "category_id bigint, name string"),
        "film": df([(1, "F1"), (2, "F2"), (3, "F3"), (4, "Twin"), (5, "Twin")], "film_id bigint, title string"),
        "film_category": df([(1, 1), (2, 2), (3, 1), (3, 2), (4, 1), (5, 1)],
                            "film_id bigint, category_id bigint"),
        "actor": df([(1, "A", "One"), (2, "B", "Two"), (3, "B", "Two"), (4, "C", "Three"), (5, "D", "Four")],
                    "actor_id bigint, first_name string, last_name string"),
        "film_actor": df([(1, 1), (1, 3), (1, 4), (1, 5), (2, 1), (2, 3), (2, 4), (3, 3), (3, 4), (3, 5),
                          (4, 4), (4, 5), (5, 1), (5, 2)], "actor_id bigint, film_id bigint"),
        "inventory": df([(10, 1), (20, 2), (30, 3)], "inventory_id bigint, film_id bigint"),
        "rental": df([(r, i, c, START, None if s is None else START + dt.timedelta(seconds=s))
                      for r, i, c, s in rentals],
                     "rental_id bigint, inventory_id bigint, customer_id bigint, "
                     "rental_date timestamp_ntz, return_date timestamp_ntz"),
        "payment": df([(1, Decimal("2.00")), (1, Decimal("1.00")), (2, Decimal("2.50")),
                       (3, Decimal("1.00")), (5, Decimal("4.00"))], "rental_id bigint, amount decimal(12,2)"),
        "customer": df([(1, 1, 1), (2, 1, 0), (3, 2, None), (4, 3, 1)],
                       "customer_id bigint, address_id bigint, active int"),
        "address": df([(1, 1), (2, 2), (3, 3), (4, 4)], "address_id bigint, city_id bigint"),
        "city": df([(1, "Al-Ayn"), (2, "aden"), (3, "Bel-Air"), (4, "Avon")], "city_id bigint, city string"),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_films_per_category(t):
    assert rows(rr.films_per_category(t["category"], t["film_category"])) == [("Children", 4), ("Drama", 2)]


def test_most_rented_actors(t):
    got = rr.most_rented_actors(t["actor"], t["film_actor"], t["inventory"], t["rental"])
    assert rows(got) == [(5, "D", "Four", 5), (1, "A", "One", 3), (2, "B", "Two", 3), (3, "B", "Two", 1)]


def test_top_revenue_category(t):
    args = (t["category"], t["film_category"], t["inventory"], t["rental"], t["payment"])
    assert rows(rr.top_revenue_category(*args)) == [("Drama", Decimal("7.50"))]
    assert rows(rr.top_revenue_category(*args, k=2)) == [("Drama", Decimal("7.50")),
                                                         ("Children", Decimal("7.00"))]


def test_films_not_in_inventory_keeps_repeated_titles(t):
    assert sorted(rows(rr.films_not_in_inventory(t["film"], t["inventory"]))) == [("Twin",), ("Twin",)]


def test_top_actors_in_category_keeps_ties(t):
    got = rr.top_actors_in_category(t["actor"], t["film_actor"], t["film_category"], t["category"])
    assert sorted(rows(got)) == sorted([("A", "One", 4), ("B", "Two", 3), ("B", "Two", 3), ("C", "Three", 2)])


def test_customer_activity_by_city(t):
    got = rr.customer_activity_by_city(t["city"], t["address"], t["customer"])
    assert rows(got) == [("Al-Ayn", 1, 1), ("aden", 0, 0), ("Bel-Air", 1, 0)]


def test_top_category_by_city_hours_rounds_half_up_after_summing(t):
    got = rr.top_category_by_city_hours(t["city"], t["address"], t["customer"], t["rental"],
                                        t["inventory"], t["film_category"], t["category"])
    assert sorted(rows(got)) == sorted([
        ("Starts with A", "Al-Ayn", "Children", Decimal("1.01")),
        ("Contains hyphen", "Al-Ayn", "Children", Decimal("1.01")),
        ("Contains hyphen", "Bel-Air", "Drama", Decimal("1.00"))])
