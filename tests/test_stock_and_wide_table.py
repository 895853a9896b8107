"""Sold-out periods and the wide rental table against plain-Python versions."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from roomreel import jobs


def rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def union(spans):
    out = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def test_film_stockouts(spark, sf001):
    out = defaultdict(list)
    for r in rows(sf001, "rental"):
        end = r["return_date"] or dt.datetime(2025, 2, 28)
        if end > r["rental_date"]:
            out[r["inventory_id"]].append((r["rental_date"], end))
    shelves = defaultdict(list)
    for i in rows(sf001, "inventory"):
        shelves[i["film_id"], i["store_id"]].append(union(out[i["inventory_id"]]))
    expected = {}
    for shelf, copies in shelves.items():
        all_out = copies[0]
        for copy in copies[1:]:
            all_out = union([(max(a, x), min(b, y)) for a, b in all_out for x, y in copy
                             if max(a, x) < min(b, y)])
        micros = sum((b - a) // dt.timedelta(microseconds=1) for a, b in all_out)
        hours = (Decimal(micros) / 3_600_000_000).quantize(Decimal("0.01"), ROUND_HALF_UP)
        expected[shelf] = len(copies), len(all_out), hours
    got = {(r.film_id, r.store_id): (r.copies, r.stockouts, r.hours_sold_out)
           for r in jobs.film_stockouts(spark, sf001).collect()}
    assert got == expected and any(stockouts for _, stockouts, _ in got.values())


def test_rental_wide_table(spark, sf001):
    lookup = lambda name, key, value: {r[key]: r[value] for r in rows(sf001, name)}
    titles, names = lookup("film", "film_id", "title"), lookup("category", "category_id", "name")
    homes, cities = lookup("address", "address_id", "city_id"), lookup("city", "city_id", "city")
    lives = lookup("rental_customer", "customer_id", "address_id")
    copies = {r["inventory_id"]: (r["film_id"], r["store_id"]) for r in rows(sf001, "inventory")}
    categories, paid = defaultdict(list), defaultdict(list)
    for r in sorted(rows(sf001, "film_category"), key=lambda r: r["category_id"]):
        categories[r["film_id"]].append(names[r["category_id"]])
    for r in rows(sf001, "payment"):
        paid[r["rental_id"]].append(r["amount"])
    expected = {}
    for r in rows(sf001, "rental"):
        film, store = copies.get(r["inventory_id"], (None, None))
        city, amounts = homes.get(lives.get(r["customer_id"])), paid.get(r["rental_id"], [])
        expected[r["rental_id"]] = (
            r["customer_id"], r["rental_date"], r["return_date"], film, store, titles.get(film),
            categories.get(film, []), city, cities.get(city), len(amounts), sum(amounts, Decimal(0)))
    got = jobs.rental_wide_table(spark, sf001).collect()
    assert len(got) == len(expected) and {r.rental_id: tuple(r)[1:] for r in got} == expected
