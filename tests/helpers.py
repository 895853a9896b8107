"""Comparison helpers for the tests."""

from __future__ import annotations

import duckdb

RENTAL_VIEWS = ["category", "film", "film_category", "actor", "film_actor", "inventory",
                "rental", "payment", "rental_customer", "address", "city", "dorm_docs"]


def duckdb_over(data_dir: str, tables=RENTAL_VIEWS):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _norm(v):
    return round(v, 9) if isinstance(v, float) else v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_rows(got, expected) -> bool:
    """Multiset equality of row tuples, nulls included."""
    g = sorted([tuple(_norm(v) for v in r) for r in got], key=_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    return g == e
