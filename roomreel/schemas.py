"""Declared schemas of every table the jobs read or write.

Reading with a declared schema (rather than trusting the file footer) keeps a job stable when
an upstream writer changes a type, and lets Spark prune columns before the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS, _D, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()
MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(22, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw dorm load input: one row per element of a received JSON array file.
DORM_DOCS = _struct(("run_id", _L), ("run_at", _TS), ("file", _S), ("kind", _S),
                    ("pos", _I), ("doc", _S), ("received_at", _TS))

# Stored dorm tables (rooms.id and students.id are the keys; students.room references rooms).
ROOMS = _struct(("id", _I), ("name", _S))
STUDENTS = _struct(("id", _I), ("name", _S), ("birthday", _D), ("room", _I), ("sex", _S))

# Declared widths of the stored dorm text columns.
NAME_MAX_CHARS = 50
SEX_MAX_CHARS = 1

# Film-rental tables.
RENTAL_TABLES: dict[str, T.StructType] = {
    "category": _struct(("category_id", _L), ("name", _S), ("last_update", _TS)),
    "film": _struct(("film_id", _L), ("title", _S), ("description", _S), ("release_year", _I),
                    ("rental_duration", _I), ("rental_rate", T.DecimalType(4, 2)),
                    ("length", _I), ("rating", _S), ("special_features", T.ArrayType(_S)),
                    ("last_update", _TS)),
    "film_category": _struct(("film_id", _L), ("category_id", _L), ("last_update", _TS)),
    "actor": _struct(("actor_id", _L), ("first_name", _S), ("last_name", _S),
                     ("last_update", _TS)),
    "film_actor": _struct(("actor_id", _L), ("film_id", _L), ("last_update", _TS)),
    "inventory": _struct(("inventory_id", _L), ("film_id", _L), ("store_id", _I),
                         ("last_update", _TS)),
    "rental": _struct(("rental_id", _L), ("rental_date", _TS), ("inventory_id", _L),
                      ("customer_id", _L), ("return_date", _TS), ("staff_id", _I),
                      ("last_update", _TS)),
    "payment": _struct(("payment_id", _L), ("customer_id", _L), ("staff_id", _I),
                       ("rental_id", _L), ("amount", MONEY), ("payment_date", _TS)),
    "rental_customer": _struct(("customer_id", _L), ("store_id", _I), ("first_name", _S),
                               ("last_name", _S), ("email", _S), ("address_id", _L),
                               ("activebool", _B), ("create_date", _D), ("last_update", _TS),
                               ("active", _I)),
    "address": _struct(("address_id", _L), ("address", _S), ("address2", _S),
                       ("district", _S), ("city_id", _L), ("postal_code", _S), ("phone", _S),
                       ("last_update", _TS)),
    "city": _struct(("city_id", _L), ("city", _S), ("country_id", _I), ("last_update", _TS)),
}

EMBEDDINGS = _struct(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I))

TABLE_SCHEMAS: dict[str, T.StructType] = {"dorm_docs": DORM_DOCS, "embeddings": EMBEDDINGS, **RENTAL_TABLES}
