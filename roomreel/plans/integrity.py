"""Integrity report over the film-rental tables.

Counts the values of every key, finds those that break a check, then runs all checks of a table in
one pass over its rows, and writes the violating rows of each check to a quarantine folder (partitioned by check).  Every
check gets a row, zero when clean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.operators import constraints as c
from roomreel.session import fresh_dir
from roomreel.sources.tables import RentalTables

# Single-column keys checked for duplicates and nulls, as (table, column).
SINGLE_KEYS = [("rental", "rental_id"), ("film", "film_id"), ("inventory", "inventory_id"),
               ("actor", "actor_id"), ("category", "category_id"),
               ("rental_customer", "customer_id"), ("address", "address_id"), ("city", "city_id")]
# Composite keys checked for duplicates.
PAIR_KEYS = [("film_category", ("film_id", "category_id")), ("film_actor", ("actor_id", "film_id"))]
# References, as (child table, column, parent table, parent key).
REFERENCES = [("film_category", "film_id", "film", "film_id"),
              ("film_actor", "film_id", "film", "film_id"),
              ("inventory", "film_id", "film", "film_id"),
              ("film_category", "category_id", "category", "category_id"),
              ("film_actor", "actor_id", "actor", "actor_id"),
              ("rental", "inventory_id", "inventory", "inventory_id"),
              ("rental", "customer_id", "rental_customer", "customer_id"),
              ("payment", "customer_id", "rental_customer", "customer_id"),
              ("payment", "rental_id", "rental", "rental_id"),
              ("rental_customer", "address_id", "address", "address_id"),
              ("address", "city_id", "city", "city_id")]


def check_names() -> list[str]:
    names = [f"duplicate_key:{t}.{k}" for t, k in SINGLE_KEYS]
    names += [f"duplicate_key:{t}.{'+'.join(ks)}" for t, ks in PAIR_KEYS]
    names += [f"null_key:{t}.{k}" for t, k in SINGLE_KEYS]
    names += [f"orphan:{t}.{k}" for t, k, _, _ in REFERENCES]
    names += ["repeated_row:payment", "return_before_rental:rental"]
    return names


def _count_keys(spark: SparkSession, t: RentalTables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The values of all keys: as one table with their check's name, and by table and column."""
    keys = [(table, (key,)) for table, key in SINGLE_KEYS] + PAIR_KEYS
    names = {f"{table}.{'+'.join(columns)}": (table, columns) for table, columns in keys}
    counts = reduce(DataFrame.unionByName, (
        c.key_counts(getattr(t, table), columns).withColumn("key", F.lit(name))
        for name, (table, columns) in names.items()))
    folder = f"{fresh_dir(spark, 'key-counts')}/counts"
    counts.write.partitionBy("key").parquet(folder)
    counts = spark.read.schema("key_1 bigint, key_2 bigint, copies bigint, key string").parquet(folder)
    return counts, {name: counts.where(F.col("key") == name) for name in names}


def _failing_values(spark: SparkSession, t: RentalTables, counts: dict[str, DataFrame]) -> dict[str, list[c.KeyCheck]]:
    """For each table the checks that some of its keys fail, with the failing values."""
    checks = []  # (table, name, columns, values)
    for table, columns in [(table, (key,)) for table, key in SINGLE_KEYS] + PAIR_KEYS:
        name = f"{table}.{'+'.join(columns)}"
        checks.append((table, f"duplicate_key:{name}", columns, c.repeated_values(counts[name])))
    for child, key, parent, parent_key in REFERENCES:
        values = c.orphan_values(getattr(t, child), key, counts[f"{parent}.{parent_key}"])
        checks.append((child, f"orphan:{child}.{key}", (key,), values))
    folder = f"{fresh_dir(spark, 'failing-values')}/values"
    reduce(DataFrame.unionByName, (values.withColumn("number", F.lit(i)) for i, (*_, values) in enumerate(checks))
           ).write.partitionBy("number").parquet(folder)
    schema = "key_1 bigint, key_2 bigint"
    found = spark.read.schema(f"{schema}, number int").parquet(folder).select("number").distinct().collect()
    failed: dict[str, list[c.KeyCheck]] = {}
    for i in sorted(r.number for r in found):
        table, name, columns, _ = checks[i]
        # Read on its own, so that Spark knows how small it is when it plans the join.
        values = spark.read.schema(schema).parquet(f"{folder}/number={i}")
        failed.setdefault(table, []).append(c.KeyCheck(name, columns, values))
    return failed


def violations(spark: SparkSession, t: RentalTables, counts: dict[str, DataFrame]) -> DataFrame:
    """(check, row, copies) for every row that fails a check."""
    failed = _failing_values(spark, t, counts)
    parts = [c.repeated_rows(t.payment).withColumn("check", F.lit("repeated_row:payment"))]
    for table in dict.fromkeys([table for table, _ in SINGLE_KEYS] + list(failed)):
        conditions = {f"null_key:{table}.{key}": F.col(key).isNull() for of, key in SINGLE_KEYS if of == table}
        if table == "rental":
            conditions["return_before_rental:rental"] = F.col("return_date") < F.col("rental_date")
        rows = c.failing_rows(getattr(t, table), conditions, failed.get(table, []))
        parts.append(rows.withColumn("copies", F.lit(1).cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def integrity_report(spark: SparkSession, tables: RentalTables, quarantine_dir: str) -> DataFrame:
    """(check, violations) for every check; violating rows land in ``quarantine_dir``.

    A repeated key counts once and a repeated row once for each copy beyond the first.
    """
    keys, by_name = _count_keys(spark, tables)
    violations(spark, tables, by_name).write.mode("overwrite").partitionBy("check").parquet(quarantine_dir)
    # Clean tables leave an empty folder, which has no schema of its own.
    written = spark.read.schema("row string, copies bigint, check string").parquet(quarantine_dir)
    weight = F.when(F.col("check").startswith("repeated_row:"), F.col("copies") - 1).otherwise(1)
    rows = written.where(~F.col("check").startswith("duplicate_key:")).select("check", weight.alias("n"))
    repeated = keys.where(F.col("copies") > 1).select(
        F.concat(F.lit("duplicate_key:"), "key").alias("check"), F.lit(1).alias("n"))
    counts = rows.unionByName(repeated).groupBy("check").agg(F.sum("n").alias("violations"))
    checks = spark.createDataFrame([(n,) for n in check_names()], "check string")
    return (checks.join(counts, "check", "left")
            .select("check", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))


def _integrity_sql() -> str:
    parts = []
    for t, k in SINGLE_KEYS:
        parts.append(f"SELECT 'duplicate_key:{t}.{k}' AS \"check\", COUNT(*) AS violations FROM "
                     f"(SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1)")
    for t, (a, b) in PAIR_KEYS:
        parts.append(f"SELECT 'duplicate_key:{t}.{a}+{b}', COUNT(*) FROM (SELECT {a}, {b} FROM {t} "
                     f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b} HAVING COUNT(*) > 1)")
    for t, k in SINGLE_KEYS:
        parts.append(f"SELECT 'null_key:{t}.{k}', COUNT(*) FROM {t} WHERE {k} IS NULL")
    for c, fk, p, pk in REFERENCES:
        parts.append(f"SELECT 'orphan:{c}.{fk}', COUNT(*) FROM {c} x WHERE x.{fk} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{fk})")
    parts.append("SELECT 'repeated_row:payment', COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n "
                 "FROM payment GROUP BY payment_id, customer_id, staff_id, rental_id, amount, payment_date)")
    parts.append("SELECT 'return_before_rental:rental', COUNT(*) FROM rental WHERE return_date < rental_date")
    union = "\nUNION ALL ".join(parts)
    return f'SELECT "check", CAST(violations AS BIGINT) AS violations FROM (\n{union})'


# Every integrity check as its own aggregate, stated in DuckDB SQL over the rental tables.
RENTAL_INTEGRITY_SQL = _integrity_sql()
