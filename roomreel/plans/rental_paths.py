"""Shared paths through the rental schema, each aggregated as early as possible.

Facts (rentals, payments) are the large tables.  Joining them to the bridge tables first
multiplies rows, so every path here reduces facts to one row per key of the next table
before joining it: rentals to counts per inventory copy, then per film, and only then to
film_category or film_actor.  Each join therefore meets a side no larger than the
dimension it joins, and hot keys (a customer with a tenth of all rentals, a much-rented
copy) are absorbed by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomreel.functions.temporal import elapsed_micros, micros_for_sum


def rentals_per_copy(rental: DataFrame) -> DataFrame:
    """(inventory_id, rentals): rentals of each copy, returned or not."""
    return rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rentals"))


def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """(film_id, rentals): rentals of any copy of each film."""
    per_copy = rentals_per_copy(rental)
    return (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("rentals").alias("rentals")))


def paid_per_rental(payment: DataFrame) -> DataFrame:
    """(rental_id, amount): every payment row summed per non-null rental id."""
    return (payment.where(F.col("rental_id").isNotNull())
            .groupBy("rental_id").agg(F.sum("amount").alias("amount")))


def paid_per_film(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """(film_id, amount): payments credited to the film of their rental's copy."""
    per_copy = (paid_per_rental(payment)
                .join(rental.select("rental_id", "inventory_id"), "rental_id")
                .groupBy("inventory_id").agg(F.sum("amount").alias("amount")))
    return (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("amount").alias("amount")))


def film_category_names(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """(film_id, category_name): one row per film_category row, with the category's name."""
    return (film_category.select("film_id", "category_id")
            .join(category.select("category_id", F.col("name").alias("category_name")),
                  "category_id")
            .select("film_id", "category_name"))


def customer_cities(customer: DataFrame, address: DataFrame, city: DataFrame) -> DataFrame:
    """(customer_id, city_id, city): each customer's city through their address."""
    return (customer.select("customer_id", "address_id")
            .join(address.select("address_id", "city_id"), "address_id")
            .join(city.select("city_id", "city"), "city_id")
            .select("customer_id", "city_id", "city"))


def city_category_hours(city: DataFrame, address: DataFrame, customer: DataFrame,
                        rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                        category: DataFrame) -> DataFrame:
    """(city_id, city, category_name, rentals, micros) over returned rentals.

    Each returned rental counts in full for every category row of its film; ``micros`` is
    the exact total of (return_date - rental_date) in microseconds, as decimal(30,0).
    """
    returned = (rental.where(F.col("return_date").isNotNull())
                .select("customer_id", "inventory_id",
                        micros_for_sum(elapsed_micros(F.col("rental_date"),
                                                      F.col("return_date"))).alias("micros")))
    per_cust_copy = (returned.groupBy("customer_id", "inventory_id")
                     .agg(F.count(F.lit(1)).alias("rentals"), F.sum("micros").alias("micros")))
    # ``city`` may be filtered: rentals of customers elsewhere end at this join.
    cities = customer_cities(customer, address, city).select("customer_id", "city_id")
    per_city_copy = (per_cust_copy.join(cities, "customer_id")
                     .groupBy("city_id", "inventory_id")
                     .agg(F.sum("rentals").alias("rentals"), F.sum("micros").alias("micros")))
    per_city_film = (per_city_copy.join(inventory.select("inventory_id", "film_id"),
                                        "inventory_id")
                     .groupBy("city_id", "film_id")
                     .agg(F.sum("rentals").alias("rentals"), F.sum("micros").alias("micros")))
    per_city_name = (per_city_film.join(film_category_names(film_category, category), "film_id")
                     .groupBy("city_id", "category_name")
                     .agg(F.sum("rentals").alias("rentals"), F.sum("micros").alias("micros")))
    return (per_city_name.join(city.select("city_id", "city"), "city_id")
            .select("city_id", "city", "category_name", "rentals",
                    F.col("micros").cast("decimal(30,0)").alias("micros")))
