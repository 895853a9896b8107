"""Reports over the stored dorm tables.

Ages are whole calendar years on a fixed ``as_of`` instant (the current time when ``None``).
Null rooms form one group where a report groups by room.  Orderings spell out where nulls
go, and ties are broken by room so limited reports are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomreel.functions.temporal import as_of_column, completed_years
from roomreel.operators.ranking import top_k

AsOf = dt.datetime | dt.date | str | None


def with_age(students: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Students with ``age``: completed years from birthday to ``as_of`` (null birthday:
    null age)."""
    return students.withColumn(
        "age", completed_years(F.col("birthday"), as_of_column(as_of)).cast("bigint"))


def room_occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Students per occupied room, fewest first, then by room id; rooms sharing a name stay
    separate and empty rooms are left out."""
    counts = (students.where(F.col("room").isNotNull())
              .groupBy("room").agg(F.count("id").alias("number_of_students")))
    joined = counts.join(rooms.select("id", "name"), counts["room"] == rooms["id"])
    return (joined.orderBy(F.asc("number_of_students"), F.asc("id"))
            .select(F.col("name").alias("room_name"), "number_of_students"))


def youngest_rooms(students: DataFrame, as_of: AsOf = None, k: int = 5) -> DataFrame:
    """The ``k`` rooms with the lowest floored mean age; null means and null rooms last."""
    means = (with_age(students, as_of).groupBy("room")
             .agg(F.floor(F.avg("age")).cast("bigint").alias("avg_age")))
    return top_k(means, [F.asc_nulls_last("avg_age"), F.asc_nulls_last("room")], k)


def widest_age_gap_rooms(students: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rooms with the most whole years between earliest and latest birthday.

    Rooms without any birthday have a null gap and come first."""
    spans = students.groupBy("room").agg(F.min("birthday").alias("lo"),
                                         F.max("birthday").alias("hi"))
    gaps = spans.select("room", completed_years(F.col("lo"), F.col("hi"))
                        .cast("bigint").alias("difference_age"))
    return top_k(gaps, [F.desc_nulls_first("difference_age"), F.asc_nulls_last("room")], k)


def mixed_sex_rooms(students: DataFrame) -> DataFrame:
    """Rooms (the null room included) with more than one distinct non-null sex value."""
    return (students.groupBy("room").agg(F.count_distinct("sex").alias("n"))
            .where(F.col("n") > 1).select("room"))


def student_ages(students: DataFrame, as_of: AsOf = None) -> DataFrame:
    """(id, age) for every stored student."""
    return with_age(students, as_of).select("id", "age")


def room_age_profile(students: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per room: head count, known birthdays, mean age, birthday range, distinct sexes."""
    return (with_age(students, as_of).groupBy("room").agg(
        F.count(F.lit(1)).alias("students"),
        F.count("birthday").alias("known_birthdays"),
        F.avg("age").cast("double").alias("avg_age"),
        F.min("birthday").alias("oldest_birthday"),
        F.max("birthday").alias("youngest_birthday"),
        F.count_distinct("sex").alias("sexes")))


def empty_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Stored rooms that no stored student occupies."""
    occupied = students.where(F.col("room").isNotNull()).select(F.col("room").alias("id")).distinct()
    return rooms.join(occupied, "id", "left_anti").select("id", "name")


def age_histogram(students: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Number of students at each age; unknown ages form one row."""
    return (with_age(students, as_of).groupBy("age")
            .agg(F.count(F.lit(1)).alias("students")))


def birthday_range(students: DataFrame, lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Students born in [lo, hi]; the filter reaches the Parquet scan, where min/max
    statistics of a birthday-ordered layout skip most files."""
    lo_d = dt.date.fromisoformat(lo) if isinstance(lo, str) else lo
    hi_d = dt.date.fromisoformat(hi) if isinstance(hi, str) else hi
    return students.where((F.col("birthday") >= F.lit(lo_d)) & (F.col("birthday") <= F.lit(hi_d)))
