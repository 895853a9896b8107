"""Copy the stored dorm tables to a relational database and read them back in parallel.

For tools that need rooms and students in a database: both tables are written (rooms
first, so the students' room reference can be enforced by the database), replacing
earlier copies, with column types declared to the database; students are then read back
split into id ranges, one query per range, so the read is spread over the executors.
The connection URL, credentials and driver class come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types declared to the database for the two stored tables.
ROOMS_DDL_TYPES = "id INTEGER, name VARCHAR(50)"
STUDENTS_DDL_TYPES = "id INTEGER, name VARCHAR(50), birthday DATE, room INTEGER, sex CHAR(1)"


def write_table(df: DataFrame, url: str, table: str, column_types: str,
                properties: dict[str, str] | None = None, partitions: int | None = None) -> None:
    """Replace ``table`` with ``df``, declaring ``column_types`` to the database."""
    out = df.repartition(partitions) if partitions else df
    writer = (out.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", table).option("createTableColumnTypes", column_types))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_by_id_ranges(spark: SparkSession, url: str, table: str, id_column: str,
                      lower: int, upper: int, partitions: int,
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` as ``partitions`` parallel queries over id ranges [lower, upper]."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", id_column).option("lowerBound", lower)
              .option("upperBound", upper).option("numPartitions", partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def copy_dorm_tables(spark: SparkSession, rooms: DataFrame, students: DataFrame, url: str,
                     properties: dict[str, str] | None = None, partitions: int = 8,
                     rooms_table: str = "rooms", students_table: str = "students") -> DataFrame:
    """Write rooms then students to the database and return students read back by id range.

    The JDBC writer creates plain tables with the declared column types; the primary keys
    and the room reference are added with the database's own DDL after the first copy.
    """
    write_table(rooms, url, rooms_table, ROOMS_DDL_TYPES, properties)
    write_table(students, url, students_table, STUDENTS_DDL_TYPES, properties)
    bounds = students.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    lo, hi = (bounds.lo, bounds.hi) if bounds.lo is not None else (0, 0)
    back = read_by_id_ranges(spark, url, students_table, "id", lo, hi, partitions, properties)
    return back.select(F.col("id").cast("int"), "name", F.col("birthday").cast("date"),
                       F.col("room").cast("int"), F.col("sex").cast("string"))
