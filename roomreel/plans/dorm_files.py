"""Load one rooms and one students JSON file, or folder of such files, into a lasting store."""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.functions.temporal import as_of_column
from roomreel.plans import dorm_reports as dr
from roomreel.plans.dorm_load import (DormStore, create_tables_if_absent, load_runs, run_log, stored_rooms,
                                      stored_students)
from roomreel.plans.export import export_reports, label_reports
from roomreel.schemas import DORM_DOCS
from roomreel.sources.dorm_docs import ROOMS, STUDENTS


def read_array_file(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """(file, kind, pos, doc): the elements of a file that holds one JSON array, or of a folder
    of such files, in the order of their names.

    A file is parsed by one task, so large inputs should come as folders.  Raises ``ValueError``
    for an empty file, invalid JSON or anything but an array; Spark itself reports a missing file.
    """
    text = spark.read.text(path, wholetext=True).select("value", F.col("_metadata.file_path").alias("part"))
    # As the only element of an outer array, a text with anything after its array is malformed.
    parsed = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<array<string>>",
                         {"allowSingleQuotes": "false"})
    arrays = text.select("part", F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0))).alias("items"))
    size = F.when(F.col("items").isNotNull(), F.size("items"))
    sizes = dict(sorted(tuple(r) for r in arrays.select("part", size).collect()))
    # Spark lists empty files but reads no row from them.
    if not sizes or None in sizes.values() or len(sizes) != len(text.inputFiles()):
        raise ValueError(f"{path} does not hold one JSON array a file")
    before = spark.createDataFrame(list(zip(sizes, accumulate(sizes.values(), initial=0))), "part string, before bigint")
    return (arrays.join(F.broadcast(before), "part")
            .select("before", F.posexplode("items").alias("at", "doc"))
            .select(F.lit(path).alias("file"), F.lit(kind).alias("kind"),
                    (F.col("before") + F.col("at")).cast("int").alias("pos"), "doc"))


def load_two_files(spark: SparkSession, rooms_path: str, students_path: str, store: DormStore,
                   export_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Add the files' new rooms and students to ``store`` and replace the exported reports.

    Nothing is stored from either file if one is refused or any element breaks a rule; the
    broken rules are then named in a ``ValueError``.  Empty arrays are valid.  Returns the
    exported report records.
    """
    elements = read_array_file(spark, rooms_path, ROOMS).unionByName(
        read_array_file(spark, students_path, STUDENTS))
    create_tables_if_absent(spark, store)
    run_id = (run_log(spark, store).agg(F.max("run_id")).first()[0] or 0) + 1
    now = as_of_column(dt.datetime.now())
    docs = elements.select(F.lit(run_id).cast("bigint").alias("run_id"), now.alias("run_at"), "file", "kind",
                           "pos", "doc", now.alias("received_at")).select(DORM_DOCS.fieldNames())
    load_runs(spark, docs, store)
    rejected = run_log(spark, store).where((F.col("run_id") == run_id) & ~F.col("accepted")).first()
    if rejected:
        raise ValueError(f"nothing was loaded, as elements break these rules: {', '.join(rejected.rules)}")
    rooms, students = stored_rooms(spark, store), stored_students(spark, store)
    return export_reports(spark, label_reports([
        dr.room_occupancy(rooms, students), dr.youngest_rooms(students, as_of),
        dr.widest_age_gap_rooms(students), dr.mixed_sex_rooms(students)]), export_dir)


def stored_records(spark: SparkSession, store: DormStore) -> DataFrame:
    """(kind, id, name, birthday, room, sex): all stored rooms and students."""
    rooms = stored_rooms(spark, store).withColumn("kind", F.lit(ROOMS))
    students = stored_students(spark, store).withColumn("kind", F.lit(STUDENTS))
    return students.unionByName(rooms, allowMissingColumns=True).select(
        "kind", "id", "name", "birthday", "room", "sex")
