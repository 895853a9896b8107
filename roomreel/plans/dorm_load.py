"""Run-by-run dorm load: validate whole runs, insert only new ids, all or nothing per run.

A *run* delivers one rooms file and one students file.  Runs apply in a fixed order
((run_at, run_id) for batch loads, (landing time, run_id) for the stream).  A run is
rejected whole when any of its elements breaks a field rule, or when a student it would
insert names a room that is neither stored by an earlier accepted run nor delivered in the
same run.  Accepted runs insert rooms, then students, whose id is not stored yet; the
lowest position wins among equal ids in one run.

Acceptance of a run depends on which earlier runs were accepted, but only monotonically:
more accepted runs can only store more rooms and more student ids.  So instead of a
driver-side loop over runs, the load starts from "every rule-clean run is accepted" and
re-evaluates all runs at once with joins until the accepted set stops shrinking.  The
limit equals the sequential result, and each pass is a set-based Spark job whose size is
bounded by the student rows that need a room check; in practice it settles in one or two
passes.

Every row a load writes carries the load's name, and the load counts only once its name is in
the list of complete loads, which is written last.  A load that stops halfway therefore leaves
nothing that readers or a later load can see.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from roomreel.operators.ranking import first_by
from roomreel.session import Staging, path_exists
from roomreel.schemas import ROOMS, STUDENTS
from roomreel.sources.dorm_docs import ROOMS as ROOMS_KIND
from roomreel.sources.dorm_docs import STUDENTS as STUDENTS_KIND
from roomreel.sources.dorm_docs import parse_elements

UNKNOWN_ROOM = "unknown_room"

RUN_LOG_SCHEMA = ("run_id bigint, run_at timestamp_ntz, landed_at timestamp_ntz, "
                  "accepted boolean, rooms_added bigint, students_added bigint, "
                  "rules array<string>, load string")
QUARANTINE_SCHEMA = "run_id bigint, kind string, pos int, rule string, doc string, load string"
LAYOUT_SCHEMA = "loads bigint, buckets int"
# Which run stored a row, and in which load.
_ORIGIN = [StructField("run_id", LongType()), StructField("load", StringType())]
STUDENTS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class DormStore:
    """Locations of the stored dorm tables under one root folder."""

    root: str

    @property
    def rooms(self) -> str:
        return f"{self.root}/rooms"

    @property
    def students(self) -> str:
        return f"{self.root}/students"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    @property
    def loads(self) -> str:
        return f"{self.root}/loads"

    @property
    def layouts(self) -> str:
        return f"{self.root}/layouts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def students_by_room(self) -> str:
        return f"{self.root}/students_by_room"

    @property
    def students_by_birthday(self) -> str:
        return f"{self.root}/students_by_birthday"


def _read_or_create(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table, creating it empty with ``schema`` when absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
        return spark.read.schema(schema).parquet(path)


def _with_origin(schema: StructType) -> StructType:
    return StructType([*schema.fields, *_ORIGIN])


def create_tables_if_absent(spark: SparkSession, store: DormStore) -> None:
    """Create the store's tables when they do not exist; keep them unchanged when they do."""
    _read_or_create(spark, store.rooms, _with_origin(ROOMS))
    _read_or_create(spark, store.students, _with_origin(STUDENTS))
    _read_or_create(spark, store.runs, RUN_LOG_SCHEMA)
    _read_or_create(spark, store.quarantine, QUARANTINE_SCHEMA)
    _read_or_create(spark, store.loads, "load string")


def run_log(spark: SparkSession, store: DormStore) -> DataFrame:
    """The latest decision about every run, with the load that made it."""
    complete = spark.read.schema("load string").parquet(store.loads)
    log = spark.read.schema(RUN_LOG_SCHEMA).parquet(store.runs).join(complete, "load", "left_semi")
    latest = log.groupBy("run_id").agg(F.max("load").alias("load"))
    return log.join(latest, ["run_id", "load"], "left_semi")


def _rows_in_force(spark: SparkSession, store: DormStore, path: str, schema) -> DataFrame:
    """Rows of a table that the latest decision about their run wrote."""
    return (spark.read.schema(schema).parquet(path)
            .join(run_log(spark, store).select("run_id", "load"), ["run_id", "load"], "left_semi"))


def _current(spark: SparkSession, store: DormStore, name: str, schema: StructType) -> DataFrame:
    """A stored table as of the last complete load, written once a load for all who read it."""
    last = spark.read.schema("load string").parquet(store.loads).agg(F.max("load")).first()[0]
    path = f"{store.root}/current/{last or 'none'}/{name}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        rows = _rows_in_force(spark, store, f"{store.root}/{name}", _with_origin(schema))
        rows.select(schema.fieldNames()).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def stored_rooms(spark: SparkSession, store: DormStore) -> DataFrame:
    return _current(spark, store, "rooms", ROOMS)


def stored_students(spark: SparkSession, store: DormStore) -> DataFrame:
    return _current(spark, store, "students", STUDENTS)


def quarantined(spark: SparkSession, store: DormStore) -> DataFrame:
    """(run_id, kind, pos, rule, doc): elements of rejected runs that broke a rule."""
    return _rows_in_force(spark, store, store.quarantine, QUARANTINE_SCHEMA).select(
        "run_id", "kind", "pos", "rule", "doc")


def _runs_of(elements: DataFrame, by_landing: bool) -> DataFrame:
    """One row per run: run_at, landed_at (latest received row), the ordering key ``ord``
    and the sorted element rules its elements break (a set of at most eight names)."""
    runs = elements.groupBy("run_id").agg(
        F.min("run_at").alias("run_at"), F.max("received_at").alias("landed_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("rules")))).alias("rules"))
    first = F.col("landed_at") if by_landing else F.col("run_at")
    return runs.withColumn("ord", F.struct(first.alias("t"), F.col("run_id").alias("id")))


def decide_runs(spark: SparkSession, elements: DataFrame, prior_room_ids: DataFrame,
                prior_student_ids: DataFrame, staging: Staging,
                by_landing: bool = False) -> dict[str, DataFrame]:
    """Decide which runs of ``elements`` are accepted, given ids already stored.

    Returns DataFrames: ``runs`` (run_id, run_at, landed_at, ord, accepted, rules),
    ``rooms`` and ``students`` (new rows to insert, with the inserting run_id) and
    ``quarantine`` (offending elements of rejected runs with their rule).  Intermediates
    that several steps reuse are written to ``staging``, which cuts their lineage (a lost
    executor does not recompute the parse) and keeps each plan small.
    """
    elements = staging.table(elements, "dorm-elements")
    runs = staging.table(_runs_of(elements, by_landing), "dorm-runs")
    clean = runs.where(F.size("rules") == 0).select("run_id", "ord")

    with_ord = elements.join(clean, "run_id")
    rooms_in = with_ord.where(F.col("kind") == ROOMS_KIND).select("run_id", "ord", "pos", "id", "name")
    students_in = with_ord.where(F.col("kind") == STUDENTS_KIND).select(
        "run_id", "ord", "pos", "id", "name", "birthday", "room", "sex")
    # The element a run would insert for each student id: its lowest position.
    first_in_run = staging.table(
        first_by(students_in, ["run_id", "id"], ["pos"], ["ord", "pos", "room"]),
        "dorm-first-students")

    # Room checks that earlier runs decide: the room is not delivered by the same run and
    # neither the student nor the room was stored before this load.
    same_run_rooms = rooms_in.select("run_id", F.col("id").alias("room")).distinct()
    needs = staging.table(
        first_in_run.where(F.col("room").isNotNull())
        .join(same_run_rooms, ["run_id", "room"], "left_anti")
        .join(prior_student_ids, "id", "left_anti")
        .join(prior_room_ids.select(F.col("id").alias("room")), "room", "left_anti")
        .select("run_id", "ord", "pos", F.col("id").alias("sid"), "room"), "dorm-room-checks")
    accepted, failing = clean, needs
    if not needs.isEmpty():
        accepted, failing = _settle_room_checks(staging, clean, needs, rooms_in, first_in_run)

    acc_ids = accepted.select("run_id")
    new_rooms = first_by(
        with_ord.where(F.col("kind") == ROOMS_KIND).join(acc_ids, "run_id", "left_semi"),
        ["id"], ["ord", "pos"], ["run_id", "name"]).join(prior_room_ids, "id", "left_anti")
    new_students = first_by(
        with_ord.where(F.col("kind") == STUDENTS_KIND).join(acc_ids, "run_id", "left_semi"),
        ["id"], ["ord", "pos"], ["run_id", "name", "birthday", "room", "sex"]
    ).join(prior_student_ids, "id", "left_anti")

    fk_rule = (elements.where(F.col("kind") == STUDENTS_KIND)
               .join(failing.select("run_id", "pos"), ["run_id", "pos"], "left_semi")
               .select("run_id", "kind", "pos", F.lit(UNKNOWN_ROOM).alias("rule"), "doc"))
    rule_rows = elements.select("run_id", "kind", "pos", F.explode("rules").alias("rule"), "doc")
    quarantine = rule_rows.unionByName(fk_rule)
    fk_runs = failing.select("run_id").distinct().withColumn("fk", F.lit(True))
    rules = F.when(F.col("fk"), F.array_sort(F.array_union("rules", F.array(F.lit(UNKNOWN_ROOM))))
                   ).otherwise(F.col("rules"))
    decided = (runs.join(accepted.select("run_id", F.lit(True).alias("accepted")), "run_id", "left")
               .join(fk_runs, "run_id", "left")
               .select("run_id", "run_at", "landed_at", "ord",
                       F.coalesce("accepted", F.lit(False)).alias("accepted"), rules.alias("rules")))
    return {"runs": decided, "rooms": new_rooms, "students": new_students,
            "quarantine": quarantine}


def _settle_room_checks(staging: Staging, clean: DataFrame, needs: DataFrame,
                        rooms_in: DataFrame, first_in_run: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accepted runs among ``clean`` once every room check in ``needs`` is decided, and
    the checks that failed.

    Starts from all clean runs and drops runs whose checks fail given the runs still
    accepted, until nothing changes (acceptance is monotone, so this reaches the same set a
    run-by-run pass would).
    """
    # Only deliveries of the rooms and students named in the checks can change an outcome.
    room_sources = staging.table(
        rooms_in.join(needs.select(F.col("room").alias("id")).distinct(), "id", "left_semi")
        .select("run_id", "ord", "id"), "dorm-room-sources")
    # A student can only have been stored by a delivery that comes before its last check.
    last_checks = needs.groupBy(F.col("sid").alias("id")).agg(F.max("ord").alias("last"))
    student_sources = staging.table(
        first_in_run.join(last_checks, "id").where(F.col("ord") < F.col("last"))
        .select("run_id", "ord", "id"), "dorm-student-sources")
    # Each pass depends on the previous pass's accepted set; staging it as a table keeps
    # that lineage from growing with the number of passes.
    accepted = clean
    size = accepted.count()
    while True:
        first_room = (room_sources.join(accepted.select("run_id"), "run_id", "left_semi")
                      .groupBy(F.col("id").alias("room")).agg(F.min("ord").alias("room_ord")))
        first_student = (student_sources.join(accepted.select("run_id"), "run_id", "left_semi")
                         .groupBy(F.col("id").alias("sid")).agg(F.min("ord").alias("sid_ord")))
        failing = (needs.join(first_room, "room", "left").join(first_student, "sid", "left")
                   .where(~F.coalesce(F.col("room_ord") < F.col("ord"), F.lit(False))
                          & ~F.coalesce(F.col("sid_ord") < F.col("ord"), F.lit(False))))
        narrowed = staging.table(
            clean.join(failing.select("run_id"), "run_id", "left_anti"), "dorm-accepted")
        new_size = narrowed.count()
        if new_size == size:
            return narrowed, staging.table(failing, "dorm-failed-checks")
        accepted, size = narrowed, new_size


def _due_runs(docs: DataFrame, log: DataFrame, by_landing: bool, changed: DataFrame | None) -> DataFrame:
    """(run_id): the runs to decide; see ``load_runs``."""
    if changed is None:
        return docs.select("run_id").distinct().join(log, "run_id", "left_anti")
    logged = F.col("landed_at" if by_landing else "run_at")
    arrived = F.max("received_at") if by_landing else F.min("run_at")
    now = docs.join(changed, "run_id", "left_semi").groupBy("run_id").agg(arrived.alias("t"))
    before = log.join(changed, "run_id", "left_semi").select("run_id", logged.alias("t"))
    first = (now.unionByName(before).orderBy("t", "run_id").limit(1)
             .select(F.col("t").alias("first_t"), F.col("run_id").alias("first_id")))
    # One row, which every logged run is compared with.
    later = log.join(F.broadcast(first), (logged > F.col("first_t"))
                     | ((logged == F.col("first_t")) & (F.col("run_id") >= F.col("first_id"))), "left_semi")
    return changed.select("run_id").unionByName(later.select("run_id")).distinct()


def load_runs(spark: SparkSession, docs: DataFrame, store: DormStore, by_landing: bool = False,
              changed: DataFrame | None = None) -> DataFrame:
    """Decide runs of ``docs`` and store what the accepted ones add.

    By default these are the runs that the store has not decided yet, applied after all it has.
    With ``changed``, a table of run ids, ``docs`` holds every element received so far: the
    changed runs take their place in the order of runs, and runs after them are decided again.

    The load's name is written last, so a stop at any point changes nothing and a rerun starts
    from the same stored rows.  Returns this call's decisions: run_id, run_at, accepted,
    rooms_added, students_added.
    """
    create_tables_if_absent(spark, store)
    staging = Staging(spark, "dorm-load-staging")
    due = staging.table(_due_runs(docs, run_log(spark, store), by_landing, changed), "due-runs")
    load = f"{spark.read.parquet(store.loads).count():012d}-{uuid.uuid4().hex[:12]}"
    decided_now = (spark.read.schema(RUN_LOG_SCHEMA).parquet(store.runs).where(F.col("load") == load)
                   .select("run_id", "run_at", "accepted", "rooms_added", "students_added"))
    if due.isEmpty():
        staging.drop()
        return decided_now

    undisturbed = staging.table(run_log(spark, store).select("run_id", "load")
                                .join(due, "run_id", "left_anti"), "undisturbed")

    def prior_ids(path: str, schema: StructType) -> DataFrame:
        rows = spark.read.schema(_with_origin(schema)).parquet(path)
        return rows.join(undisturbed, ["run_id", "load"], "left_semi").select("id")

    elements = parse_elements(docs.join(due, "run_id", "left_semi"))
    d = decide_runs(spark, elements, prior_ids(store.rooms, ROOMS), prior_ids(store.students, STUDENTS),
                    staging, by_landing)
    new_rooms = staging.table(d["rooms"], "dorm-new-rooms")
    new_students = staging.table(d["students"], "dorm-new-students")
    added_rooms = new_rooms.groupBy("run_id").agg(F.count(F.lit(1)).alias("rooms_added"))
    added_students = new_students.groupBy("run_id").agg(F.count(F.lit(1)).alias("students_added"))
    decisions = (d["runs"].join(added_rooms, "run_id", "left").join(added_students, "run_id", "left")
                 .select("run_id", "run_at", "landed_at", "accepted",
                         F.coalesce("rooms_added", F.lit(0)).cast("bigint").alias("rooms_added"),
                         F.coalesce("students_added", F.lit(0)).cast("bigint").alias("students_added"),
                         "rules"))
    decisions = staging.table(decisions, "dorm-decisions")
    rejected = d["quarantine"].join(decisions.where(~F.col("accepted")), "run_id", "left_semi")

    _append(new_rooms.select(*ROOMS.fieldNames(), "run_id"), store.rooms, load)
    _append(new_students.select(*STUDENTS.fieldNames(), "run_id"), store.students, load)
    _append(rejected, store.quarantine, load)
    _append(decisions, store.runs, load)
    _append(spark.range(1).select(), store.loads, load)
    staging.drop()
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(store.runs).where(F.col("load") == load).select(
        decided_now.columns)


def _append(rows: DataFrame, path: str, load: str) -> None:
    rows.withColumn("load", F.lit(load)).write.mode("append").parquet(path)


def _bucket_table_name(store: DormStore) -> str:
    return "students_by_room_" + hashlib.sha1(store.root.encode()).hexdigest()[:12]


def lay_out_students(spark: SparkSession, store: DormStore) -> int:
    """Write the stored students by room (bucketed) and by birthday (sorted ranges), unless
    that was done since the last load; returns the number of room buckets.

    Room joins and groupings then skip the shuffle, and birthday ranges skip files.  The
    number of buckets follows the number of students, and a bucket that one crowded room fills
    is written by several tasks.
    """
    loads = spark.read.parquet(store.loads).count()
    current = _read_or_create(spark, store.layouts, LAYOUT_SCHEMA).where(F.col("loads") == loads).first()
    if current:
        return current.buckets
    students = stored_students(spark, store)
    buckets = max(8, -(-students.count() // STUDENTS_PER_BUCKET))
    in_bucket = students.withColumn("bucket", F.pmod(F.hash("room"), F.lit(buckets)))
    (in_bucket.hint("rebalance", F.col("bucket")).drop("bucket")
     .write.mode("overwrite").bucketBy(buckets, "room").sortBy("room")
     .option("path", store.students_by_room).saveAsTable(_bucket_table_name(store)))
    (students.repartitionByRange("birthday").sortWithinPartitions("birthday")
     .write.mode("overwrite").parquet(store.students_by_birthday))
    (spark.createDataFrame([(loads, buckets)], LAYOUT_SCHEMA).write.mode("append").parquet(store.layouts))
    return buckets


def students_by_room(spark: SparkSession, store: DormStore) -> DataFrame:
    """The students table bucketed by room, registered in the session catalog when needed."""
    buckets, name = lay_out_students(spark, store), _bucket_table_name(store)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} "
                  f"(id INT, name STRING, birthday DATE, room INT, sex STRING) USING parquet "
                  f"CLUSTERED BY (room) SORTED BY (room) INTO {buckets} BUCKETS "
                  f"LOCATION '{store.students_by_room}'")
    return spark.table(name)


def students_by_birthday(spark: SparkSession, store: DormStore) -> DataFrame:
    lay_out_students(spark, store)
    return spark.read.schema(STUDENTS).parquet(store.students_by_birthday)


def outdated_records(elements: DataFrame, runs: DataFrame, rooms: DataFrame, students: DataFrame) -> DataFrame:
    """(kind, id, field, stored_value, latest_value, latest_run_id): fields of stored records
    that the last accepted run carrying the record's id gives another value.

    ``runs`` is the run log.  Within a run the lowest position counts, as it does in a load.
    """
    fields = ["name", "birthday", "room", "sex"]
    accepted = runs.where("accepted").select("run_id", F.col("run_at").alias("applied_at"))
    texts = F.struct(*(F.col(f).cast("string").alias(f) for f in fields))
    latest = (elements.join(accepted, "run_id").groupBy("kind", "id").agg(
        F.max_by(F.struct("run_id", texts.alias("values")),
                 F.struct("applied_at", "run_id", -F.col("pos"))).alias("latest")))
    stored = rooms.withColumn("kind", F.lit(ROOMS_KIND)).unionByName(
        students.withColumn("kind", F.lit(STUDENTS_KIND)), allowMissingColumns=True)
    compared = F.explode(F.array(*(F.struct(
        F.lit(f).alias("field"), F.col(f"stored.{f}").alias("stored_value"),
        F.col(f"latest.values.{f}").alias("latest_value")) for f in fields)))
    return (stored.select("kind", "id", texts.alias("stored")).join(latest, ["kind", "id"])
            .select("kind", "id", compared.alias("c"), F.col("latest.run_id").alias("latest_run_id"))
            .select("kind", "id", "c.*", "latest_run_id")
            .where(~F.col("stored_value").eqNullSafe(F.col("latest_value"))))


INSERTED, REPEATED_IN_RUN, ALREADY_STORED, REJECTED_RUN = (
    "inserted", "repeated_in_run", "already_stored", "rejected_run")


def run_audit(elements: DataFrame, runs: DataFrame, by_landing: bool = False) -> DataFrame:
    """(run_id, kind, pos, id, outcome) for every distinct element of a load from empty
    tables: ``inserted``, ``repeated_in_run`` (a lower position of the same run carries the
    id), ``already_stored`` (an earlier accepted run stored the id) or ``rejected_run``.

    ``runs`` holds (run_id, accepted) as the run log records them.
    """
    decided = _runs_of(elements, by_landing).join(runs.select("run_id", "accepted"), "run_id")
    e = elements.join(decided.select("run_id", "ord", "accepted"), "run_id")
    ok = e.where(F.col("accepted"))
    winners = (first_by(ok, ["kind", "id"], ["ord", "pos"], ["run_id", "pos"])
               .withColumn("winner", F.lit(True)))
    first_in_run = (ok.groupBy("run_id", "kind", "id").agg(F.min("pos").alias("first_pos")))
    outcome = (F.when(~F.col("accepted"), F.lit(REJECTED_RUN))
               .when(F.col("winner"), F.lit(INSERTED))
               .when(F.col("pos") > F.col("first_pos"), F.lit(REPEATED_IN_RUN))
               .otherwise(F.lit(ALREADY_STORED)))
    return (e.join(winners, ["run_id", "kind", "id", "pos"], "left")
            .join(first_in_run, ["run_id", "kind", "id"], "left")
            .select("run_id", "kind", "pos", "id", outcome.alias("outcome")))
