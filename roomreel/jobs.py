"""Runnable jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding one Parquet file per input table (``rental.parquet``,
``dorm_docs.parquet`` ...).  Jobs that write (stored dorm tables, exports, quarantine
folders, stream checkpoints) write under the session's shared work folder
(``spark.checkpoint.dir``), each run in a fresh sub-folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.operators.nearest import nearest_neighbours
from roomreel.plans import approx as apx
from roomreel.plans import catalog as cat
from roomreel.plans import churn
from roomreel.plans import costars as cs
from roomreel.plans import demand
from roomreel.plans import dorm_history as dh
from roomreel.plans import dorm_load as dl
from roomreel.plans import dorm_reports as dr
from roomreel.plans import durations
from roomreel.plans import film_sets
from roomreel.plans import recommendations
from roomreel.plans import rental_activity as ra
from roomreel.plans import rental_reports as rr
from roomreel.plans import revenue as rv
from roomreel.plans.dorm_load import DormStore, load_runs
from roomreel.plans.export import export_reports, label_reports
from roomreel.plans.integrity import integrity_report
from roomreel.session import Staging, file_marks, fresh_dir, lasting_dir, work_dir
from roomreel.sources.dorm_docs import element_violations, parse_elements
from roomreel.sources.tables import RentalTables, read_table, table_path
from roomreel.streaming import jobs as sj
from roomreel.streaming.sessions import user_sessions


# Film-rental reports -------------------------------------------------------------------

def films_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return rr.films_per_category(t.category, t.film_category)


def most_rented_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return rr.most_rented_actors(t.actor, t.film_actor, t.inventory, t.rental)


def top_revenue_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return rr.top_revenue_category(t.category, t.film_category, t.inventory, t.rental, t.payment)


def films_not_in_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return rr.films_not_in_inventory(t.film, t.inventory)


def top_actors_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return rr.top_actors_in_category(t.actor, t.film_actor, t.film_category, t.category)


def customer_activity_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return rr.customer_activity_by_city(t.city, t.address, t.customer)


def top_category_by_city_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return rr.top_category_by_city_hours(t.city, t.address, t.customer, t.rental, t.inventory,
                                         t.film_category, t.category)


def rental_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven rental reports as one batch and export them as labelled JSON records."""
    reports = [films_per_category(spark, data_dir), most_rented_actors(spark, data_dir),
               top_revenue_category(spark, data_dir), films_not_in_inventory(spark, data_dir),
               top_actors_in_category(spark, data_dir), customer_activity_by_city(spark, data_dir),
               top_category_by_city_hours(spark, data_dir)]
    return export_reports(spark, label_reports(reports), lasting_dir(spark, "rental-export", data_dir))


# Dorm jobs -------------------------------------------------------------------------------

# The fixed instant the dorm reports measure ages on, and the birthday range report's bounds.
REPORT_AS_OF = dt.datetime(2025, 2, 28)
BIRTHDAY_RANGE = (dt.date(2000, 1, 1), dt.date(2000, 12, 31))

# The store of each input folder, and the input files it has loaded.
_LOADED: dict[tuple[str, str], tuple[DormStore, tuple]] = {}


def _dorm_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dorm_docs")


def loaded_dorm_store(spark: SparkSession, data_dir: str) -> DormStore:
    """A store holding every run of ``data_dir``'s dorm_docs; runs that came since the last
    call are loaded first."""
    key, files = (spark.sparkContext.applicationId, data_dir), file_marks(spark, table_path(data_dir, "dorm_docs"))
    store, seen = _LOADED.get(key) or (DormStore(fresh_dir(spark, "dorm-store")), None)
    if files != seen:
        docs = _dorm_docs(spark, data_dir)
        dl.create_tables_if_absent(spark, store)
        new = docs.select("run_id").join(dl.run_log(spark, store).select("run_id"), "run_id", "left_anti")
        if not new.isEmpty():
            load_runs(spark, docs, store, changed=new.distinct())
        _LOADED[key] = store, files
    return store


def _stored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    store = loaded_dorm_store(spark, data_dir)
    return dl.stored_rooms(spark, store), dl.stored_students(spark, store)


def dorm_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run from empty tables; one row per run with what it inserted."""
    store, files = DormStore(fresh_dir(spark, "dorm-store")), file_marks(spark, table_path(data_dir, "dorm_docs"))
    decisions = load_runs(spark, _dorm_docs(spark, data_dir), store)
    dl.lay_out_students(spark, store)
    _LOADED[(spark.sparkContext.applicationId, data_dir)] = store, files
    return decisions


def dorm_rooms_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir)[0]


def dorm_students_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir)[1]


def dorm_doc_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return element_violations(parse_elements(_dorm_docs(spark, data_dir)))


def room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.room_occupancy(*_stored(spark, data_dir))


def youngest_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.youngest_rooms(_stored(spark, data_dir)[1], REPORT_AS_OF)


def widest_age_gap_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.widest_age_gap_rooms(_stored(spark, data_dir)[1])


def mixed_sex_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.mixed_sex_rooms(_stored(spark, data_dir)[1])


def student_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.student_ages(_stored(spark, data_dir)[1], REPORT_AS_OF)


def room_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.room_age_profile(_stored(spark, data_dir)[1], REPORT_AS_OF)


def empty_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.empty_rooms(*_stored(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.age_histogram(_stored(spark, data_dir)[1], REPORT_AS_OF)


def students_layout_by_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """The students table as rewritten bucketed by room after the load."""
    return dl.students_by_room(spark, loaded_dorm_store(spark, data_dir))


def students_birthday_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students born in 2000, read from the birthday-ordered layout."""
    store = loaded_dorm_store(spark, data_dir)
    return dr.birthday_range(dl.students_by_birthday(spark, store), *BIRTHDAY_RANGE)


def dorm_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run, run the four dorm reports on one load and one as_of, export them."""
    store = DormStore(fresh_dir(spark, "dorm-store"))
    load_runs(spark, _dorm_docs(spark, data_dir), store)
    rooms, students = dl.stored_rooms(spark, store), dl.stored_students(spark, store)
    reports = [dr.room_occupancy(rooms, students),
               dr.youngest_rooms(students, REPORT_AS_OF),
               dr.widest_age_gap_rooms(students),
               dr.mixed_sex_rooms(students)]
    return export_reports(spark, label_reports(reports), lasting_dir(spark, "dorm-export", data_dir))


# Revenue, activity and catalogue reports -------------------------------------------------

# Fixed instants the open/overdue reports measure against, and the snapshot instant.
RENTAL_AS_OF = dt.datetime(2025, 2, 28)
SNAPSHOT_AT = dt.datetime(2024, 6, 30, 12, 0)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.revenue_by_month(RentalTables(spark, data_dir).payment)


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return rv.revenue_by_category_month(t.payment, t.rental, t.inventory, t.film_category, t.category)


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return rv.revenue_by_city(t.payment, t.customer, t.address, t.city)


def actor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return rv.actor_revenue(t.payment, t.rental, t.inventory, t.film_actor)


def rolling_7day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.rolling_7day_revenue(RentalTables(spark, data_dir).payment)


def revenue_rollup_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return rv.revenue_rollup_by_store_month(t.payment, t.rental, t.inventory)


def payment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated payment table and return it as read back."""
    out = fresh_dir(spark, "payment-dedup")
    rv.payment_dedup(RentalTables(spark, data_dir).payment).write.mode("overwrite").parquet(out)
    return spark.read.schema(RentalTables(spark, data_dir).payment.schema).parquet(out)


def duplicate_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.duplicate_payment_rows(RentalTables(spark, data_dir).payment)


def multiply_paid_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.multiply_paid_rentals(RentalTables(spark, data_dir).payment)


def rentals_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ra.rentals_per_day(RentalTables(spark, data_dir).rental)


def open_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ra.open_rentals(RentalTables(spark, data_dir).rental, RENTAL_AS_OF)


def overdue_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return ra.overdue_rentals(t.rental, t.inventory, t.film, RENTAL_AS_OF)


def unpaid_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return ra.unpaid_rentals(t.rental, t.payment)


def negative_duration_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ra.negative_duration_rentals(RentalTables(spark, data_dir).rental)


def customers_without_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return ra.customers_without_rentals(t.customer, t.rental)


def inactive_customer_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return ra.inactive_customer_rentals(t.customer, t.rental)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return ra.customer_summary(t.customer, t.rental, t.payment)


def copies_out_at(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return ra.copies_out_at(t.rental, t.inventory, SNAPSHOT_AT)


def peak_concurrent_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return ra.peak_concurrent_rentals(t.rental, t.inventory)


def customer_rental_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ra.customer_rental_gaps(RentalTables(spark, data_dir).rental)


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return ra.monthly_cohort_retention(RentalTables(spark, data_dir).rental)


def film_copy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return cat.film_copy_counts(t.film, t.inventory)


def films_never_rented(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return cat.films_never_rented(t.film, t.inventory, t.rental)


def title_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.title_duplicates(RentalTables(spark, data_dir).film)


def top_films_by_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return cat.top_films_by_rentals(t.film, t.inventory, t.rental)


def top_films_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return cat.top_films_per_category(t.category, t.film_category, t.film, t.inventory, t.rental)


def film_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return cat.film_utilization(t.inventory, t.rental)


def city_pattern_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.city_pattern_groups(RentalTables(spark, data_dir).city)


def rental_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.rental_hours(RentalTables(spark, data_dir).rental)


def category_hours_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return cat.category_hours_by_city(t.city, t.address, t.customer, t.rental, t.inventory,
                                      t.film_category, t.category)


def top_category_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return cat.top_category_per_city(t.city, t.address, t.customer, t.rental, t.inventory,
                                     t.film_category, t.category)


def rental_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key and reference violations; violating rows go to a quarantine folder."""
    return integrity_report(spark, RentalTables(spark, data_dir), fresh_dir(spark, "rental-quarantine"))


# Sketches and graphs ------------------------------------------------------------------------

def distinct_renters_per_film_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return apx.distinct_renters_per_film(t.rental, t.inventory)


def daily_distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return apx.daily_distinct_customers(RentalTables(spark, data_dir).rental)


def rental_hours_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return apx.rental_hours_quantiles(t.rental, t.inventory, t.film_category, t.category)


def actor_costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.actor_costar_pairs(RentalTables(spark, data_dir).film_actor)


def actor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.actor_separation(spark, RentalTables(spark, data_dir).film_actor, source=1)


def actor_costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return cs.actor_costar_components(spark, t.actor, t.film_actor)


# Streaming -------------------------------------------------------------------------------

def rental_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rental counts from rental read as a stream."""
    root = fresh_dir(spark, "rental-counts-stream")
    return sj.hourly_rental_counts(spark, table_path(data_dir, "rental"), f"{root}/table",
                                   f"{root}/checkpoint")


def revenue_by_category_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per category name from payment read as a stream."""
    t = RentalTables(spark, data_dir)
    root = fresh_dir(spark, "category-revenue-stream")
    return sj.daily_category_revenue(spark, table_path(data_dir, "payment"),
                                     lambda: (t.rental, t.inventory, t.film_category, t.category),
                                     f"{root}/table", f"{root}/checkpoint")


def dorm_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored students after loading dorm_docs read as a stream, in landing order."""
    root = fresh_dir(spark, "dorm-stream")
    return sj.continuous_dorm_load(spark, table_path(data_dir, "dorm_docs"),
                                   DormStore(f"{root}/store"), f"{root}/checkpoint")


# Further reports --------------------------------------------------------------------------

def customer_churn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every rental customer's likelihood of being inactive."""
    work_dir(spark)
    t = RentalTables(spark, data_dir)
    return churn.customer_churn_score(t.customer, t.rental, t.payment, RENTAL_AS_OF)


def staff_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.staff_revenue_by_month(RentalTables(spark, data_dir).payment)


def rating_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return cat.rating_mix_by_city(t.city, t.address, t.customer, t.rental, t.inventory, t.film)


def late_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return ra.late_fees(t.rental, t.inventory, t.film, RENTAL_AS_OF)


def dorm_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every received dorm element to what the load did with it."""
    store = loaded_dorm_store(spark, data_dir)
    return dl.run_audit(parse_elements(_dorm_docs(spark, data_dir)), dl.run_log(spark, store))


def dorm_outdated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rooms and students that later accepted files contradict, field by field."""
    store = loaded_dorm_store(spark, data_dir)
    return dl.outdated_records(parse_elements(_dorm_docs(spark, data_dir)), dl.run_log(spark, store),
                               *_stored(spark, data_dir))


def film_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return ra.film_stockouts(t.rental, t.inventory, RENTAL_AS_OF)


def rental_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one wide row per rental, split by month, and return the table as read back."""
    t = RentalTables(spark, data_dir)
    wide = cat.rental_wide_table(t.rental, t.inventory, t.film, t.film_category, t.category,
                                 t.customer, t.address, t.city, t.payment)
    out = fresh_dir(spark, "rental-wide")
    (wide.withColumn("month", F.date_format("rental_date", "yyyy-MM"))
     .hint("rebalance", F.col("month")).write.mode("overwrite").partitionBy("month").parquet(out))
    return spark.read.schema(wide.schema).parquet(out).select(wide.columns)


# Learned from history --------------------------------------------------------------------------

# Rentals before this instant are known; later ones can only show how good a forecast was.
LEARN_UNTIL = dt.datetime(2024, 7, 1)


def film_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten films for every customer that suit their taste and that they haven't rented yet."""
    t = RentalTables(spark, data_dir)
    return recommendations.recommend_films(spark, t.rental, t.inventory, LEARN_UNTIL, 10)


def film_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected rentals of every film in every store in each of the next eight weeks."""
    t = RentalTables(spark, data_dir)
    return demand.forecast_demand(spark, t.rental, t.inventory, LEARN_UNTIL, 8)


def rental_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return durations.rental_return_curve(t.rental, t.inventory, t.film_category, t.category, RENTAL_AS_OF)


def store_revenue_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return durations.store_revenue_levels(t.payment, t.rental, t.inventory)


def actor_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RentalTables(spark, data_dir)
    return cs.actor_centrality(spark, t.actor, t.film_actor)


def dorm_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of the dorm's records and return the table as read back."""
    store = loaded_dorm_store(spark, data_dir)
    history = dh.record_history(parse_elements(_dorm_docs(spark, data_dir)), dl.run_log(spark, store))
    return Staging(spark, "dorm-history").table(history, "history")


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of all users, from events read as a stream."""
    root, events = fresh_dir(spark, "user-sessions-stream"), table_path(data_dir, "events")
    return user_sessions(spark, events, spark.read.parquet(events).schema, f"{root}/table", f"{root}/checkpoint")


def films_rented_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of films that at least 10 customers, and a fifth of each film's customers, rented as a whole."""
    t = RentalTables(spark, data_dir)
    return film_sets.films_rented_together(spark, t.rental, t.inventory)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar other vectors of every vector, to suggest look-alikes."""
    return nearest_neighbours(spark, read_table(spark, data_dir, "embeddings"), 10)
