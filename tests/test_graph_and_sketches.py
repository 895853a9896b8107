"""Graph jobs against brute force on built graphs; sketches against exact counts."""

import collections

import pyarrow.parquet as pq

from roomreel import jobs
from roomreel.plans import costars


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "actor_id bigint, film_id bigint")


def test_separation_and_components_on_a_chain(spark):
    # A path 1-2-3-4-5 through films 10..13, a separate pair 7-8, and a lone actor 9.
    fa = edges(spark, [(1, 10), (2, 10), (2, 11), (3, 11), (3, 12), (4, 12), (4, 13), (5, 13),
                       (8, 20), (7, 20)])
    actor = spark.createDataFrame([(i,) for i in range(1, 10)], "actor_id bigint")
    sep = {r.actor_id: r.degree for r in costars.actor_separation(spark, fa, 1).collect()}
    assert sep == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4}
    comps = {r.actor_id: r.component for r in costars.actor_costar_components(spark, actor, fa).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 7: 7, 8: 7, 9: 9}


def test_long_chain_converges(spark):
    n = 64
    fa = edges(spark, [(i, 1000 + i) for i in range(1, n)] + [(i + 1, 1000 + i) for i in range(1, n)])
    actor = spark.createDataFrame([(i,) for i in range(1, n + 1)], "actor_id bigint")
    comps = {r.component for r in costars.actor_costar_components(spark, actor, fa).collect()}
    assert comps == {1}


def test_costar_pairs_threshold(spark):
    fa = edges(spark, [(1, f) for f in (1, 2, 3, 4)] + [(2, f) for f in (1, 2, 3)] + [(3, f) for f in (1, 2)])
    got = {tuple(r) for r in costars.actor_costar_pairs(fa, 3).collect()}
    assert got == {(1, 2, 3)}


def test_sketches_within_allowed_error(spark, sf001):
    rent = pq.read_table(f"{sf001}/rental.parquet").to_pylist()
    film_of = {r["inventory_id"]: r["film_id"] for r in pq.read_table(f"{sf001}/inventory.parquet").to_pylist()}
    per_film, per_day = collections.defaultdict(set), collections.defaultdict(set)
    for r in rent:
        if r["inventory_id"] in film_of:
            per_film[film_of[r["inventory_id"]]].add(r["customer_id"])
        per_day[r["rental_date"].date()].add(r["customer_id"])
    films = {r.film_id: r.renters_estimate for r in jobs.distinct_renters_per_film_approx(spark, sf001).collect()}
    assert set(films) == set(per_film)
    assert all(abs(films[f] - len(c)) <= 0.05 * len(c) for f, c in per_film.items())
    days = {r.day: r.customers_estimate for r in jobs.daily_distinct_customers_approx(spark, sf001).collect()}
    assert set(days) == set(per_day)
    assert all(abs(days[d] - len(c)) <= 0.02 * len(c) for d, c in per_day.items())


def test_quantiles_within_one_percent(spark, sf001):
    import duckdb
    exact = dict(((n, (p50, p90)) for n, p50, p90 in duckdb.connect().execute(f"""
        WITH h AS (SELECT c.name, (epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3600e6 AS hours
          FROM '{sf001}/rental.parquet' r JOIN '{sf001}/inventory.parquet' i ON r.inventory_id = i.inventory_id
          JOIN '{sf001}/film_category.parquet' fc ON fc.film_id = i.film_id
          JOIN '{sf001}/category.parquet' c ON c.category_id = fc.category_id
          WHERE r.return_date IS NOT NULL)
        SELECT name, quantile_disc(hours, 0.5), quantile_disc(hours, 0.9) FROM h GROUP BY name""").fetchall()))
    got = {r.category_name: (r.p50_hours, r.p90_hours)
           for r in jobs.rental_hours_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for name, (p50, p90) in exact.items():
        assert abs(got[name][0] - p50) <= 0.01 * abs(p50)
        assert abs(got[name][1] - p90) <= 0.01 * abs(p90)


def _brute_pairs(pairs, k):
    by_group = collections.defaultdict(set)
    for n, g in pairs:
        by_group[g].add(n)
    count = collections.Counter()
    for members in by_group.values():
        ms = sorted(members)
        for i in range(len(ms)):
            for j in range(i + 1, len(ms)):
                count[(ms[i], ms[j])] += 1
    return {(a, b, c) for (a, b), c in count.items() if c >= k}


def test_pairs_of_actors_in_very_many_films_are_counted_in_small_casts(spark):
    """Neither all films of an actor are joined to each co-star, nor are pairs of a large cast listed for nothing."""
    import re
    busy = [(1, f) for f in range(3000)] + [(f % 1000 + 2, f) for f in range(3000)]
    large = [(a, 9000 + f) for a in range(5000, 5600) for f in range(2)]  # shares two films only
    result = costars.actor_costar_pairs(edges(spark, busy + large), 3)
    assert {tuple(r) for r in result.collect()} == {(1, a, 3) for a in range(2, 1002)}
    plan = result._jdf.queryExecution().executedPlan()
    rows, todo = [], [plan]
    while todo:
        node = todo.pop()
        if re.match("AdaptiveSparkPlan", node.nodeName()):
            todo.append(node.executedPlan())
        elif "QueryStage" in node.nodeName():
            todo.append(node.plan())
        if node.metrics().contains("numOutputRows"):
            rows.append(node.metrics().apply("numOutputRows").value())
        todo += [node.children().apply(i) for i in range(node.children().size())]
    assert 1000 < max(rows) < 20_000


def test_pairs_exact_with_large_casts(spark, monkeypatch):
    import random
    from roomreel.operators import graph
    from roomreel.operators.graph import shared_group_pairs
    rnd = random.Random(5)
    pairs = set()
    for film in range(1, 40):
        for actor in rnd.sample(range(1, 30), rnd.randint(0, 6)):
            pairs.add((actor, film))
    for film in (100, 101, 102, 103):          # large casts
        for actor in range(1, 60):
            if film == 100 or actor % (film - 99) == 0:
                pairs.add((actor, film))
    df = spark.createDataFrame(sorted(pairs), "actor_id bigint, film_id bigint")
    for ansi, large in (("true", 100), ("false", 100), ("true", 3)):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        monkeypatch.setattr(graph, "LARGE_GROUP", large)
        got = {tuple(r) for r in shared_group_pairs(df, "actor_id", "film_id", 3).collect()}
        assert got == _brute_pairs(pairs, 3)
