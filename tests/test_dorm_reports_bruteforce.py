"""Dorm reports and actor graph jobs on the sample tables against plain-Python versions."""

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from roomreel import jobs
from tests import dorm_oracle

AS_OF = dt.date(2025, 2, 28)


def years(b, e):
    return e.year - b.year - ((e.month, e.day) < (b.month, b.day))


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    rooms, students, _, _ = dorm_oracle.load(pq.read_table(f"{data_dir}/dorm_docs.parquet").to_pylist())
    return data_dir, rooms, students


def test_dorm_reports(spark, stored):
    data_dir, rooms, students = stored
    by_room = collections.defaultdict(list)
    for sid, (name, birthday, room, sex) in students.items():
        by_room[room].append((sid, birthday, sex))

    occ = sorted(((rooms[r], len(v), r) for r, v in by_room.items() if r is not None and r in rooms),
                 key=lambda t: (t[1], t[2]))
    assert [tuple(r) for r in jobs.room_occupancy(spark, data_dir).collect()] == [(n, c) for n, c, _ in occ]

    means = {}
    for r, v in by_room.items():
        ages = [years(b, AS_OF) for _, b, _ in v if b is not None]
        means[r] = math.floor(sum(ages) / len(ages)) if ages else None
    young = sorted(means.items(), key=lambda kv: (_nulls_last(kv[1]), _nulls_last(kv[0])))[:5]
    assert [tuple(r) for r in jobs.youngest_rooms(spark, data_dir).collect()] == young

    gaps = {}
    for r, v in by_room.items():
        bs = [b for _, b, _ in v if b is not None]
        gaps[r] = years(min(bs), max(bs)) if bs else None
    wide = sorted(gaps.items(), key=lambda kv: (kv[1] is not None, -(kv[1] or 0), _nulls_last(kv[0])))[:5]
    assert [tuple(r) for r in jobs.widest_age_gap_rooms(spark, data_dir).collect()] == wide

    mixed = {r for r, v in by_room.items() if len({s for _, _, s in v if s is not None}) > 1}
    assert {r.room for r in jobs.mixed_sex_rooms(spark, data_dir).collect()} == mixed

    ages = {sid: (years(b, AS_OF) if b is not None else None) for sid, (_, b, _, _) in students.items()}
    assert {r.id: r.age for r in jobs.student_ages(spark, data_dir).collect()} == ages
    hist = collections.Counter(ages.values())
    assert {r.age: r.students for r in jobs.age_histogram(spark, data_dir).collect()} == dict(hist)

    empty = {rid: name for rid, name in rooms.items() if rid not in by_room}
    assert {r.id: r.name for r in jobs.empty_rooms(spark, data_dir).collect()} == empty

    profile = {r.room: r for r in jobs.room_age_profile(spark, data_dir).collect()}
    assert set(profile) == set(by_room)
    for r, v in by_room.items():
        bs = [b for _, b, _ in v if b is not None]
        known = [years(b, AS_OF) for b in bs]
        p = profile[r]
        assert (p.students, p.known_birthdays, p.sexes) == (
            len(v), len(bs), len({s for _, _, s in v if s is not None}))
        assert p.oldest_birthday == (min(bs) if bs else None)
        assert p.youngest_birthday == (max(bs) if bs else None)
        assert (p.avg_age is None) == (not known)
        if known:
            assert abs(p.avg_age - sum(known) / len(known)) < 1e-9

    in_2000 = {sid for sid, (_, b, _, _) in students.items()
               if b is not None and dt.date(2000, 1, 1) <= b <= dt.date(2000, 12, 31)}
    assert {r.id for r in jobs.students_birthday_range(spark, data_dir).collect()} == in_2000
    layout = {r.id: (r.name, r.birthday, r.room, r.sex) for r in jobs.students_layout_by_room(spark, data_dir).collect()}
    assert layout == students


def test_actor_graphs(spark, sf001):
    fa = pq.read_table(f"{sf001}/film_actor.parquet").to_pylist()
    actors = [r["actor_id"] for r in pq.read_table(f"{sf001}/actor.parquet").to_pylist()]
    cast = collections.defaultdict(set)
    for r in fa:
        cast[r["film_id"]].add(r["actor_id"])
    links = collections.defaultdict(set)
    for members in cast.values():
        for a in members:
            links[a] |= members - {a}
    dist, frontier = {1: 0}, [1]
    while frontier:
        nxt = []
        for a in frontier:
            for b in links[a]:
                if b not in dist:
                    dist[b] = dist[a] + 1
                    nxt.append(b)
        frontier = nxt
    assert {r.actor_id: r.degree for r in jobs.actor_separation(spark, sf001).collect()} == dist
    comp = {}
    for a in set(actors) | set(links):
        if a in comp:
            continue
        seen, stack = {a}, [a]
        while stack:
            for b in links[stack.pop()]:
                if b not in seen:
                    seen.add(b)
                    stack.append(b)
        for x in seen:
            comp[x] = min(seen)
    got = {r.actor_id: r.component for r in jobs.actor_costar_components(spark, sf001).collect()}
    assert got == {a: comp[a] for a in actors}
