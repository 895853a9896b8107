"""A plain-Python, one-run-at-a-time statement of the dorm load rules, used as a test oracle
for the set-based Spark load on small inputs."""

from __future__ import annotations

import datetime as dt
import json
import re

REQUIRED = {"rooms": ("id", "name"), "students": ("id", "name", "birthday", "room", "sex")}
_INT = re.compile(r"^-?[0-9]+$")
_DATE = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([T ].*)?$", re.S)


def _int32(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and _INT.match(v):
        n = int(v)
    else:
        return None
    return n if -2**31 <= n < 2**31 else None


def _date(v):
    if not isinstance(v, str):
        return None
    m = _DATE.match(v)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def element_rules(kind, doc):
    try:
        obj = json.loads(doc)
    except (ValueError, TypeError):
        return ["not_object"], None
    if not isinstance(obj, dict):
        return ["not_object"], None
    rules = []
    if any(k not in obj for k in REQUIRED[kind]):
        rules.append("missing_key")
    if "id" in obj and obj["id"] is None:
        rules.append("null_id")
    if "id" in obj and obj["id"] is not None and _int32(obj["id"]) is None:
        rules.append("bad_id")
    student = kind == "students"
    if student and obj.get("room") is not None and _int32(obj["room"]) is None:
        rules.append("bad_room")
    name = obj.get("name")
    if name is not None and len(str(name).rstrip(" ")) > 50:
        rules.append("long_name")
    if student and obj.get("sex") is not None and len(str(obj["sex"])) > 1:
        rules.append("bad_sex")
    if student and obj.get("birthday") is not None and _date(obj["birthday"]) is None:
        rules.append("bad_date")
    return rules, obj


def _fit(name):
    return name[:50] if name is not None and len(name) > 50 else name


def _reject(audit, run_id, info):
    if audit is not None:
        for kind in ("rooms", "students"):
            for pos, _ in info[kind]:
                audit[(run_id, kind, pos)] = "rejected_run"


def load(rows, by_landing=False, audit=None):
    """rows: dicts with run_id, run_at, kind, pos, doc, received_at.

    Returns (rooms {id: name}, students {id: tuple}, decisions {run_id: (accepted, r, s)},
    violations set of (run_id, kind, pos, rule)).  ``audit`` (when given a dict) receives
    {(run_id, kind, pos): outcome} for every element."""
    elements = {}
    for r in rows:
        elements.setdefault((r["run_id"], r["kind"], r["pos"]), r)
    runs = {}
    for (run_id, kind, pos), r in elements.items():
        info = runs.setdefault(run_id, {"run_at": r["run_at"], "landed": r["received_at"],
                                        "rooms": [], "students": []})
        info["landed"] = max(info["landed"], r["received_at"])
        info[kind].append((pos, r["doc"]))
    key = (lambda i: (runs[i]["landed"], i)) if by_landing else (lambda i: (runs[i]["run_at"], i))
    rooms, students, decisions, violations = {}, {}, {}, set()
    for run_id in sorted(runs, key=key):
        info = runs[run_id]
        parsed = {"rooms": [], "students": []}
        bad = False
        for kind in ("rooms", "students"):
            for pos, doc in sorted(info[kind], key=lambda t: t[0]):
                rules, obj = element_rules(kind, doc)
                for rule in rules:
                    violations.add((run_id, kind, pos, rule))
                bad = bad or bool(rules)
                parsed[kind].append(obj)
        if bad:
            decisions[run_id] = (False, 0, 0)
            _reject(audit, run_id, info)
            continue
        run_rooms = {_int32(o["id"]) for o in parsed["rooms"]}
        seen, ok = set(), True
        for o in parsed["students"]:
            sid = _int32(o["id"])
            if sid in seen:
                continue
            seen.add(sid)
            if sid in students:
                continue
            room = _int32(o["room"]) if o["room"] is not None else None
            if room is not None and room not in rooms and room not in run_rooms:
                ok = False
        if not ok:
            decisions[run_id] = (False, 0, 0)
            _reject(audit, run_id, info)
            continue
        counts = {"rooms": 0, "students": 0}
        seen = {"rooms": set(), "students": set()}
        for kind, table in (("rooms", rooms), ("students", students)):
            ordered = sorted(info[kind], key=lambda t: t[0])
            for (pos, _), o in zip(ordered, parsed[kind]):
                oid = _int32(o["id"])
                outcome = ("repeated_in_run" if oid in seen[kind] else
                           "already_stored" if oid in table else "inserted")
                seen[kind].add(oid)
                if audit is not None:
                    audit[(run_id, kind, pos)] = outcome
                if outcome != "inserted":
                    continue
                counts[kind] += 1
                if kind == "rooms":
                    table[oid] = _fit(o["name"])
                else:
                    table[oid] = (_fit(o["name"]),
                                  _date(o["birthday"]) if o["birthday"] is not None else None,
                                  _int32(o["room"]) if o["room"] is not None else None, o["sex"])
        decisions[run_id] = (True, counts["rooms"], counts["students"])
    return rooms, students, decisions, violations
