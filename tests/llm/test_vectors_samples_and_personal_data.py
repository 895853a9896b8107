"""Vector codes, drawing like a target, and personal data against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomreel.llm import vector_codes
from roomreel.llm.importance_sampling import draw_like_target, place_of_nth, text_buckets
from roomreel.llm.personal_data import certain_spans, count_of, find_personal_data, spans_as_text
from roomreel.llm.vector_codes import compress_vectors, hilbert_keys
from tests.llm.corpus import clashing, frame, odd_texts, sentence

VECTORS = "vec_id bigint, embedding array<float>, label int"


def plain_codes(rows):
    """Codes by comparing every part with every entry, in Python's whole numbers."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    cut = lambda v, p: v[p * width:(p + 1) * width]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    codes, errors, books = {i: "" for i, _ in kept}, Counter(), []
    for p in range(4):
        book = [cut(v, p) for _, v in kept[:256]]
        nearest = lambda part: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
        for _ in range(4):
            groups = {}
            for _, v in kept:
                groups.setdefault(nearest(cut(v, p)), []).append(cut(v, p))
            book = [[sum(c) // len(c) for c in zip(*groups[e])] if e in groups else book[e] for e in range(len(book))]
        for i, v in kept:
            entry = nearest(cut(v, p))
            codes[i] += f"{entry:02x}"
            errors[i] += far(cut(v, p), book[entry])
        books += [x for entry in book for x in entry]
    return {i: (codes[i], errors[i]) for i in codes}, hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


def made_up_vectors(n, width, spread):
    rng = random.Random(n)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(9)]
    vectors = [[float(np.float32(x + rng.gauss(0, spread))) for x in rng.choice(centres)] for _ in range(n)]
    rows = [(3 * i, v, i % 4 or None) for i, v in enumerate(vectors)]
    rows += [(3 * n + i, vectors[5], 1) for i in range(40)]
    return rows + [(-1, None, 1), (-2, [None] * width, 1), (-3, [float("nan")] * width, 2),
                   (-4, [float("inf")] + [0.0] * (width - 1), None)]


@pytest.mark.parametrize("n, spread", [(700, 0.05), (400, 0.5), (30, 0.3)])
def test_vector_codes_match_comparing_all(spark, n, spread):
    rows = made_up_vectors(n, 8, spread)
    found = compress_vectors(spark, spark.createDataFrame(rows, VECTORS).repartition(3))
    expected, fingerprint = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in found.codes.collect()} == expected
    assert found.fingerprint() == fingerprint


def test_short_lists_hold_every_nearest_entry():
    rng = np.random.default_rng(1)
    flat, entries = rng.integers(-50, 50, (1000, 3)), rng.integers(-60, 60, (256, 3))
    flat = flat[vector_codes._curve_order(flat)]
    starts = vector_codes._block_starts(len(flat))
    boxes = np.stack([np.minimum.reduceat(flat, starts), np.maximum.reduceat(flat, starts)])
    chosen, _ = vector_codes.assign(flat, boxes, entries)
    assert (chosen == ((flat[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert vector_codes.short_lists(boxes, entries).mean() < 0.9


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_steps_of_one(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_odd_vectors(spark):
    rows = [(1, [0.5], 1), (1, [0.5], 1), (None, [0.25, 1.0, -1.0, 2.0, 3.0], None), (2, [], 3)]
    found = compress_vectors(spark, spark.createDataFrame(rows, VECTORS).withColumn("error", F.lit("x")))
    got = Counter((r.vec_id, r.error) for r in found.codes.collect())
    assert got == {(1, 0): 2, (None, 0): 1, (2, 0): 1}
    empty = compress_vectors(spark, spark.createDataFrame([(1, None, 1)], VECTORS))
    assert empty.codes.collect() == [] and empty.fingerprint() == hashlib.sha256(b"").hexdigest()
    with pytest.raises(Exception, match="too large"):
        compress_vectors(spark, spark.createDataFrame([(1, [1e30] * 4, 1)], VECTORS))


FEATURE_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = FEATURE_WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    features = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in features]


def plain_draw(docs, target):
    found = {i: plain_features(t) for i, t in docs}
    s = Counter(b for _, buckets in found.values() for b in buckets)
    t = Counter(b for text in target for b in plain_features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
    rows = {}
    for i, (n, buckets) in found.items():
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i, (n, _) in found.items() if n >= 20), key=lambda i: (-rows[i][2], i))
    rank = {i: k for k, i in enumerate(able[:25 * len(able) // 100], 1)}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


def test_draw_matches_plain_version(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.randint(1, 60)).replace("the", "The-É", 2)) for i in range(300)]
    rows += [(1000 + i, t) for i, t in enumerate(dict.fromkeys(t for _, t in odd_texts()))]
    rows += [(2000 + i, rows[7][1]) for i in range(60)]
    target = [rows[3][1], "", None, sentence(rng, 40)]
    got = draw_like_target(spark, frame(spark, rows).repartition(4), frame(spark, list(enumerate(target))))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain_draw(rows, target)


def test_draw_of_odd_tables(spark):
    text = sentence(random.Random(1), 30)
    rows = [(5, text)] * 9 + [(None, text)] * 3 + [(1, None)]
    got = draw_like_target(spark, clashing(spark, rows), frame(spark, [])).collect()
    assert len(got) == 13 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert draw_like_target(spark, frame(spark, []), frame(spark, rows)).collect() == []


def test_features_of_very_long_words():
    import pyarrow as pa
    texts = ["x" * 5000 + " yé", None, "a", "", "É1 b-" + "z" * 64 + " " + "z" * 65]
    buckets, bounds, words = text_buckets(pa.array(texts))
    for text, a, b, n in zip(texts, bounds, bounds[1:], words):
        count, expected = plain_features(text)
        assert n == count and sorted(buckets[a:b].tolist()) == sorted(expected)


def test_nth_row_is_found_by_counting(spark):
    rng = random.Random(3)
    rows = sorted((rng.randint(-5, 5), rng.randint(0, 3), i) for i in range(80))
    df = spark.createDataFrame(rows, "a bigint, b bigint, c bigint").repartition(3)
    for n in (1, 2, 41, 80):
        assert tuple(place_of_nth(df, ["a", "b", "c"], n)) == rows[n - 1]


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    spans = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else None,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(spans)]


# All addresses and numbers here are made up.
def made_up_pieces(rng):
    digit = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    card = digit(15)
    card += next(d for d in "0123456789" if luhn(card + d))
    return rng.choice([card, card[:4] + " " + card[4:9] + "-" + card[9:], digit(16), f"a.b{digit(2)}@mail.example.com",
                       "x@y", "@", "a@b.co_c@d.org", "a@b@c.net.", f"{digit(3)}.{digit(2)}.{digit(1)}.{digit(3)}",
                       "1.2.3.4.5.6.7.8", "0010.1.1.0255", "1.2.3", f"+{digit(2)} ({digit(3)}) {digit(3)}-{digit(4)}",
                       "+1 ()-", f"+{digit(20)}", "word", "é𝄞", "\n", digit(1), "5-", "%", "..a@b-.c"])


def test_certain_spans_match_plain_patterns(spark):
    rng = random.Random(8)
    rows = [(i, "".join(made_up_pieces(rng) + rng.choice(["", " ", ", "]) for _ in range(rng.randint(1, 30))))
            for i in range(400)]
    rows += [(1000 + i, t) for i, (_, t) in enumerate(odd_texts())]
    rows.append((2000, " ".join(f"10.0.{i % 256}.1" for i in range(3000))))
    got = find_personal_data(frame(spark, rows), ["doc_id"])
    spans = F.col("personal_data")
    for r in got.select("doc_id", spans_as_text(certain_spans(spans)).alias("s"), count_of(spans, "ip").alias("n")).collect():
        expected = plain_spans(dict(rows)[r.doc_id])
        assert r.s == ",".join(expected) and r.n == sum(s.startswith("ip") for s in expected)


@pytest.mark.parametrize("text, kinds", [
    ("pay to GB82 WEST 1234 5698 7654 32 today", ["iban"]), ("pay to GB82 WEST 1234 5698 7654 33 today", []),
    ("IBAN DE89370400440532013000.", ["iban"]), ("SSN: 123-45-6789", ["ssn"]), ("item 123-45-6789", []),
    ("call (030) 555 1234 now", ["local_phone"]), ("order 030 555 1234 now", []), ("call order 030 555 1234", [])])
def test_checksums_and_context_decide_on_uncertain_spans(spark, text, kinds):
    found = find_personal_data(frame(spark, [(1, text)])).first()
    assert [s.kind for s in found.personal_data] == kinds and found.text == text


def test_patterns_take_time_in_proportion_to_length(spark):
    texts = ["x" * 3_000_000, "1" * 3_000_000, "a@" * 1_000_000, "1." * 1_000_000, "+1 " * 700_000, "a@b" + ".c" * 1_000_000]
    got = find_personal_data(clashing(spark, list(enumerate(texts))), ["doc_id", "kept"]).collect()
    assert len(got) == len(texts) and all(r.kept == "k" for r in got)
    assert find_personal_data(frame(spark, [])).collect() == []
