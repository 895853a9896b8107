"""Personal data in texts: patterns propose spans, checksums confirm them, context weighs them.

Every kind of data has a pattern, a check and a first score.  Words near a proposed span raise
or lower its score; a span is reported if the check holds and the score reaches a threshold.
Kinds whose pattern and check are telling enough by themselves start above the threshold and
stay whatever their context.  All of it is built-in column expressions over whole texts.

Patterns are written so that the time they take grows with the length of a text, not with its
square: a match may only begin where a run of its characters begins (or where the last match
ended), and runs are never given back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
NEARBY = 40  # characters of context on each side
_CHUNK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _sum_of_digits(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + F.ascii(F.substring(digits, i, F.lit(1))) - 48)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit.

    From the right, every second digit is doubled and its own digits are summed, which turns
    0123456789 into 0246813579."""
    def check(reverse: Column) -> Column:
        every_second = lambda first: F.array_join(F.transform(
            F.sequence(F.lit(first), F.greatest(F.length(reverse), F.lit(first)), F.lit(2)),
            lambda i: F.substring(reverse, i, F.lit(1))), "")
        doubled = F.translate(every_second(2), "0123456789", "0246813579")
        return _sum_of_digits(F.concat(every_second(1), doubled)) % 10 == 0

    return (F.length(digits) >= 2) & _let(F.reverse(digits), check)


def passes_mod97(account: Column) -> Column:
    """Whether an international account number, blanks aside, leaves 1 when divided by 97.

    Its first four characters go to the end, and letters count as 10 to 35."""
    def check(moved: Column) -> Column:
        codes = F.transform(F.sequence(F.lit(1), F.length(moved)),
                            lambda i: F.ascii(F.substring(moved, i, F.lit(1))))
        rest = F.aggregate(codes, F.lit(0), lambda r, c: F.when(
            c >= 65, (r * 100 + c - 55) % 97).otherwise((r * 10 + c - 48) % 97))
        return rest == 1

    return _let(F.replace(account, F.lit(" "), F.lit("")), lambda a: _let(
        F.concat(F.substring(a, 5, 64), F.substring(a, 1, 4)), check))


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(low, high)


def _card(value: Column) -> Column:
    return _let(_digits(value), lambda d: F.length(d).between(12, 19) & passes_luhn(d))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data."""

    name: str
    pattern: str
    hint: str  # a cheap pattern that every text with a match contains
    check: Callable[[Column], Column]
    score: float
    context: str  # words that make the kind likelier
    always: bool = False  # reported whatever the context


_PHONE_WORDS = "phone|telephone|tel|call|mobile|cell|fax|telefon|handy|téléphone|teléfono|móvil"

# Kinds in the order in which spans with one start are listed.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda v: F.lit(True), 0.9, "mail|e-mail|email|contact|write", always=True),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
         lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
         0.6, "ip|address|host|server|client|login", always=True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", "[0-9]",
         _card, 0.7, "card|credit|visa|mastercard|amex|debit|karte|carte|tarjeta", always=True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]",
         _digit_count(9, 15), 0.7, _PHONE_WORDS, always=True),
    # A group of four letters is read as a bank's code only at the start.
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}(?:\x20?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}"
                 r"(?:\x20?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}",
         passes_mod97, 0.8, "iban|account|bank|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "[0-9]-[0-9]",
         lambda v: F.lit(True), 0.3, "ssn|social security"),
    Kind("local_phone", r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}[\x20./-]?[0-9]{3,5}(?![0-9-])",
         "[0-9]{3}", _digit_count(8, 12), 0.3, _PHONE_WORDS),
]
# Words after which a number is rather a version, a part or an order.
DOUBTFUL = "version|release|build|section|chapter|isbn|order|invoice|figure|part"


def _running_totals(steps: Column) -> Column:
    """Sum of ``steps`` up to and with each place.  Totals are made in chunks, as adding to an
    array copies it."""
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _CHUNK).cast("int")),
                         lambda k: F.slice(steps, k * _CHUNK + 1, F.lit(_CHUNK)))

    def add_chunk(done: Column, chunk: Column) -> Column:
        totals = F.aggregate(chunk, F.expr("cast(array() as array<int>)"), lambda sums, step: F.concat(
            sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), done["total"]) + step)))
        return F.struct((done["total"] + F.aggregate(chunk, F.lit(0), lambda a, b: a + b)).alias("total"),
                        F.concat(done["sums"], F.array(totals)).alias("sums"))

    start = F.struct(F.lit(0).alias("total"), F.expr("cast(array() as array<array<int>>)").alias("sums"))
    return F.flatten(F.aggregate(chunks, start, add_chunk, lambda done: done["sums"]))


def _scored(kind: Kind, context: Column) -> Column:
    words = lambda choice: context.rlike(rf"(?i)(?<!\p{{L}})(?:{choice})(?!\p{{L}})")
    score = (F.lit(kind.score) + F.when(words(kind.context), 0.3).otherwise(0.0)
             - F.when(words(DOUBTFUL), 0.2).otherwise(0.0))
    low = THRESHOLD if kind.always else 0.0
    return F.round(F.least(F.greatest(score, F.lit(low)), F.lit(1.0)), 2)


def _spans(rank: int, kind: Kind) -> Column:
    """Confirmed spans of one kind, from its matches ``_found`` and the texts between them, ``_between``."""
    found, between = F.col(f"_found_{kind.name}"), F.col(f"_between_{kind.name}")
    steps = F.transform(found, lambda m, i: F.length(F.get(between, i)) + F.when(
        i > 0, F.length(F.get(found, i - 1))).otherwise(0))

    def span(value: Column, i: Column, starts: Column) -> Column:
        context = F.concat_ws(" ", F.right(F.get(between, i), F.lit(NEARBY)),
                              F.left(F.get(between, i + 1), F.lit(NEARBY)))
        start = F.get(starts, i)
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                        (start + F.length(value)).alias("end"),
                        F.when(kind.check(value), _scored(kind, context)).otherwise(0.0).alias("score"))

    spans = _let(_let(steps, _running_totals), lambda starts: F.transform(found, lambda m, i: span(m, i, starts)))
    kept = F.filter(spans, lambda s: s["score"] >= THRESHOLD)
    return F.when(F.size(found) > 0, kept).otherwise(F.expr(
        "cast(array() as array<struct<start:int,rank:int,kind:string,end:int,score:double>>)"))


def find_personal_data(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all by default) with ``personal_data``: the spans found in ``text``.

    A span has ``start`` (in characters, from 0), ``end`` (exclusive), ``kind`` and ``score``;
    spans are ordered by start, then as KINDS lists them.  Spans of one kind never overlap,
    those of different kinds may.  A null or empty text has none, repeated rows are read alike,
    and an empty table gives no rows.  A column that is called ``personal_data`` already is
    replaced.
    """
    kept = [c for c in (docs.columns if columns is None else columns) if c != "personal_data"]
    texts = docs.select(*(F.col(f"`{c}`") for c in kept), F.coalesce("text", F.lit("")).alias("_text"))
    none = F.expr("cast(array() as array<string>)")
    for kind in KINDS:
        possible = F.col("_text").rlike(kind.hint)
        texts = texts.withColumn(f"_found_{kind.name}", F.when(
            possible, F.regexp_extract_all("_text", F.lit(kind.pattern), F.lit(0))).otherwise(none))
    for kind in KINDS:
        texts = texts.withColumn(f"_between_{kind.name}", F.when(
            F.size(f"_found_{kind.name}") > 0, F.split("_text", kind.pattern, -1)).otherwise(none))
    spans = F.sort_array(F.concat(*(_spans(rank, kind) for rank, kind in enumerate(KINDS))))
    return texts.select(*(F.col(f"`{c}`") for c in kept), spans.alias("personal_data"))


def spans_as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def certain_spans(spans: Column) -> Column:
    """The spans of kinds that are reported whatever their context."""
    return F.filter(spans, lambda s: s["kind"].isin([k.name for k in KINDS if k.always]))
