"""Parse received dorm JSON elements and check them against the field rules.

Each input row is one element of a received JSON array file.  Parsing stays in Spark's JSON
expressions: ``json_object_keys`` tells an object from anything else (``null``, arrays,
truncated text) and reports which keys are present, so a missing key is distinguishable
from an explicit ``null``; ``from_json`` into string fields keeps integers and integer
strings (``7`` and ``"7"``) alike for the integer check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomreel.schemas import NAME_MAX_CHARS, SEX_MAX_CHARS

ROOMS, STUDENTS = "rooms", "students"
# Keys every element must carry, per kind of file.
REQUIRED_KEYS = {ROOMS: ("id", "name"), STUDENTS: ("id", "name", "birthday", "room", "sex")}
# Rule names, in the order they are reported.
RULES = ("not_object", "missing_key", "null_id", "bad_id", "bad_room", "long_name", "bad_sex",
         "bad_date")

_FIELDS = "id string, name string, birthday string, room string, sex string"
_INTEGER_TEXT = r"^-?[0-9]+\z"
# yyyy-MM-dd, optionally followed by a time part that is ignored.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(\z|[T ])"


def is_int32(text: Column) -> Column:
    """True when ``text`` is a whole number in the 32-bit signed range."""
    return text.rlike(_INTEGER_TEXT) & text.try_cast("int").isNotNull()


def date_part(text: Column) -> Column:
    """The date of a ``yyyy-MM-dd[time]`` text, or null when it is not a real date."""
    return F.when(text.rlike(_DATE_TEXT),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def fit_width(text: Column, width: int = NAME_MAX_CHARS) -> Column:
    """Cut text that exceeds ``width`` only through trailing blanks to ``width`` characters."""
    return F.when(F.length(text) > width, F.substring(text, 1, width)).otherwise(text)


def distinct_elements(docs: DataFrame) -> DataFrame:
    """Rows equal in (run_id, kind, pos) are copies of one element; keep one."""
    return docs.dropDuplicates(["run_id", "kind", "pos"])


def parse_elements(docs: DataFrame) -> DataFrame:
    """One row per distinct element with the rules it breaks and its typed values.

    Columns: run_id, run_at, received_at, kind, pos, doc, rules (array of rule names, empty
    when clean), id INT, name STRING (fitted), birthday DATE, room INT, sex STRING.
    """
    keys = F.json_object_keys("doc")
    # Read as the only element of an array, a text with anything after its object is malformed.
    alone = F.from_json(F.concat(F.lit("["), "doc", F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    is_object = keys.isNotNull() & (F.size(alone) == 1) & F.get(alone, F.lit(0)).isNotNull()
    j = F.col("_j")
    student = F.col("kind") == F.lit(STUDENTS)

    def has(key: str) -> Column:
        return F.coalesce(F.array_contains(F.col("_keys"), key), F.lit(False))

    missing = ~has("id") | ~has("name") | (
        student & (~has("birthday") | ~has("room") | ~has("sex")))
    checks = [
        ("missing_key", missing),
        ("null_id", has("id") & j["id"].isNull()),
        ("bad_id", has("id") & j["id"].isNotNull() & ~is_int32(j["id"])),
        ("bad_room", student & has("room") & j["room"].isNotNull() & ~is_int32(j["room"])),
        ("long_name", has("name") & j["name"].isNotNull()
         & (F.length(F.rtrim(j["name"])) > NAME_MAX_CHARS)),
        ("bad_sex", student & has("sex") & j["sex"].isNotNull() & (F.length(j["sex"]) > SEX_MAX_CHARS)),
        ("bad_date", student & has("birthday") & j["birthday"].isNotNull()
         & date_part(j["birthday"]).isNull()),
    ]
    field_rules = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                           lambda r: r.isNotNull())
    rules = F.when(~F.col("_is_object"), F.array(F.lit("not_object"))).otherwise(field_rules)

    parsed = (distinct_elements(docs)
              .withColumn("_keys", keys)
              .withColumn("_is_object", F.coalesce(is_object, F.lit(False)))
              .withColumn("_j", F.from_json("doc", _FIELDS)))
    return parsed.select(
        "run_id", "run_at", "received_at", "kind", "pos", "doc",
        rules.alias("rules"),
        j["id"].try_cast("int").alias("id"),
        fit_width(j["name"]).alias("name"),
        F.when(student, date_part(j["birthday"])).alias("birthday"),
        F.when(student, j["room"].try_cast("int")).alias("room"),
        F.when(student, j["sex"]).alias("sex"),
    )


def element_violations(elements: DataFrame) -> DataFrame:
    """(run_id, kind, pos, rule): one row per element and rule it breaks."""
    return elements.select("run_id", "kind", "pos", F.explode("rules").alias("rule"))


def elements_from_files(spark, path: str):
    """Read landed JSON array files as one row per element: file, kind, pos, doc.

    Each file is one whole-text record (a file is one task, so scale comes from many
    files); ``from_json`` into ``array<string>`` keeps every element's raw JSON text, so
    the element rules above see exactly what was received.  ``kind`` is ``rooms`` or
    ``students`` from the file name; a file that is not a JSON array yields a single
    element holding its whole text, which the rules then reject as not an object.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file"), F.col("value")))
    elements = F.from_json("value", "array<string>")
    kind = F.when(F.col("file").endswith("rooms.json"), F.lit(ROOMS)).when(
        F.col("file").endswith("students.json"), F.lit(STUDENTS))
    parsed = files.select("file", kind.alias("kind"), "value", elements.alias("items"))
    good = parsed.where(F.col("items").isNotNull()).select(
        "file", "kind", F.posexplode("items").alias("pos", "doc"))
    bad = parsed.where(F.col("items").isNull()).select(
        "file", "kind", F.lit(0).alias("pos"), F.col("value").alias("doc"))
    return good.unionByName(bad)


# The element rules stated in DuckDB SQL over dorm_docs, as an independent check.
DORM_DOC_VIOLATIONS_SQL = r"""
WITH e AS (SELECT DISTINCT ON (run_id, kind, pos) run_id, kind, pos, doc FROM dorm_docs),
v AS (SELECT run_id, kind, pos, CASE WHEN json_valid(doc) THEN doc END AS vdoc FROM e),
p AS (SELECT run_id, kind, pos, COALESCE(json_type(vdoc) = 'OBJECT', false) AS is_obj, vdoc FROM v),
o AS (SELECT run_id, kind, pos, is_obj, CASE WHEN is_obj THEN vdoc END AS jdoc FROM p),
k AS (
  SELECT *, json_keys(jdoc) AS keys,
         json_extract_string(jdoc, '$.id') AS id, json_extract_string(jdoc, '$.name') AS name,
         json_extract_string(jdoc, '$.birthday') AS birthday, json_extract_string(jdoc, '$.room') AS room,
         json_extract_string(jdoc, '$.sex') AS sex
  FROM o),
r AS (
  SELECT run_id, kind, pos, 'not_object' AS rule FROM k WHERE NOT is_obj
  UNION ALL SELECT run_id, kind, pos, 'missing_key' FROM k WHERE is_obj AND (
    NOT list_contains(keys, 'id') OR NOT list_contains(keys, 'name') OR (kind = 'students' AND (
      NOT list_contains(keys, 'birthday') OR NOT list_contains(keys, 'room') OR NOT list_contains(keys, 'sex'))))
  UNION ALL SELECT run_id, kind, pos, 'null_id' FROM k WHERE is_obj AND list_contains(keys, 'id') AND id IS NULL
  UNION ALL SELECT run_id, kind, pos, 'bad_id' FROM k WHERE is_obj AND id IS NOT NULL
    AND NOT (regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL)
  UNION ALL SELECT run_id, kind, pos, 'bad_room' FROM k WHERE is_obj AND kind = 'students' AND room IS NOT NULL
    AND NOT (regexp_full_match(room, '-?[0-9]+') AND TRY_CAST(room AS INTEGER) IS NOT NULL)
  UNION ALL SELECT run_id, kind, pos, 'long_name' FROM k WHERE is_obj AND name IS NOT NULL
    AND length(rtrim(name, ' ')) > 50
  UNION ALL SELECT run_id, kind, pos, 'bad_sex' FROM k WHERE is_obj AND kind = 'students' AND sex IS NOT NULL
    AND length(sex) > 1
  UNION ALL SELECT run_id, kind, pos, 'bad_date' FROM k WHERE is_obj AND kind = 'students' AND birthday IS NOT NULL
    AND NOT (regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ](.|\n)*)?')
             AND TRY_CAST(substr(birthday, 1, 10) AS DATE) IS NOT NULL))
SELECT run_id, kind, pos, rule FROM r
"""
