"""Pre-load inspection of submitted records: each rule on its own, typed rows and first-wins picks.

All of these are narrow scans of the feeds with built-in expressions; the only shuffles are the
group-by of dedup_first_wins (combined on the map side) and the joins against stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.dates import date_before_t
from roomledger.functions.json_values import json_type, quoted_numbers, string_value
from roomledger.operators.joins import bounded_broadcast
from roomledger.operators.validation import checked_records, parse_records
from roomledger.plans.load import POSITION, STUDENT_FIELDS, new_rooms, room_availability
from roomledger.schema import NAME_LIMIT, SEX_VALUES


def _both_kinds(room_docs: DataFrame, student_docs: DataFrame) -> DataFrame:
    return checked_records(room_docs, "room").unionByName(
        checked_records(student_docs, "student"), allowMissingColumns=True
    )


def _rule_rows(room_docs: DataFrame, student_docs: DataFrame, rule: str) -> DataFrame:
    exploded = _both_kinds(room_docs, student_docs).select(
        "kind", "file", "pos", F.explode("violations").alias("v")
    )
    return exploded.where(F.col("v.rule") == rule).select(
        "kind", "file", "pos", F.col("v.column").alias("column")
    )


def check_required_keys(room_docs: DataFrame, student_docs: DataFrame) -> DataFrame:
    """(kind, file, pos, column) for every expected key absent from a record."""
    return _rule_rows(room_docs, student_docs, "missing_key")


def check_types(room_docs: DataFrame, student_docs: DataFrame) -> DataFrame:
    """(kind, file, pos, column) for every present, non-null value that does not fit its type."""
    return _rule_rows(room_docs, student_docs, "bad_type")


def check_not_null(room_docs: DataFrame, student_docs: DataFrame) -> DataFrame:
    """(kind, file, pos, column) for every id, name or birthday given as JSON null."""
    return _rule_rows(room_docs, student_docs, "null_value")


def check_length(room_docs: DataFrame, student_docs: DataFrame) -> DataFrame:
    """(kind, file, pos, length) of names over the limit once trailing spaces are removed."""
    parts = []
    for kind, docs in (("room", room_docs), ("student", student_docs)):
        length = F.char_length(F.rtrim(string_value(F.col("v_name"))))
        parts.append(
            parse_records(docs.select("file", "pos", "doc"), kind)
            .select(F.lit(kind).alias("kind"), "file", "pos", length.cast("int").alias("length"))
            .where(F.col("length") > NAME_LIMIT)
        )
    return parts[0].unionByName(parts[1])


def check_domain(student_docs: DataFrame) -> DataFrame:
    """(file, pos, value) of string sexes that are not exactly M or F after trailing spaces go."""
    sex = string_value(F.col("v_sex"))
    return (
        parse_records(student_docs.select("file", "pos", "doc"), "student")
        .select("file", "pos", sex.alias("value"))
        .where(~F.rtrim(F.col("value")).isin(*SEX_VALUES))
    )


def typed_room_docs(room_docs: DataFrame) -> DataFrame:
    """Valid room records as typed rows: (file, pos, run_id, id, name)."""
    return checked_records(room_docs, "room").where("valid").select(
        "file", "pos", "run_id", "id", "name"
    )


def typed_student_docs(student_docs: DataFrame) -> DataFrame:
    """Valid student records as typed rows: (file, pos, run_id, id, name, birthday, sex, room_id)."""
    return checked_records(student_docs, "student").where("valid").select(
        "file", "pos", "run_id", *STUDENT_FIELDS
    )


def birthday_dates(student_docs: DataFrame) -> DataFrame:
    """(file, pos, birthday_text, birthday) for every record that carries a birthday key."""
    parsed = parse_records(student_docs.select("file", "pos", "doc"), "student")
    text = string_value(F.col("v_birthday"))
    return parsed.where(F.col("v_birthday").isNotNull()).select(
        "file", "pos", text.alias("birthday_text"), date_before_t(text).alias("birthday")
    )


def check_foreign_key(rooms: DataFrame, room_docs: DataFrame, student_docs: DataFrame) -> DataFrame:
    """(file, pos, id, room_id) of valid student records whose room is not stored by their run."""
    valid = typed_student_docs(student_docs).where(F.col("room_id").isNotNull())
    available = bounded_broadcast(room_availability(rooms, new_rooms(rooms, room_docs)))
    return (
        valid.join(available, "room_id", "left")
        .where(F.col("from_run").isNull() | (F.col("from_run") > F.col("run_id")))
        .select("file", "pos", "id", "room_id")
    )


def dedup_first_wins(student_docs: DataFrame) -> DataFrame:
    """Per id of the valid student records: the first record's file and pos, and the copies after it."""
    valid = typed_student_docs(student_docs)
    return (
        valid.groupBy("id")
        .agg(F.min(F.struct(*POSITION)).alias("first"), F.count(F.lit(1)).alias("n"))
        .select("id", "first.file", "first.pos", (F.col("n") - 1).alias("copies"))
    )


def skip_existing_keys(students: DataFrame, student_docs: DataFrame) -> DataFrame:
    """(file, pos, id, same) of valid records whose id is a stored student; same when every value matches."""
    valid = typed_student_docs(student_docs)
    stored = students.select(
        "id", *[F.col(c).alias(f"s_{c}") for c in STUDENT_FIELDS if c != "id"]
    )
    same = F.lit(True)
    for c in STUDENT_FIELDS:
        if c != "id":
            same = same & F.col(c).eqNullSafe(F.col(f"s_{c}"))
    return valid.join(stored, "id", "inner").select("file", "pos", "id", same.alias("same"))


def scan_submitted_docs(room_docs: DataFrame, student_docs: DataFrame) -> DataFrame:
    """One row per record and expected key present: kind, file, pos, run_id, field, json_type, value.

    value is the decoded text of a string, the characters of a number as submitted, 'true' or 'false',
    null for a JSON null, and the JSON text of an object or array.
    """
    parts = []
    for kind, docs in (("room", room_docs), ("student", student_docs)):
        parsed = parse_records(docs.select("file", "pos", "run_id", "doc"), kind)
        keys = [c[2:] for c in parsed.columns if c.startswith("v_")]
        literals = F.from_json(quoted_numbers(F.col("doc")), ", ".join(f"`{k}` string" for k in keys))
        parsed = parsed.withColumn("literals", literals)
        fields = F.array(
            *[
                F.struct(F.lit(k).alias("field"), F.col(f"v_{k}").alias("v"), F.col(f"literals.{k}").alias("literal"))
                for k in keys
            ]
        )
        exploded = parsed.select(
            F.lit(kind).alias("kind"), "file", "pos", "run_id", F.explode(fields).alias("e")
        ).where(F.col("e.v").isNotNull())
        v = F.col("e.v")
        kind_of = json_type(v)
        value = (
            F.when(kind_of == "string", string_value(v))
            .when(kind_of == "number", F.col("e.literal"))
            .when(kind_of != "null", F.to_json(v))
        )
        parts.append(
            exploded.select(
                "kind", "file", "pos", "run_id", F.col("e.field").alias("field"),
                kind_of.alias("json_type"), value.alias("value"),
            )
        )
    return parts[0].unionByName(parts[1])
