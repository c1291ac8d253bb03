"""Rule checks and typing of submitted room and student records.

Each record is read once with a fixed schema of its expected keys, every key as VARIANT. That
keeps what a plain string schema loses: an absent key is SQL null while a JSON null is a variant
null, and the variant's own type tells the string "30" from the number 30 and an integer literal
from a fraction. Everything after the read is a built-in column expression, so the checks run in
generated code next to the scan and need no shuffle.

The derived values are computed in stages, each a projection of its own: the variant type of
every key once, then the decoded strings, integers and dates once, then the rules over those.
Spark keeps a projection apart when merging it would repeat a costly expression, so every
value is computed once per record however many rules read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.dates import date_before_t
from roomledger.functions.json_values import int32_value, string_value, variant_type
from roomledger.schema import NAME_LIMIT, ROOM_KEYS, RULES, SEX_VALUES, STUDENT_KEYS

# Keys read from each kind of record.
KEYS = {"room": ROOM_KEYS, "student": STUDENT_KEYS}

# Keys whose value may not be a JSON null.
NOT_NULL_KEYS = ("id", "name", "birthday")

# Keys holding a 32-bit integer (an integer literal or a digit string).
INTEGER_KEYS = ("id", "room")

# Keys holding a string.
STRING_KEYS = ("name", "sex")

VIOLATION_TYPE = "array<struct<column:string,rule:string>>"


def parse_records(docs: DataFrame, kind: str) -> DataFrame:
    """Read each record's expected keys as VARIANT columns `v_<key>`.

    A record that is not exactly one JSON object stops the job, as a malformed input file would. The
    parser alone would pass over an empty text and over anything behind the object, so the record is read
    as the first of two array items. Other keys in the object are never materialised.
    """
    keys = KEYS[kind]
    schema = ", ".join(f"`{key}`: variant" for key in keys)
    items = F.from_json(F.concat(F.lit("["), "doc", F.lit(",{}]")), f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    first = F.get(F.col("_rl_items"), F.lit(0))
    whole = (F.size("_rl_items") == 2) & first.isNotNull()
    refusal = F.raise_error(F.lit("a submitted record is not a JSON object"))
    return docs.select("*", items.alias("_rl_items")).select(
        *docs.columns, *[F.when(whole, first[key]).otherwise(refusal).alias(f"v_{key}") for key in keys]
    )


def _present(value: Column) -> Column:
    """True when the key is present with a non-null value."""
    return value.isNotNull() & ~F.is_variant_null(value)


def decoded_values(parsed: DataFrame, kind: str) -> DataFrame:
    """Add each key's variant type `t_<key>`, then its decoded value.

    Decoded values: `s_<key>` the text of a JSON string, `i_<key>` the 32-bit integer of id and
    room, `d_birthday` the date written before the first 'T' of the birthday.
    """
    keys = KEYS[kind]
    typed = parsed.select(
        "*", *[variant_type(F.col(f"v_{key}")).alias(f"t_{key}") for key in keys]
    )
    texts = typed.select(
        "*",
        *[string_value(F.col(f"v_{key}"), F.col(f"t_{key}")).alias(f"s_{key}") for key in keys],
    )
    decoded = [
        int32_value(F.col(f"v_{key}"), F.col(f"t_{key}"), F.col(f"s_{key}")).alias(f"i_{key}")
        for key in keys
        if key in INTEGER_KEYS
    ]
    if "birthday" in keys:
        decoded.append(date_before_t(F.col("s_birthday")).alias("d_birthday"))
    return texts.select("*", *decoded)


def _rule_checks(kind: str) -> dict[str, list[tuple[str, Column]]]:
    """For each rule, the (key, broken) pairs that apply to `kind`, in key order.

    Reads the columns of decoded_values.
    """
    keys = KEYS[kind]
    checks: dict[str, list[tuple[str, Column]]] = {rule: [] for rule in RULES}
    for key in keys:
        value = F.col(f"v_{key}")
        checks["missing_key"].append((key, value.isNull()))
        if key in NOT_NULL_KEYS:
            checks["null_value"].append((key, F.coalesce(F.is_variant_null(value), F.lit(False))))
        if key in INTEGER_KEYS:
            broken = _present(value) & F.col(f"i_{key}").isNull()
        elif key in STRING_KEYS:
            broken = _present(value) & (F.col(f"t_{key}") != "STRING")
        else:
            broken = _present(value) & F.col("d_birthday").isNull()
        checks["bad_type"].append((key, broken))
    name = F.col("s_name")
    checks["too_long"].append(("name", F.coalesce(F.char_length(F.rtrim(name)) > NAME_LIMIT, F.lit(False))))
    if kind == "student":
        sex = F.col("s_sex")
        checks["bad_sex"].append(("sex", F.coalesce(~F.rtrim(sex).isin(*SEX_VALUES), F.lit(False))))
    return checks


def violations(kind: str) -> Column:
    """Every (column, rule) a record breaks, ordered by rule, then by key, before any storage.

    Reads the columns of decoded_values. The room reference rule needs the stored rooms and is
    decided by the load, not here.
    """
    # Each check gives a one-entry or an empty array and flatten joins them: plain array
    # functions stay in generated code, where a lambda filter would not.
    none = F.array().cast(VIOLATION_TYPE)
    entries = []
    for rule, pairs in _rule_checks(kind).items():
        for key, broken in pairs:
            entry = F.array(F.struct(F.lit(key).alias("column"), F.lit(rule).alias("rule")))
            entries.append(F.when(broken, entry.cast(VIOLATION_TYPE)).otherwise(none))
    return F.flatten(F.array(*entries))


def typed_fields(kind: str) -> list[Column]:
    """The stored values of a record: id, name, and for students birthday, sex and room_id.

    Reads the columns of decoded_values. Meaningful only for records with no violation: ids and
    rooms become integers, the name keeps its first 100 characters (only trailing spaces may
    reach past them), the birthday is the date written before the first 'T', the sex loses its
    trailing spaces.
    """
    fields = [
        F.col("i_id").alias("id"),
        F.substring(F.col("s_name"), 1, NAME_LIMIT).alias("name"),
    ]
    if kind == "student":
        fields += [
            F.col("d_birthday").alias("birthday"),
            F.rtrim(F.col("s_sex")).alias("sex"),
            F.col("i_room").alias("room_id"),
        ]
    return fields


def checked_records(docs: DataFrame, kind: str) -> DataFrame:
    """Submitted records with their rule violations and typed values.

    Columns: kind, file, pos, run_id, doc, violations, valid, id, name, and for students
    birthday, sex, room_id. `id` is filled whenever the id passes every id rule, so rejected
    records still report the id they carried. A frame that already holds these columns (for
    example checked records written once and read back) is returned as it is, so the JSON text
    is parsed only once however many steps use the records.
    """
    if "violations" in docs.columns:
        return docs
    parsed = decoded_values(parse_records(docs.select("file", "pos", "run_id", "doc"), kind), kind)
    checked = parsed.select(
        F.lit(kind).alias("kind"),
        "file",
        "pos",
        "run_id",
        "doc",
        violations(kind).alias("violations"),
        *typed_fields(kind),
    )
    return checked.withColumn("valid", F.size("violations") == 0)


def violation_rows(docs: DataFrame, kind: str) -> DataFrame:
    """One row per broken rule per record: (file, pos, run_id, column, rule)."""
    checked = checked_records(docs, kind)
    return checked.select(
        "file", "pos", "run_id", F.explode("violations").alias("v")
    ).select("file", "pos", "run_id", F.col("v.column").alias("column"), F.col("v.rule").alias("rule"))
