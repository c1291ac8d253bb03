"""Fixed schemas, limits and rule names shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Largest number of characters (code points) a stored name may hold.
NAME_LIMIT = 100

# Inclusive range of the 32-bit signed integers that ids and room references must fit.
INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Allowed values of a student's sex, compared case-sensitively after trailing spaces are cut.
SEX_VALUES = ("M", "F")

# Rule names, in the order in which a rejected record reports its first broken rule.
RULES = ("missing_key", "null_value", "bad_type", "too_long", "bad_sex", "missing_room")

# Keys each kind of submitted record must carry.
ROOM_KEYS = ("id", "name")
STUDENT_KEYS = ("id", "name", "birthday", "sex", "room")

# Default size of the two top-k age reports.
DEFAULT_K = 5

ROOMS = StructType(
    [
        StructField("id", LongType(), False),
        StructField("name", StringType(), False),
    ]
)

STUDENTS = StructType(
    [
        StructField("id", LongType(), False),
        StructField("name", StringType(), False),
        StructField("birthday", DateType(), False),
        StructField("sex", StringType(), True),
        StructField("room_id", LongType(), True),
    ]
)

DOCS = StructType(
    [
        StructField("file", StringType(), False),
        StructField("pos", LongType(), False),
        StructField("run_id", IntegerType(), False),
        StructField("doc", StringType(), False),
    ]
)
