r"""Tables from the text dump of a relational database: one line per row, values parted by tabs.

A null is written \N. A backslash starts one of the escapes below, and a line \. ends a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

# Letters that stand for a character behind a backslash.
ESCAPES = {"t": "\t", "n": "\n", "r": "\r", "b": "\b", "f": "\f", "v": "\v"}


def _unescaped(text: Column) -> Column:
    def piece(part: Column) -> Column:
        for letter, char in ESCAPES.items():
            part = F.replace(part, F.lit(f"\\{letter}"), F.lit(char))
        return part

    # Between doubled backslashes every backslash starts an escape, so the pieces can't be mistaken.
    return F.array_join(F.transform(F.split(text, r"\\\\"), piece), "\\")


def read_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a dumped table; raises a ValueError if any line doesn't fit `schema`.

    `path` may name a file, a folder or a glob. Files are split at line ends and read in parallel. Every line
    is checked before this returns: it must have a value for each column, of the column's type, and null only
    where the column allows it. Dates are written like 2004-02-29.
    """
    lines = spark.read.option("lineSep", "\n").text(path).where(F.col("value") != "\\.")
    values = F.split("value", "\t", -1)
    rows, fits = [], F.size("values") == len(schema)
    for place, field in enumerate(schema):
        raw = F.get("values", F.lit(place))
        value = F.when(raw != "\\N", _unescaped(raw))
        if isinstance(field.dataType, DateType):
            value = F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(value, "yyyy-MM-dd"))
        typed = value.try_cast(field.dataType)
        rows.append(typed.alias(field.name))
        fits = fits & (typed.isNotNull() | ((raw == "\\N") & F.lit(field.nullable)))
    split = lines.select("value", values.alias("values"))
    wrong = split.where(~F.coalesce(fits, F.lit(False))).select("value").first()
    if wrong:
        raise ValueError(f"a line of the dump does not fit its table: {wrong['value'][:200]!r}")
    return split.select(*rows)
