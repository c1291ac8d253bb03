"""Clustered layout of the stored tables and the report section that describes it.

One definition, TABLE_LAYOUT, drives both the rewrite and its description, so the text can never
name a key the layout does not use. Tables are range partitioned on their clustering keys and
sorted within each file: files then cover narrow key ranges, so Parquet min/max statistics let
a scan for some rooms skip most files. The secondary key (birthday) is part of the range key, so
a room holding a large share of all students is split over several files instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Per stored table, the keys its rows are clustered and then ordered by.
TABLE_LAYOUT = {
    "rooms": ("id",),
    "students": ("room_id", "birthday"),
}


def clustered(table: DataFrame, name: str) -> DataFrame:
    """`table` range partitioned and sorted on its layout keys, rows and values unchanged."""
    keys = TABLE_LAYOUT[name]
    return table.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_clustered(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table clustered to `<folder>/<name>.parquet`; returns the paths."""
    paths = {}
    for name, table in tables.items():
        path = f"{folder.rstrip('/')}/{name}.parquet"
        clustered(table, name).write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def layout_text() -> str:
    """The layout section text: each table's clustering and ordering keys from TABLE_LAYOUT."""
    lines = ["", "-- STORED TABLE LAYOUT FOR THE REPORTS"]
    for name, keys in TABLE_LAYOUT.items():
        lines.append(f"-- {name}: clustered by {keys[0]}, ordered by {', '.join(keys)} within each file")
    return "\n".join(lines) + "\n"


def layout_section(tables: dict[str, DataFrame]) -> DataFrame:
    """One row, column value: the layout text, once every stored table is known to have its layout's keys."""
    for name, keys in TABLE_LAYOUT.items():
        missing = set(keys) - set(tables[name].columns)
        if missing:
            raise ValueError(f"table {name} can't be clustered by {', '.join(sorted(missing))}")
    spark = tables["rooms"].sparkSession
    return spark.createDataFrame([(layout_text(),)], "value string")
