"""Report documents: the four report sections and the layout text as one JSON or XML text.

Executors render every report row into its text with built-in string functions, laid out exactly as
Python's json (two-space indent, non-ASCII unescaped, decimals as strings) and ElementTree (no
indentation, `<tag />` for empty elements) write them. The document may have any size: it is written
as ordered part files whose bytes are joined, and read back in pieces.
"""

from __future__ import annotations

import json
import uuid
from xml.sax.saxutils import escape

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from roomledger.plans.reports import SECTION_COLUMNS, SECTIONS

# Name of the text section that follows the four reports.
TEXT_SECTION = "indexes_sql"

# JSON escapes with a short form; other control characters are written as \u00xx.
_SHORT_ESCAPES = {"\b": "\\b", "\t": "\\t", "\n": "\\n", "\f": "\\f", "\r": "\\r"}


def json_string(text: Column) -> Column:
    """`text` as a JSON string literal, escaped as Python's json.dumps(ensure_ascii=False) does."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    for code in range(0x20):
        char = chr(code)
        escaped = _SHORT_ESCAPES.get(char, f"\\u{code:04x}")
        out = F.replace(out, F.lit(char), F.lit(escaped))
    return F.concat(F.lit('"'), out, F.lit('"'))


def xml_text(text: Column, line_ends: bool = False) -> Column:
    """`text` escaped for XML element content: &, < and >.

    With line_ends, carriage returns are written as references too, because a parser reads a plain one
    back as a line feed.
    """
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit("\r"), F.lit("&#13;")) if line_ends else out


def xml_element(tag: str, text: Column, line_ends: bool = False) -> Column:
    """<tag>text</tag>, or <tag /> when the text is empty."""
    return F.when(text == "", F.lit(f"<{tag} />")).otherwise(
        F.concat(F.lit(f"<{tag}>"), xml_text(text, line_ends), F.lit(f"</{tag}>"))
    )


def _json_value(frame: DataFrame, name: str) -> Column:
    data_type = frame.schema[name].dataType
    value = F.col(name)
    if isinstance(data_type, (StringType, DecimalType)):
        return json_string(value.cast("string"))
    return value.cast("string")


def _json_row(frame: DataFrame, columns) -> Column:
    members = [
        F.concat(F.lit(f'      "{name}": '), _json_value(frame, name)) for name in columns
    ]
    return F.concat(F.lit("    {\n"), F.concat_ws(",\n", *members), F.lit("\n    }"))


def _xml_row(columns, line_ends: bool) -> Column:
    cells = [xml_element(name, F.col(name).cast("string"), line_ends) for name in columns]
    return F.concat(F.lit("<row>"), *cells, F.lit("</row>"))


def _entries(bundle: DataFrame, fmt: str, line_ends: bool) -> DataFrame:
    """(section_no, row_no, text): every report entry as it stands in the document, made on the executors.

    JSON entries start with the comma and line break that part them from what comes before.
    """
    entries = None
    for section_no, section in enumerate(SECTIONS):
        columns = SECTION_COLUMNS[section]
        rows = bundle.where(F.col("section") == section).select("row_no", *columns)
        if fmt == "json":
            text = F.concat(F.when(F.col("row_no") > 1, ",\n").otherwise("\n"), _json_row(rows, columns))
        else:
            text = _xml_row(columns, line_ends)
        part = rows.select(F.lit(section_no).alias("section_no"), "row_no", text.alias("text"))
        entries = part if entries is None else entries.unionByName(part)
    return entries


def _wrappers(fmt: str, layout: str) -> tuple[str, list[tuple[str, str, str]], str]:
    """What surrounds the entries: start, per section (opening, closing, text if empty), and end."""
    if fmt == "json":
        sections = [(f'  "{name}": [', "\n  ],\n", f'  "{name}": [],\n') for name in SECTIONS]
        return "{\n", sections, f'  "{TEXT_SECTION}": {json.dumps(layout, ensure_ascii=False)}\n}}'
    sections = [(f"<{name}>", f"</{name}>", f"<{name} />") for name in SECTIONS]
    text = f"<{TEXT_SECTION}><value>{escape(layout)}</value></{TEXT_SECTION}></results>"
    return '<?xml version="1.0" encoding="UTF-8"?>\n<results>', sections, text


def save_document(
    spark: SparkSession, bundle: DataFrame, layout: str, folder: str, fmt: str, line_ends: bool = True
) -> str:
    """Write a report bundle and the layout text to `<folder>/results/results.<fmt>` as one UTF-8 file.

    Executors render the entries and write them in order as part files. Their bytes are then copied one
    after another into the document, so neither a task nor this process ever holds more than a buffer of
    it. The finished file takes the place of an earlier one. line_ends: see xml_text. Returns the path.
    """
    results = f"{folder.rstrip('/')}/results"
    staging = f"{results}/.staging-{uuid.uuid4().hex}"
    # Spark's text writer ends every row with a separator, so each entry's last character serves as such.
    last = "}" if fmt == "json" else ">"
    _entries(bundle, fmt, line_ends).repartitionByRange("section_no", "row_no").sortWithinPartitions(
        "section_no", "row_no"
    ).select("section_no", F.expr("left(text, char_length(text) - 1)").alias("value")).write.option(
        "lineSep", last
    ).partitionBy("section_no").text(staging)

    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = hadoop.fs.Path
    fs = path(staging).getFileSystem(conf)
    start, sections, end = _wrappers(fmt, layout)
    whole = path(f"{staging}/document")
    out = fs.create(whole)
    try:
        out.write(start.encode())
        for section_no, (opening, closing, empty) in enumerate(sections):
            found = fs.globStatus(path(f"{staging}/section_no={section_no}/part-*"))
            parts = sorted((s.getPath() for s in found), key=lambda part: part.getName())
            out.write((opening if parts else empty).encode())
            for part in parts:
                source = fs.open(part)
                hadoop.io.IOUtils.copyBytes(source, out, conf, False)
                source.close()
            if parts:
                out.write(closing.encode())
        out.write(end.encode())
    finally:
        out.close()
    target = f"{results}/results.{fmt}"
    replace = spark.sparkContext._gateway.new_array(getattr(hadoop.fs, "Options$Rename"), 1)
    replace[0] = getattr(hadoop.fs, "Options$Rename").OVERWRITE
    hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(whole, path(target), replace)
    fs.delete(path(staging), True)
    return target


def _json_fields(record: Column) -> Column:
    """The entry at the end of a piece of a JSON document that was cut behind each entry."""
    entry = F.concat(F.lit("{"), F.substring_index(record, "\n    {", -1), F.lit("}"))
    return F.from_json(entry, "id long, name string, student_count string, avg_age string, age_diff string")


def _xml_field(record: Column, name: str) -> Column:
    text = F.regexp_extract(record, f"(?s)<{name}>(.*?)</{name}>", 1)
    for reference, char in (("&#13;", "\r"), ("&quot;", '"'), ("&gt;", ">"), ("&lt;", "<"), ("&amp;", "&")):
        text = F.replace(text, F.lit(reference), F.lit(char))
    return F.when(record.contains(f"<{name}>") | record.contains(f"<{name} />"), text)


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """The report entries of a saved document: (section, position, id, name, value).

    `path` names a results.json or results.xml as save_document writes them. value is the entry's head
    count, mean age or age spread as written, null in rooms_mixed_gender. position grows in document
    order. The file is split at the end of each entry, so many tasks read it together.
    """
    if path.endswith(".json"):
        # Strings hold no raw line break, so this line ends entries and nothing else.
        lines = spark.read.option("lineSep", "\n    }").text(path).where(F.col("value").contains("\n    {"))
        fields = lines.select("*", _json_fields(F.col("value")).alias("f"))
        fields = fields.select("*", "f.*").drop("f")
    else:
        start = F.substring_index(F.col("value"), "<row>", -1)
        lines = spark.read.option("lineSep", "</row>").text(path).where(F.col("value").contains("<row>"))
        columns = ("id", "name", "student_count", "avg_age", "age_diff")
        fields = lines.select("*", *[_xml_field(start, c).alias(c) for c in columns])
    section = F.lit(SECTIONS[3])
    for name, value in zip(SECTIONS, ("student_count", "avg_age", "age_diff")):
        section = F.when(F.col(value).isNotNull(), name).otherwise(section)
    return fields.select(
        section.alias("section"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("n"))
        .alias("position"),
        F.col("id").cast("long").alias("id"),
        "name",
        F.coalesce("student_count", "avg_age", "age_diff").alias("value"),
    )
