"""Parsing raw CSV export lines into a typed long table of readings.

The input holds one row per text line: (file_name, line_no, line), with line 1
of every file its header. Files differ in column order and naming, so fields
are aligned by header name, never by position across files. Parsing is done
with JVM-side string functions; the only join attaches each file's header,
a table with one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.numbers import parse_decimal

# Header fields preceding the measures in every export, in order.
FIXED_FIELDS = ["network_name", "native_id", "date", "longitude", "latitude", "elevation_m"]

# Sensor families by upper-cased header-name fragment.
SENSOR_FAMILIES = {
    "Temperature": ["TEMP"],
    "Wind": ["WIND", "WSPD", "WDIR"],
    "Precipitation": ["PRECIPITATION", "RAIN", "SNOW", "PCP"],
    "Pressure": ["PRESS", "BAR", "MSLP"],
    "Humidity": ["HUMIDITY", "RH"],
}

# A comma splits fields only when an even number of quotes follows it.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def strip_line_end(line: Column | str) -> Column:
    """Drop one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r$", "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, honouring double-quoted fields."""
    raw = F.split(line, _FIELD_SPLIT, -1)
    return F.transform(
        raw,
        lambda f: F.when(f.rlike(r'^".*"$'),
                         F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'))
        .otherwise(f))


def _lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", strip_line_end("line").alias("text"))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields and their number."""
    return (_lines(lines).where(F.col("line_no") == 1)
            .select("file_name", csv_fields(F.col("text")).alias("header"))
            .withColumn("n_fields", F.size("header")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, split into fields, with the header attached."""
    body = (_lines(lines).where((F.col("line_no") > 1) & (F.col("text") != ""))
            .withColumn("fields", csv_fields(F.col("text"))))
    return body.join(file_headers(lines), "file_name", "inner")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    d = data_lines(lines)
    return (d.where(F.size("fields") != F.col("n_fields"))
            .select("file_name", "line_no", F.col("text").alias("line"),
                    F.size("fields").alias("n_fields"), F.col("n_fields").alias("header_fields")))


def parse_weather_exports(lines: DataFrame) -> DataFrame:
    """One row per data line and measure field, values parsed to doubles.

    Lines with the wrong field count are left out (see ``quarantined_lines``).
    Header names are kept exactly, so case twins stay distinct. Repeated lines
    stay repeated.
    """
    d = data_lines(lines).where(F.size("fields") == F.col("n_fields"))
    n_fixed = len(FIXED_FIELDS)
    date_text = F.col("fields")[2]
    fixed = [F.col("fields")[0].alias("network_name"),
             F.col("fields")[1].alias("native_id"),
             F.to_date(F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                              F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")))).alias("date"),
             parse_decimal(F.col("fields")[3]).alias("longitude"),
             parse_decimal(F.col("fields")[4]).alias("latitude"),
             parse_decimal(F.col("fields")[5]).alias("elevation_m")]
    pairs = F.arrays_zip(
        F.slice("header", n_fixed + 1, F.greatest(F.col("n_fields") - n_fixed, F.lit(0))).alias("measure"),
        F.slice("fields", n_fixed + 1, F.greatest(F.col("n_fields") - n_fixed, F.lit(0))).alias("raw"))
    long = d.select("file_name", "line_no", *fixed, F.inline(pairs))
    return long.select("file_name", "line_no", *FIXED_FIELDS, "measure",
                       parse_decimal("raw").alias("value"))


def source_row_counts(lines: DataFrame) -> DataFrame:
    """Data rows per file (non-empty lines after the header) and a total row.

    Malformed lines count. The total row has a null file_name.
    """
    text = strip_line_end("line")
    flag = F.when((F.col("line_no") > 1) & (text != ""), 1).otherwise(0)
    return (lines.rollup("file_name").agg(F.sum(flag).cast("long").alias("data_rows"))
            .select("file_name", "data_rows"))


def measure_headers(lines: DataFrame) -> DataFrame:
    """Distinct measure names over all file headers."""
    n_fixed = len(FIXED_FIELDS)
    h = file_headers(lines)
    return (h.select(F.explode(F.slice("header", n_fixed + 1,
                                       F.greatest(F.col("n_fields") - n_fixed, F.lit(0))))
                     .alias("measure")).distinct())


def family_matches(name: Column, families: dict[str, list[str]] = SENSOR_FAMILIES) -> Column:
    """Array of the families whose fragments occur in the upper-cased name."""
    upper = F.upper(name)
    hits = []
    for family, fragments in families.items():
        cond = None
        for frag in fragments:
            c = upper.contains(frag)
            cond = c if cond is None else (cond | c)
        hits.append(F.when(cond, F.lit(family)))
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def column_families(names: DataFrame, name_col: str = "measure",
                    families: dict[str, list[str]] = SENSOR_FAMILIES) -> DataFrame:
    """One row per (name, family) match; unmatched names get a null family."""
    return names.select(F.col(name_col).alias("measure"),
                        F.explode_outer(family_matches(F.col(name_col), families)).alias("family"))


def rel_hum_parsing(readings: DataFrame, col: str = "rel_hum") -> DataFrame:
    """Each distinct raw text of ``col``, its parsed number and its frequency."""
    return (readings.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.col(col).alias("rel_hum"), parse_decimal(col).alias("value"), "n_rows"))
