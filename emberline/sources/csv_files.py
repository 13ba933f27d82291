"""Reading folders of CSV exports whose headers differ between files.

A single multi-file ``spark.read.csv`` takes the first file's header for all
files and so aligns columns by position. Here the driver reads only the first
line of each file (one short read per file, like schema inference). Files with
equally many columns are one splittable scan of lines, joined to a small table
that says where each file keeps each column; columns a file lacks are null. So
the plan grows with the widths of the files, not with their number or that of
their headers. Lines whose fields do not match their header are kept apart.
Missing-value tokens become null, and columns whose every present value is a
plain decimal become doubles.
"""

from __future__ import annotations

import csv
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.numbers import DECIMAL_PATTERN, parse_decimal, strip_ws

# Texts that mean "no value" in the exports (compared after trimming, any case).
NA_TOKENS = ["", "na", "nan", "null", "-", "n/a", "none"]


def _first_lines(spark: SparkSession, pattern: str) -> list[tuple[str, str, str]]:
    """(path, the path as ``_metadata.file_path`` spells it, first line) of every file matching ``pattern``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    glob = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = glob.getFileSystem(conf)
    statuses = fs.globStatus(glob) or []

    def first_line(path) -> tuple[str, str, str]:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
        try:
            line = reader.readLine()
        finally:
            reader.close()
        return path.toString(), path.toUri().toString(), (line or "").removeprefix("\ufeff").rstrip("\r")

    with ThreadPoolExecutor(16) as pool:
        return sorted(pool.map(first_line, [st.getPath() for st in statuses if not st.isDirectory()]))


def missing_to_null(col: str) -> Column:
    """The trimmed text, or null when it is a missing-value token."""
    t = strip_ws(F.col(col))
    return F.when(~F.lower(t).isin(NA_TOKENS), t)


def _header_fields(header: str) -> list[tuple[str, int]]:
    """Each header text with how often it stood further left in the same header."""
    seen: Counter[str] = Counter()
    fields = []
    for text in next(csv.reader([header]), []):
        text = text.strip() or "unnamed"
        fields.append((text, seen[text]))
        seen[text] += 1
    return fields


def column_names(headers: list[str]) -> dict[tuple[str, int], str]:
    """One output name per header text, the same in every file.

    Spark does not tell names apart by case. Of texts that differ only in case,
    the first in sorted order keeps its name; the others get a number.
    """
    names: dict[tuple[str, int], str] = {}
    fields = sorted({f for h in headers for f in _header_fields(h)}, key=lambda f: (f[1], f[0]))
    reserved = {text.lower() for text, _ in fields}
    taken: set[str] = set()
    for text, repeat in fields:
        name, k = text, 2
        while name.lower() in taken or (name != text and name.lower() in reserved):
            name, k = f"{text}_{k}", k + 1
        taken.add(name.lower())
        names[text, repeat] = name
    return names


def _cut_value() -> F.Column:
    """True for a line with an odd number of quotes: part of a value that goes on in another line."""
    return (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2 == 1


def _parsed(spark: SparkSession, pattern: str) -> tuple[list[DataFrame], list[list[str]]]:
    """The files' lines and the column names of each distinct header.

    Files with equally many columns share a DataFrame (file_path, line, width,
    malformed, texts). ``texts`` holds the line's values without missing-value
    tokens, one for each name in the order of ``_all_columns``.
    """
    heads = _first_lines(spark, pattern)
    if not heads:
        raise FileNotFoundError(f"no CSV files match {pattern}")
    headers = list(dict.fromkeys(header for _, _, header in heads))
    names = column_names(headers)
    columns = {header: [names[f] for f in _header_fields(header)] for header in headers}
    every = _all_columns(list(columns.values()))
    places = {}
    for header, present in columns.items():
        at = {c: i for i, c in enumerate(present)}
        places[header] = [at.get(c) for c in every]
    widths: dict[int, list[tuple[str, str, str]]] = {}
    for file in heads:
        if columns[file[2]]:
            widths.setdefault(len(columns[file[2]]), []).append(file)
    out = []
    for width, files in widths.items():
        layout = spark.createDataFrame([(spelled, header, places[header]) for _, spelled, header in files],
                                       "file_path string, header string, places array<int>")
        schema = ", ".join([f"f{i} string" for i in range(width)] + ["malformed string"])
        # Files may begin with a byte order mark, which is no part of the header.
        marked = F.col("value").startswith("\ufeff") | F.col("value").endswith("\r")
        line = F.when(marked, F.regexp_replace("value", "^\ufeff|\r$", "")).otherwise(F.col("value"))
        lines = (spark.read.text([path for path, _, _ in files])
                 .select(F.col("_metadata.file_path").alias("file_path"), line.alias("line"))
                 .join(F.broadcast(layout), "file_path").where((F.trim("line") != "") & (F.col("line") != F.col("header"))))
        # A generator's output is computed once a row, however many columns are taken from it.
        fields = F.from_csv("line", schema, {"columnNameOfCorruptRecord": "malformed", "escape": '"'})
        parsed = lines.select("file_path", "line", "places", F.inline(F.array(fields)))
        values = F.array(*[missing_to_null(f"f{i}") for i in range(width)])
        parsed = parsed.select("file_path", "line", "places", F.lit(width).alias("width"),
                               F.when(_cut_value(), F.col("line")).otherwise(F.col("malformed")).alias("malformed"),
                               F.explode(F.array(values)).alias("values"))
        out.append(parsed.select("file_path", "line", "width", "malformed", F.explode(F.array(
            F.transform("places", lambda place: F.get("values", place)))).alias("texts")))
    return out, [c for c in columns.values() if c]


def _all_columns(headers: list[list[str]]) -> list[str]:
    """Every column name once, in the order in which the headers bring them."""
    return list(dict.fromkeys(c for header in headers for c in header))


def read_csv_folder(spark: SparkSession, pattern: str, with_file: bool = True) -> DataFrame:
    """All CSV files matching ``pattern`` as one table of texts aligned by header name.

    Raises ``FileNotFoundError`` when no file matches. With ``with_file`` a
    ``file_path`` column holds each row's source file. Lines with more or fewer
    fields than their header, and both halves of a quoted value with a line
    break inside, are left to ``malformed_csv_lines``; lines that repeat the
    header are no data. Files without a header line are skipped.
    """
    parts, headers = _parsed(spark, pattern)
    if not parts:
        return spark.createDataFrame([], "file_path string" if with_file else "")
    lines = reduce(DataFrame.unionByName, parts).where("malformed is null")
    columns = [F.get("texts", F.lit(i)).alias(c) for i, c in enumerate(_all_columns(headers))]
    # The file's path follows the columns of the first file.
    first = len(headers[0])
    return lines.select(*columns[:first], *["file_path"] * with_file, *columns[first:])


def malformed_csv_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """(file_path, line, reason) of the lines that ``read_csv_folder`` leaves out."""
    out = spark.createDataFrame([], "file_path string, line string, reason string")
    for lines in _parsed(spark, pattern)[0]:
        out = out.unionByName(lines.where("malformed is not null").select(
            "file_path", "line", F.when(_cut_value(), "a quoted value with a line break")
            .otherwise(F.format_string("not %d fields as in the header", "width")).alias("reason")))
    return out


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """One CSV file, or several matching a pattern, without the ``file_path`` column."""
    return read_csv_folder(spark, path, with_file=False)


def coerce_numeric(df: DataFrame, exclude: list[str] = ()) -> DataFrame:
    """Text columns whose every present value is a plain decimal become doubles.

    One aggregate counts, per column, the present values that do not parse;
    only the per-column counts reach the driver.
    """
    text_cols = [f.name for f in df.schema.fields
                 if f.dataType.simpleString() == "string" and f.name not in exclude]
    if not text_cols:
        return df
    bad = df.agg(*[F.count_if(F.col(f"`{c}`").isNotNull() & ~strip_ws(F.col(f"`{c}`")).rlike(DECIMAL_PATTERN)).alias(c)
                   for c in text_cols]).first()
    numeric = [c for c in text_cols if bad[c] == 0]
    return df.withColumns({c: parse_decimal(c) for c in numeric}) if numeric else df
