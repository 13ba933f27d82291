import csv
import io

import pytest

from emberline.operators import exports, exports_sql
from emberline.plans import ingest
from emberline.sources.tables import weather_csv_lines
from tests.oracle import assert_matches


@pytest.mark.parametrize("query,sql", [
    (ingest.source_row_counts, exports_sql.SOURCE_ROW_COUNTS_SQL),
    (ingest.column_families, exports_sql.COLUMN_FAMILIES_SQL),
    (ingest.coerce_numeric, exports_sql.COERCE_NUMERIC_SQL),
])
def test_reports_match_sql(spark, sf01, query, sql):
    assert_matches(query(spark, sf01), sf01, sql)


def _brute_force(rows):
    """Parse the lines with Python's csv module, one file at a time."""
    import re
    dec = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")

    def num(t):
        t = t.strip()
        return float(t) if dec.match(t) else None
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line[:-1] if line.endswith("\r") else line))
    out, bad = [], []
    for f, lines in files.items():
        lines.sort()
        header = next(csv.reader(io.StringIO(lines[0][1])))
        for n, text in lines[1:]:
            if text == "":
                continue
            fields = next(csv.reader(io.StringIO(text)))
            if len(fields) != len(header):
                bad.append((f, n))
                continue
            for name, raw in zip(header[6:], fields[6:]):
                out.append((f, n, fields[0], fields[1], name, num(raw)))
    return sorted(out, key=lambda r: (r[0], r[1], r[4])), sorted(bad)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_matches_csv_module(spark, data_root, folder):
    lines = weather_csv_lines(spark, f"{data_root}/{folder}")
    want, bad = _brute_force([tuple(r) for r in lines.collect()])
    got = sorted(((r["file_name"], r["line_no"], r["network_name"], r["native_id"], r["measure"], r["value"])
                  for r in exports.parse_weather_exports(lines).collect()),
                 key=lambda r: (r[0], r[1], r[4]))
    assert got == want
    q = sorted((r["file_name"], r["line_no"]) for r in exports.quarantined_lines(lines).collect())
    assert q == bad


def test_case_twins_and_quotes(spark):
    # Made-up export lines for the test.
    rows = [("a.csv", 1, "Network Name,Native ID,Date,Longitude,Latitude,Elevation (m),DEW_POINT,dew_point\r"),
            ("a.csv", 2, '"Net, BC",X1,2020-01-02,-120.1,50.2,10,1.5,x\r'),
            ("a.csv", 3, ""),
            ("a.csv", 4, "Net,X2,2020-01-03"),
            ("b.csv", 1, "Network Name,Native ID,Date,Longitude,Latitude,Elevation (m),dew_point")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in exports.parse_weather_exports(lines)
                 .select("network_name", "measure", "value").collect())
    assert got == [("Net, BC", "DEW_POINT", 1.5), ("Net, BC", "dew_point", None)]
    counts = {r["file_name"]: r["data_rows"] for r in exports.source_row_counts(lines).collect()}
    assert counts == {"a.csv": 2, "b.csv": 0, None: 2}
