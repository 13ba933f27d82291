from itertools import permutations

import pytest

from emberline.sources.csv_files import coerce_numeric, malformed_csv_lines, read_csv_folder


def _write(path, lines, end="\n"):
    path.write_text(end.join(lines) + end)


def test_folder_aligned_by_header_name(spark, tmp_path):
    # Made-up export files: same measures in a different order, NA tokens,
    # a quoted name holding a comma, CRLF line ends and an all-empty column.
    _write(tmp_path / "a.csv", ["Network Name,Native ID,DEW_POINT,rel_hum",
                                "FWX,A1,1.5,40",
                                "FWX,A2,NA, 45 ",
                                '"HWY, north",A3,-2,n/a'])
    _write(tmp_path / "b.csv", ["rel_hum,Native ID,Network Name,DEW_POINT,STANDARD_SNOW",
                                "50,B1,AGR,3.25,",
                                "null,B2,AGR,-,"], end="\r\n")
    df = read_csv_folder(spark, str(tmp_path / "*.csv"))
    assert set(df.columns) == {"Network Name", "Native ID", "DEW_POINT", "rel_hum", "STANDARD_SNOW", "file_path"}
    rows = {r["Native ID"]: r for r in df.collect()}
    assert len(rows) == 5
    assert rows["A1"]["DEW_POINT"] == "1.5" and rows["A1"]["rel_hum"] == "40"
    assert rows["A2"]["DEW_POINT"] is None and rows["A2"]["rel_hum"] == "45"
    assert rows["A3"]["Network Name"] == "HWY, north" and rows["A3"]["rel_hum"] is None
    assert rows["B1"]["rel_hum"] == "50" and rows["B1"]["DEW_POINT"] == "3.25"
    assert rows["B2"]["rel_hum"] is None and rows["B2"]["DEW_POINT"] is None
    assert rows["A1"]["STANDARD_SNOW"] is None and rows["B1"]["STANDARD_SNOW"] is None
    assert rows["A1"]["file_path"].endswith("/a.csv") and rows["B2"]["file_path"].endswith("/b.csv")

    typed = coerce_numeric(df, exclude=["file_path"])
    kinds = dict(typed.dtypes)
    assert kinds["DEW_POINT"] == "double" and kinds["rel_hum"] == "double"
    assert kinds["Native ID"] == "string" and kinds["Network Name"] == "string"
    got = {r["Native ID"]: r["DEW_POINT"] for r in typed.collect()}
    assert got["A3"] == pytest.approx(-2.0) and got["B1"] == pytest.approx(3.25)


def test_folder_without_files_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_folder(spark, str(tmp_path / "*.csv"))


def test_case_twins_and_malformed_lines(spark, tmp_path):
    # Made-up export files: two headers that differ only in case, and lines with too few and too many fields.
    _write(tmp_path / "a.csv", ["id,DEW_POINT,dew_point", "1,10,11", "2,20", "3,30,31,32", '4,"4,0",41'])
    _write(tmp_path / "b.csv", ["dew_point,id", "51,5"])
    got = {r["id"]: r for r in read_csv_folder(spark, str(tmp_path / "*.csv")).collect()}
    assert {k: (r["DEW_POINT"], r["dew_point_2"]) for k, r in got.items()} == {
        "1": ("10", "11"), "4": ("4,0", "41"), "5": (None, "51")}
    bad = malformed_csv_lines(spark, str(tmp_path / "*.csv")).collect()
    assert sorted(r["line"] for r in bad) == ["2,20", "3,30,31,32"]
    assert all(r["file_path"].endswith("/a.csv") and "3 fields" in r["reason"] for r in bad)


def test_byte_order_mark_and_quoted_line_breaks(spark, tmp_path):
    # Made-up export files: one begins with a byte order mark, one has a value with a line break inside.
    (tmp_path / "a.csv").write_bytes("\ufeffid,name,temp\r\n1,é,2.5\r\n2,\ufeffx,3\r\n".encode())
    (tmp_path / "b.csv").write_text('id,name,temp\n3,"x\ny",4\n4,"he said ""so""",5\n')
    df = coerce_numeric(read_csv_folder(spark, str(tmp_path / "*.csv"), with_file=False))
    assert dict(df.dtypes) == {"id": "double", "name": "string", "temp": "double"}
    assert sorted(tuple(r) for r in df.collect()) == [(1.0, "é", 2.5), (2.0, "\ufeffx", 3.0), (4.0, 'he said "so"', 5.0)]
    bad = malformed_csv_lines(spark, str(tmp_path / "*.csv")).collect()
    assert sorted((r["line"], r["reason"]) for r in bad) == [(half, "a quoted value with a line break") for half in ('3,"x', 'y",4')]


def test_plan_does_not_grow_with_the_number_of_headers(spark, tmp_path):
    # Made-up export files: every order of three columns, in files whose names hold a blank and a percent sign.
    orders = list(permutations(["id", "temp", "rain"]))
    for k, order in enumerate(orders):
        row = {"id": str(k), "temp": f"{k}.5", "rain": "-"}
        _write(tmp_path / f"export %20 {k}.csv", [",".join(order), ",".join(row[c] for c in order)])
    df = read_csv_folder(spark, str(tmp_path / "*.csv"))
    assert df.columns == ["id", "temp", "rain", "file_path"]
    assert sorted(tuple(r)[:3] for r in df.collect()) == [(str(k), f"{k}.5", None) for k in range(len(orders))]
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves().toString().count("Relation [value")
    assert scans == 1
