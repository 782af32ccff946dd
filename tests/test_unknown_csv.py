"""CSV files of unknown columns. All files are made up for the test."""

from __future__ import annotations

from orderlens.plans import jobs
from orderlens.sources.store import open_store

FILES = {
    "a.csv": 'id,price,when,ok\n1,2.5,2024-01-02,true\n\n2,1e3,"3 May, ""late""",FALSE\n3,NA,null,\n4,1\n',
    "sub/b.csv": "﻿id,Price,big,none\r\n-5,7,9223372036854775807,NaN\r\n+6,x,1,\r\n",
    "c.csv": "big,id\n9223372036854775808,7\n\"broken,8\n",
    "repeated.csv": "id,id\n1,2\n",
    "unnamed.csv": "id,\n1,2\n",
    "header only.csv": "later,id\n",
}


def test_columns_are_typed_by_all_their_values(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text, newline="")
    found = jobs.unknown_csv_load(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {tuple(r) for r in found.collect()} == {
        ("id", "BIGINT", 4, 6, 0), ("price", "DOUBLE", 1, 2, 4), ("when", "STRING", 1, 2, 4), ("ok", "BOOLEAN", 1, 2, 4),
        ("Price", "STRING", 1, 2, 4), ("big", "DOUBLE", 2, 3, 3), ("none", "STRING", 1, 0, 6), ("later", "STRING", 1, 0, 6)}
    store = open_store(spark, str(tmp_path / "out"))
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        table = store.read("csv_rows")
        assert dict(table.dtypes) == {"id": "bigint", "price": "double", "when": "string", "ok": "boolean",
                                      "Price": "string", "big": "double", "none": "string", "later": "string"}
        rows = {r["id"]: r.asDict() for r in table.collect()}
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    assert sorted(rows) == [-5, 1, 2, 3, 6, 7]
    assert (rows[2]["price"], rows[2]["when"], rows[2]["ok"]) == (1000.0, '3 May, "late"', False)
    assert (rows[3]["price"], rows[3]["when"], rows[-5]["none"]) == (None, None, None)
    bad = {(r["file_name"].rsplit("/", 1)[1], r["line_no"], r["reason"]) for r in store.read("csv_quarantine").collect()}
    assert bad == {("a.csv", 6, "field_count"), ("c.csv", 3, "field_count"), ("repeated.csv", 2, "bad_header"),
                   ("unnamed.csv", 2, "bad_header")}


def test_empty_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert jobs.unknown_csv_load(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 0
