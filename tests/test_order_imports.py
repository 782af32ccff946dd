"""Orders from real CSV files and from a database."""

from __future__ import annotations

import pytest

from orderlens import schemas
from orderlens.plans import jobs
from orderlens.sources.store import open_store


def rows(df):
    return sorted((tuple(r[c] for c in schemas.ORDER_COLUMNS) for r in df.collect()), key=str)


@pytest.mark.parametrize("block", ["128m", "40b"])
def test_csv_files_bind_columns_by_header(spark, tmp_path, block):
    """Files of any column order land alike, whole or read in blocks smaller than two lines."""
    drop = tmp_path / "drop"
    (drop / "day").mkdir(parents=True)
    (drop / "a.csv").write_text("order_id,customer_id,product_id,quantity,price,order_date\n"
                                "1,10,100,2,1.50,2023-01-05\n\n1,10,100,2,1.50,2023-01-05\n"
                                "x,10,100,2,1.50,2023-01-05\n")
    (drop / "day" / "b.csv").write_bytes(
        "\ufefforder_date,note,price,quantity,product_id,customer_id,order_id\r\n"
        "\"Jan 5, 2023\",hi,NA,3,101,,2\r\n".encode())
    (drop / "c.csv").write_text("order_id,price\n3,1.0\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        loaded = jobs.order_csv_folder_load(spark, str(drop), str(tmp_path / "tables"))
        assert loaded.columns[0] == "customer_id"
        assert rows(loaded) == [(1, 10, 100, 2, 1.5, "2023-01-05"), (1, 10, 100, 2, 1.5, "2023-01-05"),
                                (2, None, 101, 3, None, "Jan 5, 2023")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    bad = open_store(spark, str(tmp_path / "tables")).read("order_file_quarantine").collect()
    assert sorted((r["file_name"][-5:], r["line_no"], r["reason"]) for r in bad) == [
        ("a.csv", 5, "bad_value"), ("c.csv", 2, "bad_header")]


ORDERS = [(1, 10, 100, 2, 1.5, " Jan 5 "), (1, 10, 100, 2, 1.5, " Jan 5 "), (None, 7, 1, 1, None, ""),
          (10**12, None, 5, 1, 0.1, None), (-4, 8, 5, 1, 2.0, "2023-01-05")]


@pytest.mark.parametrize("parts, bounds", [(1, None), (4, None), (3, (100, 200))])
def test_database_rows_arrive_once_each(spark, tmp_path, parts, bounds):
    schema = "order_id long, customer_id long, product_id long, quantity long, price double, order_date string"
    database = jobs.embedded_database(f"import_test_{parts}")
    database.write(spark.createDataFrame(ORDERS, schema), "shop_orders")
    read = database.read_in_parts(spark, "shop_orders", "order_id", parts, bounds)
    assert read.rdd.getNumPartitions() == parts
    landed = jobs.database_orders_import(spark, database, "shop_orders", str(tmp_path), parts, bounds)
    assert rows(landed) == sorted(ORDERS, key=str)
