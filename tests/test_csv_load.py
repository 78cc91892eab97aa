"""Loading of whole CSV files; the files are made up for the test."""
import datetime as dt
import tempfile

from tillwise.sources.feeds import FEEDS
from tillwise.streaming.csv_load import FILE_SCHEMA, CsvLoad

HEAD = "Return ID, order_id,Product_Id,return_date,quantity_returned,return_reason"
FILES = [
    ("Refunds/1.csv", "﻿" + HEAD + "\r\nR1,O1,P1,2024-01-01,1,\"too \"\"big\"\",\r\nreally\"\r\n\r\nR2,O2\r\n"),
    ("notes/1.csv", "a,b\n1,2\n"),
    ("rma/open.csv", HEAD + '\nR3,"O3'),
    ("rma/open.csv", HEAD + "\nR3,O3,P3,,,\n"),
    ("rma/open.csv", HEAD + "\nR9,O3,P3,,,\n"),
    ("~$x/~$1.csv", "x"), ("returns/2.csv.tmp", HEAD),
    ("returns/surplus.csv", "return_id,order_id\nR4,O4,9\n"),
    ("-Ad Spend-/1.csv", "date,campaign_id,promo_code\n2024-01-01,C1,X\n"),
    ("Refunds/1.csv", HEAD + "\nR1,other,,,,\n"),
    ("media/none.csv", None), ("media/head.csv", "campaign_id"),
]


def test_files_load_once_however_the_stream_is_cut(spark):
    rows = [(i, name, dt.datetime(2024, 1, 1 + i), text) for i, (name, text) in enumerate(FILES)]
    results = []
    for size in (len(rows), 1):
        work = tempfile.mkdtemp(prefix="tillwise-csv-")
        for i in range(0, len(rows), size):
            spark.createDataFrame(rows[i:i + size], FILE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/in")
            if size == len(rows) or i % 4 == 3 or i == len(rows) - 1:
                load = CsvLoad(spark, f"{work}/out")  # a new start that goes on where the last one stopped
                load.run(f"{work}/in", max_files=1)
        results.append(sorted(tuple(r) for r in load.lines().collect()))
        outcomes = {(r.file_id, r.outcome) for r in load.files().collect()}
        assert {(0, "loaded"), (1, "unrouted"), (2, "unreadable"), (3, "loaded"), (4, "delivered before"),
                (7, "unreadable"), (9, "delivered before"), (10, "unreadable"), (11, "loaded")} <= outcomes
        log = {r.file_id: r for r in load.files().collect()}
        assert log[8].unexpected_columns == ["promo_code"] and "spend" in log[8].missing_columns
    assert results[0] == results[1]
    marketing = [{"campaign_id": "C1", "date": "2024-01-01"}.get(c) for c in FEEDS["marketing"].allowed]
    assert results[0] == [
        ("-Ad Spend-/1.csv", 1, "marketing", marketing),
        ("Refunds/1.csv", 1, "returns", ["R1", "O1", "P1", "2024-01-01", "1", 'too "big",\r\nreally']),
        ("Refunds/1.csv", 2, "returns", ["R2", "O2", "", "", "", ""]),
        ("rma/open.csv", 1, "returns", ["R3", "O3", "P3", "", "", ""]),
    ]


def test_landed_table_may_be_a_folder_of_part_files(spark):
    rows = [(i, name, dt.datetime(2024, 1, 1 + i), text) for i, (name, text) in enumerate(FILES)]
    work = tempfile.mkdtemp(prefix="tillwise-csv-")
    spark.createDataFrame(rows, FILE_SCHEMA).repartition(3).write.parquet(f"{work}/in/landed_csv.parquet")
    load = CsvLoad(spark, f"{work}/out")
    load.run(f"{work}/in", glob="landed_csv*.parquet")
    assert load.files().count() == len([name for name, _ in FILES if not name.startswith("~$") and name.endswith(".csv")])
    assert load.lines().count() == 4
