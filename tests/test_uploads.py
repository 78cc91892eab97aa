"""Dashboards of single CSV files; the files are made up for the test."""

import datetime as dt

from tillwise.operators.uploads import file_dashboards
from tillwise.streaming.csv_load import FILE_SCHEMA, first_readable

FILES = [
    ("a/stated.csv", "Created At,Sales Amount,Qty,Price\n2024-01-02,\"$1,000.50\",2,9\n01/30/2024,,x,1\nTBD,5,5,5\n2024-02-01,7\n"),
    ("a/stated.csv", "date,revenue\n2024-01-01,1\n"),  # delivered again
    ("a/shares.csv", "order_date,qty,unit_price,discount\n2024-01-02,2,10,0.5\n2024-01-03,,10,\n2024-01-04,-1,10,10%\n2024-03-01,1,,1\n"),
    ("b/amounts.csv", "date,units,rate,discount\n2024-01-02,2,10,0.5\n2024-02-03,1,10,15\n"),
    ("b/no_date.csv", "qty,price\n1,1\n"), ("b/no_price.csv", "date,qty\n2024-01-01,1\n"), ("b/broken.csv", "date,sales\n2024-01-01,\"1\n"), ("b/~$x.csv", "date,sales\n2024-01-01,1\n"),
]


def test_files_are_read_by_their_own_columns(spark):
    files = spark.createDataFrame([(i, name, dt.datetime(2024, 5, 1 + i), text) for i, (name, text) in enumerate(FILES)], FILE_SCHEMA)
    found = sorted((r.source_file, r.month.month, r.line_count, r.revenue, r.units) for r in file_dashboards(first_readable(files)).collect())
    assert found == [("a/shares.csv", 1, 3, 11.0, 1.0), ("a/shares.csv", 3, 1, 0.0, 1.0), ("a/stated.csv", 1, 2, 1000.5, 2.0), ("a/stated.csv", 2, 1, 7.0, 0.0),
                     ("b/amounts.csv", 1, 1, 19.5, 2.0), ("b/amounts.csv", 2, 1, 0.0, 1.0)]
