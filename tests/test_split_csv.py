"""CSV files cut into small blocks against parsing them from start to end; all files are made up for the test."""

import csv
import io
import random
import tempfile
from collections import defaultdict

import pytest

from tillwise.sources.split_csv import ends_open, read_split_csv


def plain_parse(text):
    rows = csv.reader(io.StringIO(text.removeprefix("﻿"), newline=""))
    return [r for r in rows if len(r) > 1 or "".join(r).strip()]


@pytest.mark.parametrize("line, inside, wanted", [
    ('a,b', False, False), ('a,b', True, True), ('a,"b', False, True), ('b",c', True, False), ('a,"b""', False, True), ('5" pipe,3', False, False),
    ('""', False, False), ('"",""', False, False), ('","', True, True), ('x"",y"', True, False), ('', True, True), ('"a"b",c', False, False)])
def test_state_after_a_line(line, inside, wanted):
    assert ends_open(line, inside, ",") == wanted


@pytest.mark.parametrize("block", [40, 700, 1 << 27])
def test_blocks_give_the_records_of_a_whole_parse(spark, block):
    rng = random.Random(4)
    cell = lambda: rng.choice(["x", "", '"a,b"', '"one\ntwo"', '"say ""hi""\n\n"', '"\r\n,"', '5" pipe', "é" * 30, '"' + "long\n" * 40 + '"'])
    files = {"a.csv": "﻿id,name,note\r\n" + "".join(f"{i},{cell()},{cell()}\r\n" for i in range(120)),
             "b.csv": "h1,h2\n\n" + "\n".join(f"{cell()},{i}" for i in range(60)), "open.csv": 'h\n1\n"never closed\n2\n3,"\n', "head.csv": "only,head", "none.csv": ""}
    folder = tempfile.mkdtemp(prefix="tillwise-split-test-")
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as file:
            file.write(text)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        found = defaultdict(dict)
        for r in read_split_csv(spark, [folder]).collect():
            found[r.path.rsplit("/", 1)[1]][r.record] = r.cells
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    for name, text in files.items():
        assert [found[name][i] for i in range(len(found[name]))] == plain_parse(text)
