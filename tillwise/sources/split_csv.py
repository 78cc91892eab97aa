"""CSV files of any size read by many tasks, with line breaks inside quotes.

A line by itself does not tell whether it starts a record or goes on inside
quotes. A first scan therefore finds for every block of a file how it ends if
it starts outside quotes, and if it starts inside. Chained from the start of
the file, that gives each block its true start, and the second scan cuts and
parses records. A record that crosses blocks is put together from its parts.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.session import checkpoint_dir

PIECE = "path string, start long, n long, cells array<string>, text string, joins boolean"


def ends_open(line: str, inside: bool, sep: str) -> bool:
    """Whether a quoted cell is open after ``line``, which starts ``inside`` one or with a new record."""
    at = 0
    while True:
        if inside or line.startswith('"', at):
            at, inside = at + (not inside), False
            at = line.find('"', at)
            while at >= 0 and line.startswith('"', at + 1):  # a doubled quote is text
                at = line.find('"', at + 2)
            if at < 0:
                return True
        at = line.find(sep, at)
        if at < 0:
            return False
        at += 1


def parsed_cells(lines: list[str], sep: str) -> list[str] | None:
    """Cells of one record, None for a blank line."""
    csv.field_size_limit(sys.maxsize)
    cells = next(csv.reader([line + "\n" for line in lines], delimiter=sep), [])
    return cells if len(cells) > 1 or "".join(cells).strip() else None


def block_ends(lines: DataFrame, sep: str) -> DataFrame:
    """For each block of a file, whether it ends inside quotes if it starts outside, and if it starts inside."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ends = {}
        for batch in batches:
            for path, start, line in zip(batch["path"], batch["start"], batch["value"]):
                if '"' in line:
                    outside, inside = ends.get((path, start), (False, True))
                    ends[path, start] = ends_open(line, outside, sep), ends_open(line, inside, sep)
                else:
                    ends.setdefault((path, start), (False, True))
        yield pd.DataFrame([(*block, *end) for block, end in ends.items()], columns=["path", "start", "outside", "inside"])

    return lines.mapInPandas(scan, "path string, start long, outside boolean, inside boolean")


def block_starts(ends: DataFrame) -> DataFrame:
    """Whether each block starts inside quotes: one row per block, chained per file."""
    blocks = F.array_sort(F.collect_list(F.struct("start", "outside", "inside")))
    # Each step carries whether the next block is open, and the answers so far.
    first = F.struct(F.lit(False).alias("open"), F.array().cast("array<struct<start:bigint,open:boolean>>").alias("starts"))
    chained = F.aggregate(blocks, first, lambda done, b: F.struct(
        F.when(done["open"], b["inside"]).otherwise(b["outside"]).alias("open"),
        F.concat(done["starts"], F.array(F.struct(b["start"].alias("start"), done["open"].alias("open")))).alias("starts")))
    return ends.groupBy("path").agg(chained["starts"].alias("starts")).select("path", F.inline("starts"))


def read_split_csv(spark: SparkSession, paths: list[str], sep: str = ",") -> DataFrame:
    """All records of CSV files: path, record (0 for the header, without gaps) and cells.

    Line breaks, separators and doubled quotes may stand in quoted cells; a
    quote within a plain cell is text. Blank lines are skipped, a byte-order
    mark is dropped, and a quote that is never closed holds the rest of its
    file. The result equals that of parsing each file from start to end.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    checkpoint_dir(spark)
    opened = block_starts(block_ends(lines, sep)).checkpoint()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, parts, n, is_open, joins = None, [], 0, False, False
        for batch in batches:
            out = []
            for path, start, line, inside in zip(batch["path"], batch["start"], batch["value"], batch["open"]):
                if (path, start) != block:
                    if parts:  # the last record goes on in the next block
                        out.append((*block, n, None, "\n".join(parts), joins))
                    block, parts, n, is_open, joins = (path, start), [], 0, inside, inside
                    line = line.removeprefix("﻿") if start == 0 else line
                parts.append(line)
                if '"' in line:
                    is_open = ends_open(line, is_open, sep)
                if not is_open:
                    if joins:
                        out.append((path, start, -1, None, "\n".join(parts), True))
                    elif (cells := parsed_cells(parts, sep)) is not None:
                        out.append((path, start, n, cells, None, False))
                        n += 1
                    parts, joins = [], False
            yield pd.DataFrame(out, columns=["path", "start", "n", "cells", "text", "joins"])
        if parts:
            yield pd.DataFrame([(*block, n, None, "\n".join(parts), joins)], columns=["path", "start", "n", "cells", "text", "joins"])

    pieces = lines.join(F.broadcast(opened), ["path", "start"]).mapInPandas(cut, PIECE).checkpoint()
    in_order = Window.partitionBy("path").orderBy("start", "n")  # at most two parts of each block
    parts = pieces.where("text is not null").withColumn("whole", F.sum((~F.col("joins")).cast("int")).over(in_order))
    texts = F.array_sort(F.collect_list(F.struct("start", "n", "text")))
    parse = F.pandas_udf(lambda column: column.map(lambda text: parsed_cells(text.split("\n"), sep)), "array<string>")
    joined = (parts.groupBy("path", "whole").agg(texts.alias("parts"))
              .select("path", F.col("parts")[0]["start"].alias("start"), F.col("parts")[0]["n"].alias("n"),
                      parse(F.array_join(F.col("parts.text"), "\n")).alias("cells")))
    records = pieces.where("cells is not null").select("path", "start", "n", "cells").unionByName(joined)
    sizes = records.groupBy("path", "start").agg((F.max("n") + 1).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (records.join(F.broadcast(sizes.select("path", "start", before.alias("before"))), ["path", "start"])
            .select("path", (F.col("before") + F.col("n")).alias("record"), "cells"))
