"""Landing-folder readers: CSV feed files as all-text tables with lineage,
and single tabular files (csv, txt, tsv) as named tables.

Feed files of one entity may carry different headers (columns added or
dropped over time).  Cells are taken by the header of their own file, so a
column absent from a file is null in its rows while a blank cell is the
empty string.  Large files are read by many tasks; the driver sees file
names and column names only.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.modeling import clean_identifier
from tillwise.sources.split_csv import read_split_csv


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, folder: str, suffixes: tuple[str, ...] = (".csv",)) -> list[str]:
    """Data files directly under ``folder``; lock (``~$``) and hidden (``.``) files are skipped."""
    jpath, fs = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(suffixes) and not name.startswith(("~$", ".")):
            out.append(status.getPath().toString())
    return sorted(out)


def read_landed_csv(spark: SparkSession, folder: str, root: str | None = None, sep: str = ",") -> DataFrame:
    """Every CSV file of ``folder`` as text with ``source_file`` and ``raw_row``.

    Headers are stripped, lower-cased and spaces become '_'; ``source_file``
    is the path relative to ``root`` (default: the parent of ``folder``);
    ``raw_row`` is the 1-based data line in its file.
    """
    files = list_files(spark, folder)
    root = (root or os.path.dirname(folder.rstrip("/"))).rstrip("/")
    if not files:
        return spark.createDataFrame([], "source_file string, raw_row bigint")
    records = read_split_csv(spark, files, sep)
    name = lambda h: F.regexp_replace(F.lower(F.trim(h)), " ", "_")
    headers = records.where("record = 0").select("path", F.transform("cells", name).alias("header"))
    names = [r[0] for r in headers.select(F.explode("header").alias("name")).distinct().orderBy("name").collect()]
    place = lambda n: F.array_position("header", F.lit(n)).cast("int")
    cell = lambda n: F.when(place(n) > 0, F.coalesce(F.get("cells", place(n) - 1), F.lit("")))  # short lines end in blanks
    rel = F.regexp_replace("path", "^(file:(//)?)?" + re.escape(root.removeprefix("file:")) + "/", "")
    return (records.where("record > 0").join(F.broadcast(headers), "path")
            .select(*[cell(n).alias(n) for n in names], rel.alias("source_file"), F.col("record").alias("raw_row")))


def read_table_file(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """One csv/txt (comma) or tsv (tab) file as a named table with inferred types."""
    stem, ext = os.path.splitext(os.path.basename(path))
    sep = "\t" if ext.lower() == ".tsv" else ","
    df = spark.read.option("header", True).option("inferSchema", True).option("sep", sep).csv(path)
    return clean_identifier(stem), df
