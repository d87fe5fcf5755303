"""Delimited text files whose fields may hold separators, quotes and line breaks.

A line break ends a record only outside quotes, that is, after an even number of
quote marks.  Each block of a file counts its marks, so that every block can
join its own lines to records; only records that cross the border of two
blocks are put together afterwards.  A file of any size is thus read in parallel.
Arrow's reader then takes the records apart and tells a quoted ``"NA"``, which is
text, from a bare ``NA``, which is a missing value.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.session import checkpointed

# Texts that count as missing when they stand unquoted: what pandas' reader takes by default.
MISSING_TEXTS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                 "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

HEADER, WHOLE, BEGIN, REST = range(4)  # kinds of text that a block yields


def _join_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of each block, and the parts of records that cross its borders."""
    block, quoted, held, kind, found = None, False, [], WHOLE, []

    def add() -> None:
        found.append((*block, kind, "\n".join(held)))
        held.clear()

    for batch in batches:
        for value, *here, inside in zip(batch["value"], batch["file"], batch["block"], batch["inside"]):
            if here != block:
                if held:
                    kind = REST if kind == REST else BEGIN
                    add()
                block, quoted, kind = here, inside, REST if inside else HEADER if here[1] == 0 else WHOLE
            held.append(value)
            quoted ^= value.count('"') % 2 == 1
            if not quoted:
                add()
                kind = WHOLE
        if found:
            yield pd.DataFrame(found, columns=["file", "block", "kind", "record"])
            found = []
    if held:
        kind = REST if kind == REST else BEGIN
        add()
        yield pd.DataFrame(found, columns=["file", "block", "kind", "record"])


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of all files below a path with the header of its file."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    lines = checkpointed(lines)  # how Spark cuts files into blocks may change while executors come and go
    marks = F.length("value") - F.length(F.replace("value", F.lit('"')))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = (lines.groupBy("file", "block").agg(F.sum(marks).alias("marks"))
              .withColumn("inside", F.sum("marks").over(before) % 2 == 1).where("inside").drop("marks"))
    # at most one row per block; a broadcast keeps the lines in their order
    lines = lines.join(F.broadcast(inside), ["file", "block"], "left").withColumn("inside", F.coalesce("inside", F.lit(False)))
    parts = checkpointed(lines.mapInPandas(_join_lines, "file string, block long, kind int, record string"))
    # the rest of a record follows its beginning, over as many blocks as it spans
    in_file = Window.partitionBy("file").orderBy("block", F.desc("kind"))
    crossing = (parts.where(F.col("kind").isin(BEGIN, REST))
                .withColumn("start", F.sum(F.when(F.col("kind") == BEGIN, 1).otherwise(0)).over(in_file))
                .groupBy("file", "start").agg(F.sort_array(F.collect_list(F.struct("block", "record"))).alias("parts"))
                .select("file", F.array_join("parts.record", "\n").alias("record")))
    # one line per file; sent to the records, which would else be gathered and sorted by file, in one task for each
    headers = parts.where(F.col("kind") == HEADER).select("file", F.col("record").alias("header"))
    return parts.where(F.col("kind") == WHOLE).select("file", "record").unionByName(crossing).join(F.broadcast(headers), "file")


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ",",
                   missing: tuple[str, ...] = MISSING_TEXTS) -> DataFrame:
    """Columns of headed delimited files as text, found by name in whatever order each file has them.

    ``path`` names a file or a folder of files.  A quote mark inside a quoted
    field is doubled.  An unquoted field equal to one of ``missing`` is NULL; all
    other text stays exactly as it is.  A missing path or column fails the job.
    """
    parse = csv.ParseOptions(delimiter=sep, newlines_in_values=True)
    convert = csv.ConvertOptions(column_types={c: pa.string() for c in columns}, include_columns=columns,
                                 null_values=list(missing), strings_can_be_null=True, quoted_strings_can_be_null=False)

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for header, records in batch.to_pandas().groupby("header")["record"]:
                text = "\n".join([header, *records, ""]).encode()
                read = csv.ReadOptions(use_threads=False, block_size=len(text) + 1)
                yield from csv.read_csv(pa.BufferReader(text), read, parse, convert).to_batches()

    return _records(spark, path).select("header", "record").mapInArrow(
        take_apart, ", ".join(f"`{c}` string" for c in columns))
