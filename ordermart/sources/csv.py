"""Headered CSV feeds, bound to their staging columns by header name."""

from __future__ import annotations

import csv
import io
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import ORD
from ordermart.sources import paths
from ordermart.sources.feeds import FeedError, stage_rows, with_positions

BOM = "\ufeff"
SCHEME = re.compile(r"^[A-Za-z][\w+.-]*:(//[^/]*)?")


def _files(spark: SparkSession, locations: list[str]) -> list[str]:
    """Expand folders into their data files (names starting with _ or . skipped)."""
    out: list[str] = []
    for loc in locations:
        if paths.is_dir(spark, loc):
            out.extend(paths.join(loc, n) for n in paths.list_names(spark, loc)
                       if not n.startswith(("_", ".")))
        else:
            out.append(loc)
    return out


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names from a file's first line; a byte-order mark is dropped."""
    first = paths.read_first_line(spark, path)
    names = next(csv.reader(io.StringIO(first)), [])
    if names and names[0].startswith(BOM):
        names[0] = names[0][len(BOM):]
    return tuple(names)


def _with_line_breaks(spark: SparkSession, files: list[str]) -> set[str]:
    """Those of ``files`` in which a quoted field holds a line break: some line
    has an odd number of quotes.  The files are read in splits, by many tasks."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.translate(line, '"', ""))
    found = spark.read.text(files).where(quotes % 2 == 1).select(F.input_file_name()).distinct().collect()
    names = {unquote(SCHEME.sub("", name)) for name, in found}
    return {f for f in files if SCHEME.sub("", f) in names}


def _row_in_file() -> Column:
    """A number that grows with a row's place in its text file.  A task reads
    one block of a file, whose rows number fewer than its bytes, or the last
    blocks of several files, so block start plus row number keeps the order."""
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return F.col("_metadata.file_block_start") + row_in_task


def read_raw_csv(spark: SparkSession, locations: list[str], table: str,
                 load_ts=None, multi_line: bool = False) -> DataFrame:
    """Read headered CSV files into staging rows of ``table``.

    Files may order their columns differently: they are grouped by header and
    each group is read by Spark's CSV reader, then bound by name, so a missing
    column is NULL and an unknown one raises ``FeedError``.  Nothing is typed
    or trimmed; the missing-value tokens become NULL as in staging.  Only the
    header lines are read on the driver.  ``multi_line`` allows line breaks
    inside quoted fields.  A file that has any is read by one task; all others
    are split between tasks, after a first pass that tells them apart.  Rows without an ``_ord`` column are
    numbered by their place in the files, the files in the order of their paths.
    """
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    found = _files(spark, locations)
    whole = _with_line_breaks(spark, found) if multi_line and found else set()
    for f in found:
        groups.setdefault((read_header(spark, f), f in whole), []).append(f)
    raw = []
    for (header, unsplit), files in groups.items():
        df = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("inferSchema", False).option("mode", "FAILFAST").option("multiLine", unsplit)
              .csv(files))
        # Spark names columns after the first file's header; rename them to the
        # header as parsed here, which also drops a byte-order mark.
        if len(df.columns) != len(header):
            raise FeedError(f"{files[0]}: header has {len(header)} names, rows {len(df.columns)}")
        raw.append((df, header, files))
    in_order = sorted(f for df, _, _ in raw for f in df.inputFiles())
    frames = []
    for df, header, files in raw:
        if ORD in header:
            df = df.toDF(*header)
        else:
            df = with_positions(df, _row_in_file(), in_order).toDF(*header, ORD)
        try:
            frames.append(stage_rows(df, table, load_ts))
        except FeedError as e:
            raise FeedError(f"{files[0]}: {e}") from e
    if not frames:
        raise FileNotFoundError(str(locations))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
