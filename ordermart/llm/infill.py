"""Documents turned into fill-in-the-middle training texts, and back."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Steps of a lane that one step of the next lane skips.
FAN = 8


def unit_ends(text: str) -> np.ndarray:
    """Where each unit of ``text`` ends, in code points.  A unit is a word with
    the ASCII white space before it; white space at the end is one more."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    space = (points == 0x20) | ((points >= 0x09) & (points <= 0x0D))
    last = np.append(space[1:], True)
    ends = np.flatnonzero(~space & last) + 1
    return np.append(ends, len(points)) if len(points) and space[-1] else ends


class SkipList:
    """The units of a text, indexed by their number.

    Lane 0 has a step for every unit; a step of each further lane skips ``FAN``
    steps of the lane below.  Every step knows how many units and how many code
    points it passes.
    """

    def __init__(self, ends: np.ndarray):
        self.lanes = [(np.ones(len(ends), dtype=np.int64), np.diff(ends, prepend=0))]
        while len(self.lanes[-1][0]) > FAN:
            self.lanes.append(tuple(np.add.reduceat(w, np.arange(0, len(w), FAN)) for w in self.lanes[-1]))

    def code_points(self, rank: int) -> int:
        """How many code points the first ``rank`` units have."""
        step = units = points = 0
        for unit_widths, point_widths in reversed(self.lanes):
            while step < len(unit_widths) and units + unit_widths[step] <= rank:
                units += int(unit_widths[step])
                points += int(point_widths[step])
                step += 1
            step *= FAN
        return points


def cut_points(text: str, one: int, other: int) -> tuple[int, int, int]:
    """The number n of units, and the code points before two cuts: the smaller and
    the larger of ``one`` and ``other`` modulo n + 1 units."""
    units = SkipList(unit_ends(text))
    n = len(units.lanes[0][0])
    first, second = sorted((one % (n + 1), other % (n + 1)))
    return n, units.code_points(first), units.code_points(second)


def _cuts(text: Column, one: Column, other: Column) -> Column:
    @F.pandas_udf("struct<n bigint, first int, second int>")
    def of(texts: pd.Series, ones: pd.Series, others: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_points(*row) for row in zip(texts, ones, others)], columns=["n", "first", "second"])
    return of(text, one, other)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """``docs`` with text rearranged so that a model learns to fill gaps, and:

    - form: 'psm' (prefix, suffix, middle), 'spm' (suffix first) or 'plain' (unchanged)
    - n_units: the text's units, see ``unit_ends``
    - prefix_chars, middle_chars: code points before and between the two cuts; NULL if plain

    Cuts lie between units.  They and the form depend on ``seed`` and doc_id
    alone, so a rerun gives the same texts.  ``percent`` of the texts are
    rearranged, ``suffix_first_percent`` of these suffix first.  Empty texts and
    those that hold a marker themselves stay plain.  A NULL text counts as empty,
    a NULL doc_id as an empty one.  Repeated rows give equal results.  Columns of
    ``docs`` named like the new ones are replaced.
    """
    new = ["form", "n_units", "prefix_chars", "middle_chars"]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)])
    # The input's own columns stay in one struct, so no name can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.coalesce("text", F.lit("")).alias("text"), draws.alias("draws"))
    rows = rows.withColumn("cut", _cuts(F.col("text"), F.col("draws")[0], F.col("draws")[1]))
    text, first, second = F.col("text"), F.col("cut.first"), F.col("cut.second")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (F.col("draws")[2] % 100 >= percent), "plain")
            .when(F.col("draws")[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(text))
    cut = F.col("form") != "plain"
    return (rows.withColumn("form", form)
            .select(*[output.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns if c not in new],
                    "form", F.col("cut.n").alias("n_units"), F.when(cut, first.cast("bigint")).alias("prefix_chars"),
                    F.when(cut, (second - first).cast("bigint")).alias("middle_chars")))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(F.substring_index(F.substring_index(head, SUFFIX, 1), PREFIX, -1), middle,
                                           F.substring_index(head, SUFFIX, -1)))
            .when(form == "spm", F.concat(F.substring_index(head, PREFIX, -1), middle,
                                          F.substring_index(F.substring_index(head, PREFIX, 1), SUFFIX, -1)))
            .otherwise(output))
