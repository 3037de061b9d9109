"""Data-quality check kinds and the runner that evaluates them.

A check is declared, not executed: row-predicate checks over one table are
fused into a single aggregate so the table is scanned once for all of them;
every other check runs as its own small job.  Only counts and at most five
sample rows per check reach the driver.  An exception in one check marks that
check ERROR and the run continues; if a fused aggregate fails, its checks are
rerun one by one so only the broken one reports ERROR.  Independent checks
run as concurrent jobs.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.concurrent import MAX_CONCURRENT_JOBS, run_all

COMPARE_COUNT = "compare_count"
COMPARE_AGGREGATES = "compare_aggregates"
EXPECT_ZERO = "expect_zero"
EXPECT_ZERO_OR_WARNING = "expect_zero_or_warning"
EXPECT_EMPTY_DATAFRAME = "expect_empty_dataframe"
REPORT_COUNT = "report_count"
REPORT_DATAFRAME = "report_dataframe"
KINDS = (COMPARE_COUNT, COMPARE_AGGREGATES, EXPECT_ZERO, EXPECT_ZERO_OR_WARNING,
         EXPECT_EMPTY_DATAFRAME, REPORT_COUNT, REPORT_DATAFRAME)

# Severity used to fold statuses into one verdict; INFO never changes it.
# Kinds whose outcome is a number of rows, so predicate checks can share a scan.
COUNTABLE = (EXPECT_ZERO, EXPECT_ZERO_OR_WARNING, REPORT_COUNT, EXPECT_EMPTY_DATAFRAME)

SEVERITY = {"PASS": 0, "WARNING": 1, "FAIL": 2, "ERROR": 3}
SAMPLE_ROWS = 5

RESULT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("check_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("found", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("duration_seconds", T.DoubleType()),
])


@dataclass(frozen=True)
class Check:
    """One data-quality check.

    A check gives either ``predicate`` (the rows of ``table`` that count;
    ``columns`` are the ones shown), or ``rows`` (a frame of offending or
    reported rows), or ``compare`` (a frame of dwh and staging values), or
    ``counted`` (a frame of one number, for the kinds that count).
    Predicate checks on the same table are fused into one scan.
    """

    name: str
    kind: str
    description: str
    table: str = "fact_order_delivery"
    predicate: Callable[[Any], Column] | None = None
    columns: tuple[str, ...] = ("order_id",)
    rows: Callable[[Any], DataFrame] | None = None
    compare: Callable[[Any], DataFrame] | None = None
    counted: Callable[[Any], DataFrame] | None = None

    def offending(self, ctx) -> DataFrame:
        """The rows the check finds (or reports)."""
        if self.rows is not None:
            return self.rows(ctx)
        return ctx.table(self.table).where(self.predicate(ctx)).select(*self.columns)

    def frame(self, ctx) -> DataFrame:
        """The check's own result: counts for counting kinds, the rows for
        listing kinds, the compared values for compare kinds."""
        if self.kind in (COMPARE_COUNT, COMPARE_AGGREGATES):
            return self.compare(ctx)
        if self.kind in (EXPECT_EMPTY_DATAFRAME, REPORT_DATAFRAME):
            return self.offending(ctx)
        if self.predicate is not None:
            found = ctx.table(self.table).agg(F.count_if(self.predicate(ctx)).alias("found"))
        else:
            found = self.rows(ctx).agg(F.count(F.lit(1)).alias("found"))
        if self.kind == REPORT_COUNT:
            status = F.lit("INFO")
        else:
            bad = "WARNING" if self.kind == EXPECT_ZERO_OR_WARNING else "FAIL"
            status = F.when(F.col("found") == 0, F.lit("PASS")).otherwise(F.lit(bad))
        return found.select(F.lit(self.name).alias("name"), status.alias("status"),
                            F.col("found").cast("bigint").alias("found"))


def sql_check(spark: SparkSession, name: str, kind: str, sql: str, staging_sql: str | None = None,
              tolerance: Decimal = Decimal("0.01")) -> Check:
    """A check stated as SQL over tables that the catalog knows.

    For kinds that count, ``sql`` returns one number; for kinds that list rows,
    those rows; for kinds that compare, the warehouse's values, and
    ``staging_sql`` those to compare them with.  A wrong text or kind gives the
    check's own result ERROR when it runs.
    """
    def rows(ctx) -> DataFrame:
        return spark.sql(sql)

    def compare(ctx) -> DataFrame:
        if kind == COMPARE_COUNT:
            return compare_count_frame(name, spark.sql(sql), spark.sql(staging_sql))
        return compare_aggregates_frame(spark.sql(sql), spark.sql(staging_sql), tolerance)

    return Check(name, kind, sql, rows=rows, compare=compare, counted=rows)


@dataclass
class CheckResult:
    name: str
    check_type: str
    status: str
    found: int | None
    message: str
    duration_seconds: float
    sample: list[dict] = field(default_factory=list)

    def as_row(self) -> tuple:
        return (self.name, self.check_type, self.status, self.found, self.message,
                float(self.duration_seconds))


def count_status(kind: str, found: int) -> str:
    if kind == REPORT_COUNT:
        return "INFO"
    if found == 0:
        return "PASS"
    return "WARNING" if kind == EXPECT_ZERO_OR_WARNING else "FAIL"


def _fmt_rows(rows: list[dict]) -> str:
    return "; ".join(", ".join(f"{k}={v}" for k, v in r.items()) for r in rows)


def compare_count_frame(name: str, dwh: DataFrame, staging: DataFrame) -> DataFrame:
    """Two one-row counts side by side with PASS when they are equal (a union
    and one global aggregate, no join)."""
    both = dwh.select(F.col(dwh.columns[0]).cast("bigint").alias("dwh_count"),
                      F.lit(None).cast("bigint").alias("staging_count")).unionByName(
        staging.select(F.lit(None).cast("bigint").alias("dwh_count"),
                       F.col(staging.columns[0]).cast("bigint").alias("staging_count")))
    counts = both.agg(F.max("dwh_count").alias("dwh_count"), F.max("staging_count").alias("staging_count"))
    return counts.select(
        F.lit(name).alias("name"),
        F.when(F.col("dwh_count").eqNullSafe(F.col("staging_count")), F.lit("PASS"))
        .otherwise(F.lit("FAIL")).alias("status"),
        "dwh_count", "staging_count")


def compare_aggregates_frame(dwh: DataFrame, staging: DataFrame, tolerance: Decimal) -> DataFrame:
    """Each named total of two one-row frames, PASS when within ``tolerance``
    (NULL counts as 0)."""
    metrics = dwh.columns
    d = dwh.select(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(38,6)").alias("v"))
                             for m in metrics]).alias("a")).select(F.inline("a"))
    s = staging.select(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(38,6)").alias("v"))
                                 for m in metrics]).alias("a")).select(F.inline("a"))
    j = d.withColumnRenamed("v", "dwh").join(s.withColumnRenamed("v", "stg"), "metric")
    dv = F.round(F.coalesce(F.col("dwh"), F.lit(0)), 2).cast("decimal(38,2)")
    sv = F.round(F.coalesce(F.col("stg"), F.lit(0)), 2).cast("decimal(38,2)")
    order = F.array_position(F.array(*[F.lit(m) for m in metrics]), F.col("metric"))
    return j.select(
        "metric",
        dv.alias("dwh_value"),
        sv.alias("staging_value"),
        F.when(F.abs(dv - sv) <= F.lit(tolerance), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        order.alias("_o"),
    ).orderBy("_o").drop("_o")


def _sample(check: Check, ctx) -> list[dict]:
    rows = check.offending(ctx)
    return [r.asDict() for r in rows.orderBy(*rows.columns).limit(SAMPLE_ROWS).collect()]


def _evaluate_one(check: Check, ctx) -> CheckResult:
    start = time.perf_counter()
    try:
        if check.counted is not None and check.kind in (EXPECT_ZERO, EXPECT_ZERO_OR_WARNING, REPORT_COUNT):
            found = int(check.counted(ctx).first()[0])
            res = CheckResult(check.name, check.kind, count_status(check.kind, found), found, f"{found} found", 0.0)
        elif check.predicate is not None and check.kind in COUNTABLE:
            found = int(ctx.table(check.table).agg(F.count_if(check.predicate(ctx))).collect()[0][0])
            res = _count_result(check, found, ctx)
        elif check.kind in (EXPECT_ZERO, EXPECT_ZERO_OR_WARNING, REPORT_COUNT):
            res = _count_result(check, check.rows(ctx).count(), ctx)
        elif check.kind in (EXPECT_EMPTY_DATAFRAME, REPORT_DATAFRAME):
            res = _rows_result(check, ctx)
        elif check.kind in (COMPARE_COUNT, COMPARE_AGGREGATES):
            res = _compare_result(check, ctx)
        else:
            res = CheckResult(check.name, check.kind, "ERROR", None,
                              f"no such kind of check: {check.kind}", 0.0)
    except Exception as e:  # a broken check must not stop the others
        res = CheckResult(check.name, check.kind, "ERROR", None,
                          f"{type(e).__name__}: {str(e)[:500]}", 0.0)
    res.duration_seconds = time.perf_counter() - start
    return res


def _count_result(check: Check, found: int, ctx) -> CheckResult:
    status = count_status(check.kind, found)
    if status == "PASS" and check.kind == EXPECT_EMPTY_DATAFRAME:
        msg = "no rows"
        sample = []
    elif status == "PASS":
        msg = "none"
        sample: list[dict] = []
    elif status == "INFO":
        msg = f"{found} rows"
        sample = []
    else:
        sample = _sample(check, ctx)
        msg = f"{found} rows break the rule, among them {_fmt_rows(sample)}"
    return CheckResult(check.name, check.kind, status, found, msg, 0.0, sample)


def _rows_result(check: Check, ctx) -> CheckResult:
    rows = check.rows(ctx)
    found = rows.count()
    if check.kind == REPORT_DATAFRAME:
        sample = [r.asDict() for r in rows.limit(SAMPLE_ROWS).collect()]
        return CheckResult(check.name, check.kind, "INFO", found,
                           f"{found} rows, among them {_fmt_rows(sample)}", 0.0, sample)
    if found == 0:
        return CheckResult(check.name, check.kind, "PASS", 0, "no rows", 0.0)
    sample = [r.asDict() for r in rows.orderBy(*rows.columns).limit(SAMPLE_ROWS).collect()]
    return CheckResult(check.name, check.kind, "FAIL", found,
                       f"{found} rows should not exist, among them {_fmt_rows(sample)}", 0.0, sample)


def _compare_result(check: Check, ctx) -> CheckResult:
    rows = [r.asDict() for r in check.compare(ctx).collect()]
    if check.kind == COMPARE_COUNT:
        r = rows[0]
        if r["status"] == "PASS":
            msg = f"{r['dwh_count']} on both sides"
        else:
            msg = f"{r['dwh_count']} in the warehouse but {r['staging_count']} staged"
        return CheckResult(check.name, check.kind, r["status"], None, msg, 0.0, rows)
    bad = [r for r in rows if r["status"] != "PASS"]
    if not bad:
        return CheckResult(check.name, check.kind, "PASS", None, "all totals agree", 0.0, rows)
    msg = "; ".join(
        f"{r['metric']} is {r['dwh_value']} in the warehouse but {r['staging_value']} staged" for r in bad)
    return CheckResult(check.name, check.kind, "FAIL", None, msg, 0.0, rows)


def _run_fused(table: str, group: list[Check], ctx) -> list[CheckResult]:
    start = time.perf_counter()
    try:
        exprs = [F.count_if(c.predicate(ctx)).alias(f"c{i}") for i, c in enumerate(group)]
        row = ctx.table(table).agg(*exprs).collect()[0]
        found = [int(row[f"c{i}"]) for i in range(len(group))]
    except Exception:
        return [_evaluate_one(c, ctx) for c in group]
    share = (time.perf_counter() - start) / len(group)
    out = []
    for c, n in zip(group, found):
        t = time.perf_counter()
        try:
            r = _count_result(c, n, ctx)
        except Exception as e:  # only the sample query failed
            r = CheckResult(c.name, c.kind, "ERROR", n, f"Error executing check: {type(e).__name__}", 0.0)
        r.duration_seconds = share + (time.perf_counter() - t)
        out.append(r)
    return out


def run_checks(checks: Sequence[Check], ctx, max_concurrent: int = MAX_CONCURRENT_JOBS) -> list[CheckResult]:
    """Evaluate every check; results come back in the order given.

    Predicate checks on the same table share one aggregate (one scan), and
    their common duration is split evenly between them.  The other checks
    are independent small jobs and run concurrently; each is timed on its own.
    """
    fusable: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in COUNTABLE and c.predicate is not None:
            fusable.setdefault(c.table, []).append(c)
    fused_names = {c.name for g in fusable.values() for c in g}
    tasks = [(lambda t=t, g=g: _run_fused(t, g, ctx)) for t, g in fusable.items()]
    tasks += [(lambda c=c: [_evaluate_one(c, ctx)]) for c in checks if c.name not in fused_names]
    results = {r.name: r for batch in run_all(tasks, max_concurrent) for r in batch}
    return [results[c.name] for c in checks]


def results_frame(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    """The run's outcome as a small DataFrame, one row per check."""
    return spark.createDataFrame([r.as_row() for r in results], RESULT_SCHEMA)


def summarize(results: DataFrame) -> DataFrame:
    """Counts per status and the overall verdict: ERROR over FAIL over WARNING
    over PASS; INFO never changes it."""
    sev = (F.when(F.col("status") == "ERROR", 3).when(F.col("status") == "FAIL", 2)
           .when(F.col("status") == "WARNING", 1).otherwise(0))
    agg = results.agg(
        *[F.count_if(F.col("status") == s).cast("bigint").alias(f"{s.lower()}_count")
          for s in ("PASS", "FAIL", "WARNING", "ERROR", "INFO")],
        F.coalesce(F.max(sev), F.lit(0)).alias("_sev"),
    )
    overall = (F.when(F.col("_sev") == 3, "ERROR").when(F.col("_sev") == 2, "FAIL")
               .when(F.col("_sev") == 1, "WARNING").otherwise("PASS"))
    return agg.select("pass_count", "fail_count", "warning_count", "error_count", "info_count",
                      overall.alias("overall_status"))


def overall_status(results: Sequence[CheckResult]) -> str:
    worst = max((SEVERITY.get(r.status, 0) for r in results), default=0)
    return {v: k for k, v in SEVERITY.items()}[worst]
