"""The full refresh: stage, build, constrain, publish, audit.

Layout under ``target_root``::

    staging/<stg table>/...   staging tables, each replaced whole when loaded
    dwh/<table>/...           warehouse tables, versioned; published together

A run writes all four warehouse tables as new versions, applies the load-time
constraints to what was written, and only then publishes them.  A refused or
stopped run never changes what readers see.  Rerunning with the same
``run_id`` reuses every table version that run had completely written, so a
stopped refresh resumes instead of starting over; without it a rerun simply
starts from scratch, with the same result because keys depend only on data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.checks import CheckResult, overall_status, results_frame
from ordermart.operators.concurrent import run_all
from ordermart.operators.constraints import check_fits, violating_rows
from ordermart.plans.calendar import CALENDAR_END, CALENDAR_START
from ordermart.plans.quality import CheckContext, run_quality_checks
from ordermart.plans.quarantine import REJECTED, split_fact
from ordermart.plans.staging import PublishedStaging, stage_feed
from ordermart.plans.warehouse import TABLES, Warehouse, build_warehouse
from ordermart.schemas import FEEDS, STAGING, WAREHOUSE
from ordermart.sources import paths, store
from ordermart.sources.catalog import name_tables
from ordermart.sources.feeds import DEFAULT_LOAD_TS
from ordermart.sources.paths import work_dir

STATUS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("violations", T.LongType()),
    T.StructField("published", T.BooleanType()),
])


@dataclass
class RefreshResult:
    run_id: str
    staging: list[tuple]            # (table_name, status, row_count, message)
    tables: list[tuple]             # (table_name, row_count, violations, published)
    staging_fits_violations: int
    checks: list[CheckResult]
    warehouse: Warehouse | None     # the run's new tables, published or not; None if a feed failed

    @property
    def published(self) -> bool:
        return bool(self.tables) and all(t[3] for t in self.tables)

    @property
    def overall_status(self) -> str:
        if any(status == "failed" for _, status, _, _ in self.staging):
            return "ERROR"
        return overall_status(self.checks)

    def tables_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.tables, STATUS_SCHEMA)

    def checks_frame(self, spark: SparkSession) -> DataFrame:
        return results_frame(spark, self.checks)


def _noop(step: str) -> None:
    return None


def refresh_warehouse(spark: SparkSession, source_dir: str, target_root: str,
                      load_ts: dt.datetime = DEFAULT_LOAD_TS, allow_unknown: bool = False,
                      run_id: str | None = None, start: dt.date = CALENDAR_START,
                      end: dt.date = CALENDAR_END, quarantine: bool = False,
                      on_step: Callable[[str], None] = _noop) -> RefreshResult:
    """Stage the feeds, rebuild calendar, dimensions and fact, enforce the
    load-time constraints, publish all four tables only if every constraint
    holds, and run the 28 checks on the new tables (alongside the constraint
    evaluation, since both only read them).  When a feed fails to load, nothing
    is built, checked or published.

    With ``quarantine``, fact rows that can't be published go to the table
    ``fact_order_delivery_rejected`` instead (see ``plans.quarantine``), which is
    published along with the rest, so a bad order doesn't hold up all others.

    ``on_step`` is called after each completed step with its name, for
    progress reporting.
    """
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    staging_root = paths.join(target_root, "staging")
    dwh_root = paths.join(target_root, "dwh")

    def stage(feed: str, table: str) -> tuple:
        done = store.published_version(spark, staging_root, table)
        if done is not None and store.version_prefix(done) == run_id:
            return table, "loaded", store.read_version(spark, staging_root, table, done).count(), "reused"
        return stage_feed(spark, source_dir, feed, staging_root, load_ts, run_id)

    work_dir(spark)
    staging_status = run_all([lambda f=f, t=t: stage(f, t) for f, t in FEEDS.items()])
    for table in FEEDS.values():
        on_step(f"staged:{table}")
    if any(status == "failed" for _, status, _, _ in staging_status):
        # The staging tables still hold the feeds of an earlier run.
        return RefreshResult(run_id, staging_status, [(t, None, None, False) for t in TABLES], 0, [], None)
    staged = PublishedStaging(spark, staging_root)

    # A resumed run reuses every table version it had completely written and
    # builds only when something is missing.
    outputs = (*TABLES, REJECTED) if quarantine else TABLES
    done = {t: store.completed_versions(spark, dwh_root, t, run_id) for t in outputs}
    versions: dict[str, str] = {t: v[0] for t, v in done.items() if v}
    if len(versions) < len(outputs):
        built = dict(build_warehouse(staged, load_ts, start, end, materialized=quarantine).items())
        if quarantine:
            built["fact_order_delivery"], built[REJECTED] = split_fact(built["fact_order_delivery"])
        todo = [t for t in outputs if t not in versions]
        written = run_all([lambda t=t: store.write_version(built[t], dwh_root, t,
                                                           store.new_version_id(run_id)) for t in todo])
        versions.update(zip(todo, written))
    for table in TABLES:
        on_step(f"written:{table}")
    new = Warehouse(*(store.read_version(spark, dwh_root, t, versions[t]) for t in TABLES))
    tables = dict(new.items())

    staged_tables = {t: staged.table(t) for t in FEEDS.values()
                     if store.published_version(spark, staging_root, t) is not None}
    fits = check_fits(staged_tables, {})

    def constrain() -> list:
        return run_all(
            [lambda df=df: df.count() for _, df in new.items()]
            + [lambda t=t: violating_rows(t, tables, allow_unknown).count() for t in TABLES]
            + [lambda: int(fits.agg(F.coalesce(F.sum("too_long"), F.lit(0))).collect()[0][0])])

    # The checks read the same new tables and do not depend on publishing, so
    # they run while the constraints are evaluated.
    measured, results = run_all([constrain, lambda: run_quality_checks(CheckContext(new, staged))])
    counts = dict(zip(TABLES, measured[:4]))
    violations = dict(zip(TABLES, measured[4:8]))
    staging_bad = measured[8]
    on_step("constrained")

    publish = staging_bad == 0 and all(v == 0 for v in violations.values())
    if publish:
        for t in outputs:
            if store.published_version(spark, dwh_root, t) != versions[t]:
                store.publish(spark, dwh_root, t, versions[t])
            on_step(f"published:{t}")
    on_step("checked")
    rows = [(t, counts[t], violations[t], publish) for t in TABLES]
    return RefreshResult(run_id, staging_status, rows, staging_bad, results, new)


def name_warehouse(spark: SparkSession, target_root: str) -> None:
    """Make what ``target_root`` currently publishes readable by name:
    ``dwh.fact_order_delivery``, ``staging.stg_orders`` and so on."""
    for layer, folder, tables in ((WAREHOUSE, "dwh", TABLES), (STAGING, "staging", FEEDS.values())):
        root = paths.join(target_root, folder)
        versions = {t: store.published_version(spark, root, t) for t in tables}
        name_tables(spark, layer, {t: store.version_path(root, t, v) for t, v in versions.items() if v})


def name_run(spark: SparkSession, target_root: str, run_id: str) -> dict[str, str]:
    """Make the tables that a run wrote, published or not, readable by name in
    databases of their own.  Returns these databases' names by layer."""
    own = {layer: f"{layer}_{uuid.uuid4().hex[:12]}" for layer in (WAREHOUSE, STAGING)}
    for layer, folder, tables in ((WAREHOUSE, "dwh", TABLES), (STAGING, "staging", FEEDS.values())):
        root = paths.join(target_root, folder)
        versions = {t: store.completed_versions(spark, root, t, run_id) for t in tables}
        name_tables(spark, own[layer], {t: store.version_path(root, t, v[0]) for t, v in versions.items() if v})
    return own


def load_from_extracts(spark: SparkSession, source_dir: str, target_root: str, load_ts: dt.datetime,
                       allow_unknown: bool = False, start: dt.date = CALENDAR_START,
                       end: dt.date = CALENDAR_END) -> RefreshResult:
    """Refresh the warehouse from a folder of extracts (CSV or Parquet) and, if
    the new tables were published, make them readable by name."""
    result = refresh_warehouse(spark, source_dir, target_root, load_ts, allow_unknown, start=start, end=end)
    if result.published:
        name_warehouse(spark, target_root)
    return result


def published_warehouse(spark: SparkSession, target_root: str) -> Warehouse:
    """The currently published warehouse tables of ``target_root``."""
    dwh_root = paths.join(target_root, "dwh")

    def read(t: str) -> DataFrame:
        df = store.read_table(spark, dwh_root, t)
        if df is None:
            raise FileNotFoundError(f"{t} has never been published under {target_root}")
        return df
    return Warehouse(*(read(t) for t in TABLES))
