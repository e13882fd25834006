"""Promote changed models to production after a trial build, and create development samples."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from seatlake.concurrency import run_in_dependency_order
from seatlake.functions.times import as_utc
from seatlake.models.definitions import MODELS, ROUTE_RELEASE, Models, with_downstream
from seatlake.models.full_refresh import build_lazy_models
from seatlake.operators.joins import lookup, union_all
from seatlake.plans.refresh import RunConfig, refresh, get_run_time
from seatlake.quality.checks import CheckReport, TableLoader, run_checks
from seatlake.quality.declared import LAYER_AUDITS, primary_key_checks
from seatlake.quality.suites import stored_tables
from seatlake.session import create_literal_df
from seatlake.sources.raw import RawTables, read_raw
from seatlake.storage.table import TableVersion
from seatlake.storage.warehouse import Warehouse, open_warehouse

log = logging.getLogger(__name__)

# A model's role in a release. Upstream models are built and validated, but never published.
CHANGED = "changed"
DOWNSTREAM = "downstream"
UPSTREAM = "upstream"

# A hash prefix of one hex digit samples one in sixteen customers.
SAMPLE_HASH_PREFIX = "0"

# Maps each dependent table to the sampled table that filters it and their join key.
SAMPLE_DEPENDENCIES = {
    "stg_customer_group": ("stg_customer", "customer_group_id"),
    "stg_order": ("stg_customer", "customer_id"),
    "stg_trip": ("stg_order", "trip_id"),
    "stg_airplane": ("stg_trip", "airplane_id"),
}


@dataclass(frozen=True)
class ReleaseResult:
    """The result of a trial build: model roles, production and trial versions, and check results."""

    roles: dict[str, str]
    production: dict[str, TableVersion | None]
    trial: dict[str, TableVersion]
    report: CheckReport
    max_row_loss: float

    def passes(self, name: str) -> bool:
        """Return whether a model passed its checks and its row loss is within `max_row_loss`."""
        production_row_count = (
            self.production[name].row_count if self.production[name] else 0
        )
        checks_passed = not any(
            failures
            for check, failures in self.report.failures.items()
            if check.table == name
        )
        return checks_passed and self.trial[name].row_count >= production_row_count * (
            1 - self.max_row_loss
        )

    @property
    def failed(self) -> bool:
        return not all(map(self.passes, self.roles))

    @property
    def published(self) -> list[str]:
        return (
            []
            if self.failed
            else [name for name, role in self.roles.items() if role != UPSTREAM]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per model. Models outside the release have the role 'deferred'."""
        rows = [
            {
                "model_name": name,
                "role": self.roles.get(name, "deferred"),
                "production_rows": production_version and production_version.row_count,
                "trial_rows": (
                    self.trial[name].row_count if name in self.roles else None
                ),
                "smoke_passed": self.passes(name) if name in self.roles else None,
                "published": name in self.published,
            }
            for name, production_version in self.production.items()
        ]
        columns = (
            "model_name string, role string, production_rows bigint, trial_rows bigint"
        )
        return create_literal_df(
            spark, rows, f"{columns}, smoke_passed boolean, published boolean"
        )


def _classify_models(
    production_versions: dict[str, TableVersion | None], models: Models
) -> dict[str, str]:
    changed = [
        name
        for name, version in production_versions.items()
        if version is None
        or version.notes.get("fingerprint") != models[name].fingerprint
    ]
    roles = {parent: UPSTREAM for name in changed for parent in models[name].inputs}
    roles |= dict.fromkeys(
        with_downstream(changed, models), DOWNSTREAM
    ) | dict.fromkeys(changed, CHANGED)
    return {name: roles[name] for name in models if name in roles}


def _rebuild_on_branch(
    trial_warehouse: Warehouse,
    raw: RawTables,
    run: RunConfig,
    base_versions: dict[str, TableVersion | None],
) -> tuple[dict[str, TableVersion], CheckReport]:
    """Rebuild and smoke-test the selected models on a branch, cloning unselected parents from `base_versions`."""
    models, names = run.models, run.select
    for name in {
        parent for name in names for parent in models[name].inputs if parent in models
    } - names:
        trial_warehouse.table(models[name].table).adopt(base_versions[name], "clone")
    (versions,) = refresh(trial_warehouse, raw, [run])
    checks = [
        check for name in names for check in primary_key_checks(name, models[name].key)
    ]
    checks += [audit for audit in LAYER_AUDITS if audit.table in names]
    return versions, run_checks(
        trial_warehouse, stored_tables(trial_warehouse, raw, models), checks
    )


def promote(
    warehouse: Warehouse, raw: RawTables, run: RunConfig, max_row_loss: float = 0.0
) -> ReleaseResult:
    """Validate the definitions in `run.models` and publish them if all smoke checks pass.

    Changed and downstream models are rebuilt on a branch, using production tables for their other
    dependencies, and must reconcile with the preceding layer. Publishing is zero-copy: production points
    to the trial's files, so it gets exactly the rows that were validated. Direct upstream models are
    also rebuilt, but on a separate branch that is never published or used as input to other builds.
    """
    models = run.models
    branch = f"trial-{uuid.uuid4().hex}"
    production_versions = {
        name: warehouse.table(model.table).current() for name, model in models.items()
    }
    roles = _classify_models(production_versions, models)
    run_ts = max(
        [
            as_utc(run.run_ts),
            *(
                get_run_time(version)
                for version in production_versions.values()
                if version
            ),
        ]
    )
    run = replace(run, run_ts=run_ts, full_refresh=True)
    upstream_models = {name for name, role in roles.items() if role == UPSTREAM}

    trial_warehouse = replace(warehouse, branch=branch)
    upstream_warehouse = replace(warehouse, branch=f"{branch}-parents")
    trial_versions, report = _rebuild_on_branch(
        trial_warehouse,
        raw,
        run.only(set(roles) - upstream_models),
        production_versions,
    )
    upstream_versions, upstream_report = _rebuild_on_branch(
        upstream_warehouse,
        raw,
        run.only(upstream_models),
        production_versions | trial_versions,
    )
    report = CheckReport(report.failures | upstream_report.failures)
    release = ReleaseResult(
        roles,
        production_versions,
        trial_versions | upstream_versions,
        report,
        max_row_loss,
    )
    if release.failed:
        log.error(
            "The release failed its smoke checks. Its tables are on the branch %s.",
            trial_warehouse.branch,
        )
    # Publish parents last: if interrupted, they still count as changed, so a retry repeats the release.
    for name in reversed(release.published):
        warehouse.table(models[name].table).adopt(trial_versions[name], "promote")
    return release


def promote_release(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    models: Models = ROUTE_RELEASE,
) -> DataFrame:
    """Build any missing production tables, promote `models`, and return a per-model report."""
    warehouse = open_warehouse(spark, root)
    raw = read_raw(spark, data_dir)
    missing = [
        name
        for name, model in MODELS.items()
        if warehouse.table(model.table).current() is None
    ]
    refresh(warehouse, raw, [RunConfig().only(missing)])
    return promote(warehouse, raw, RunConfig(models=models)).to_frame(spark)


def write_sample(
    warehouse: Warehouse,
    load_staging_table: TableLoader,
    hash_prefix: str = SAMPLE_HASH_PREFIX,
) -> dict[str, DataFrame]:
    """Write a sample of customers, with their groups, orders, trips and airplanes, to the `dev` schema.

    Sampling is deterministic, based on a hash of the customer ID. Every foreign key that
    resolves in the full dataset also resolves in the sample.
    """

    def sample_table(name: str, samples: dict[str, DataFrame]) -> DataFrame:
        sample_df = load_staging_table(name)
        if "customer_id" in sample_df.columns:
            sample_df = sample_df.filter(
                md5(col("customer_id").cast("string")).startswith(hash_prefix)
            )
        if name in SAMPLE_DEPENDENCIES:
            driving_table, join_key = SAMPLE_DEPENDENCIES[name]
            sample_df = lookup(
                sample_df,
                samples[driving_table].select(join_key).distinct(),
                join_key,
                "left_semi",
            )
        return warehouse.store(f"dev.{name}", sample_df)

    dependencies = {
        "stg_customer": [],
        **{
            name: [driving_table]
            for name, (driving_table, _) in SAMPLE_DEPENDENCIES.items()
        },
    }
    return run_in_dependency_order(warehouse.spark, dependencies, sample_table)


def sample_dev_dataset(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create the development sample from freshly staged data and return the sampled IDs."""
    models = build_lazy_models(spark, data_dir)
    samples = write_sample(open_warehouse(spark, root), lambda name: models[name])
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", f"{MODELS[name].key} AS row_id")
        for name, df in samples.items()
    )
