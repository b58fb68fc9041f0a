"""End-to-end pipeline from the source databases to the saved reports, resumable at every stage."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.functions import each
from tallyfall.functions.measures import SUBTOTALS
from tallyfall.functions.numbers import total
from tallyfall.jobs.ingest import checked_sources, write_consolidated, write_snapshot
from tallyfall.jobs.prepare import write_cleaned
from tallyfall.jobs.reports import cost_review_pack
from tallyfall.operators.categories import PreaggregatedTables
from tallyfall.plans.categories import (
    top_categories_by_profit,
    top_categories_by_revenue,
)
from tallyfall.schemas import FINANCE_DATABASE, SALES, SALES_DATABASE
from tallyfall.session import clone_session
from tallyfall.sources import PathOrTables, open_with_source_schemas
from tallyfall.sources.base import Tables, get_table_fingerprint
from tallyfall.sources.scratch import create_scratch_dir
from tallyfall.sources.store import PendingSnapshot, Snapshot, TableStore

logger = logging.getLogger(__name__)

# Each stage writes its output to storage, so its shuffle files can be deleted to free disk for later stages.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def refresh_all_stages(
    spark: SparkSession,
    data: PathOrTables,
    output: str | None = None,
    finance_data: PathOrTables | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the consolidate, snapshot, prepare and report stages, each reading the previous stage's stored output.

    The stages write to the ``consolidated``, ``snapshot``, ``prepared`` and ``reports`` stores under ``output``. Each
    records the ``run_id`` on completion, so a restart skips it. For Parquet directories and stores the ID defaults to
    a fingerprint of their files; other sources are reprocessed on every call unless an ID is given.

    Returns the stored waterfall's row counts and totals per fiscal year.
    """
    sources = checked_sources(spark, data, finance_data)
    fingerprint = _source_fingerprint(spark, data, finance_data)
    resolved_run_id = run_id or fingerprint or uuid.uuid4().hex
    root = output or create_scratch_dir(spark, "refresh")
    session = clone_session(spark, _SHUFFLE_CLEANUP_CONF)

    def run_stage(name: str, write_fn: Callable[[PendingSnapshot], None]) -> Snapshot:
        store = TableStore(session, f"{root}/{name}")
        if store.current().notes.get("finished_run") == resolved_run_id:
            logger.info("stage %s is already finished", name)
        else:
            logger.info("running stage %s", name)
            with store.publish(from_scratch=True) as pending:
                write_fn(pending)
                pending.notes["finished_run"] = resolved_run_id
        return store.current()

    consolidated = run_stage(
        "consolidated",
        lambda pending: write_consolidated(
            pending, sources, may_change=fingerprint is None
        ),
    )
    snapshot = run_stage(
        "snapshot", lambda pending: write_snapshot(spark, pending, consolidated)
    )
    prepared = run_stage("prepared", lambda pending: write_cleaned(pending, snapshot))
    run_stage(
        "reports", lambda pending: pending.write_all(_build_reports(spark, prepared))
    )

    sum_exprs = each(total, ("sold_quantity", *SUBTOTALS))
    sales_by_year = (
        TableStore(spark, f"{root}/prepared")
        .at_version(prepared.version)[SALES]
        .groupBy("fiscal_year")
    )
    return sales_by_year.agg(
        F.count("*").alias("pnl_rows"),
        F.count("net_profit").alias("complete_rows"),
        *sum_exprs,
    )


def _build_reports(spark: SparkSession, prepared: Tables) -> dict[str, DataFrame]:
    tables = PreaggregatedTables(prepared)
    return {
        "top_categories_by_revenue": top_categories_by_revenue(spark, tables),
        "top_categories_by_profit": top_categories_by_profit(spark, tables),
        **cost_review_pack(spark, tables),
    }


def _source_fingerprint(
    spark: SparkSession, data: PathOrTables, finance_data: PathOrTables | None
) -> str | None:
    fingerprints = []
    for location, table_names in (
        (data, SALES_DATABASE),
        (data if finance_data is None else finance_data, FINANCE_DATABASE),
    ):
        source = open_with_source_schemas(spark, location)
        fingerprints += (get_table_fingerprint(source, name) for name in table_names)
    return None if None in fingerprints else ",".join(fingerprints)
