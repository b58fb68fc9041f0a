"""Streaming tables built from the sales corrections log, which is delivered out of order and at least once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfall.functions import each
from tallyfall.functions.dates import fiscal_year, utc_date
from tallyfall.operators.changes import (
    correction_reject_reason,
    is_delete,
    quarantine_corrections,
    split_corrections,
)
from tallyfall.operators.joins import union_all
from tallyfall.schemas import CORRECTIONS, SALE_KEY
from tallyfall.sources.store import (
    PendingSnapshot,
    TableStore,
    get_quarantine_table_name,
)
from tallyfall.streaming.runner import LiveTable, UpsertSpec, start_table_stream

CORRECTION_STATE = "correction_state"
CORRECTION_UPSERTS = UpsertSpec(SALE_KEY)
DAILY_CORRECTIONS = "daily_corrections"


def stream_correction_state(
    change_log: DataFrame,
    output: str | None = None,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain the latest valid correction and the correction count for each sales key.

    A deleted key keeps a tombstone row, so a late-arriving older upsert cannot restore it. Each batch upserts
    only the keys that it changed, using ``CORRECTION_UPSERTS``. Invalid corrections go to a quarantine table.
    """
    valid_df, invalid_df = split_corrections(change_log)
    quantity = F.when(~is_delete(), F.col("sold_quantity"))
    change = F.struct(
        "changed_at",
        "change_id",
        is_delete().alias("is_deleted"),
        quantity.alias("sold_quantity"),
    )
    state_df = (
        valid_df.select(*SALE_KEY, "change_id", change.alias("change"))
        .dropDuplicates(["change_id"])
        .groupBy(*SALE_KEY)
        .agg(F.max("change").alias("latest"), F.count("*").alias("change_count"))
        .select("*", "latest.*")
        .select(
            *SALE_KEY,
            "change_id",
            "changed_at",
            "is_deleted",
            "sold_quantity",
            "change_count"
        )
    )

    def upsert_batch(batch_df: DataFrame, snapshot: PendingSnapshot) -> None:
        changed_df = batch_df.where(F.isnull("reject_reason")).select(*state_df.columns)
        snapshot.append(
            CORRECTION_STATE, CORRECTION_UPSERTS.stamped(changed_df, snapshot.version)
        )
        quarantine_corrections(
            snapshot,
            batch_df.where(F.isnotnull("reject_reason")).select(*invalid_df.columns),
        )

    schemas = {
        CORRECTION_STATE: CORRECTION_UPSERTS.stamped(state_df).schema,
        get_quarantine_table_name(CORRECTIONS): invalid_df.schema,
    }
    store = TableStore(change_log.sparkSession, output)
    return start_table_stream(
        union_all([state_df, invalid_df]),
        store,
        schemas,
        upsert_batch,
        trigger_interval,
        "update",
        CORRECTION_UPSERTS,
    )


def stream_daily_corrections(
    change_log: DataFrame,
    output: str | None = None,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Count corrections per UTC day by type, along with those that change a closed fiscal year.

    Corrections are deduplicated by ``change_id``, no matter how late they are redelivered.
    """
    is_valid = correction_reject_reason().isNull()
    change_day = utc_date("changed_at")
    count_conditions = {
        "upserts": is_valid & ~is_delete(),
        "deletes": is_valid & is_delete(),
        "invalid": ~is_valid,
        "closed_year_changes": is_valid
        & (fiscal_year("date") < fiscal_year(change_day)),
    }
    daily_counts = (
        change_log.select(
            "change_id",
            change_day.alias("change_day"),
            *(flag.alias(name) for name, flag in count_conditions.items())
        )
        .dropDuplicates(["change_id"])
        .groupBy("change_day")
        .agg(*each(F.count_if, count_conditions))
    )

    def overwrite_counts(batch_df: DataFrame, snapshot: PendingSnapshot) -> None:
        snapshot.write(DAILY_CORRECTIONS, batch_df)

    store = TableStore(change_log.sparkSession, output)
    return start_table_stream(
        daily_counts,
        store,
        {DAILY_CORRECTIONS: daily_counts.schema},
        overwrite_counts,
        trigger_interval,
        mode="complete",
    )
