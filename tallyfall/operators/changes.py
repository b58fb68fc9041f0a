"""Read the two change logs and merge changes into a stored table."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfall.functions.dates import in_periods
from tallyfall.functions.predicates import all_not_null, first_matching_label
from tallyfall.operators.joins import broadcast_if_small, join_summary, semi_join
from tallyfall.operators.ranking import top_k_per_group
from tallyfall.schemas import CORRECTIONS, SALE_KEY
from tallyfall.sources.store import PendingSnapshot, get_quarantine_table_name


def is_delete() -> Column:
    """Return whether a correction deletes its key."""
    return F.col("change_kind") == "delete"


def correction_reject_reason() -> Column:
    """Return the reason a correction is rejected, or null if it is valid."""
    return first_matching_label(
        missing_key=~all_not_null(*SALE_KEY),
        unknown_kind=~F.col("change_kind").isin("upsert", "delete").eqNullSafe(True),
        missing_quantity=~is_delete() & F.isnull("sold_quantity"),
    )


def split_corrections(corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split corrections into valid and rejected rows. Rejected rows keep their values and gain a ``reject_reason``."""
    reason = correction_reject_reason()
    return corrections.where(reason.isNull()), corrections.withColumn(
        "reject_reason", reason
    ).where(all_not_null("reject_reason"))


def quarantine_corrections(draft: PendingSnapshot, invalid_df: DataFrame) -> None:
    """Append invalid corrections to their quarantine table, deduplicating redeliveries."""
    name = get_quarantine_table_name(CORRECTIONS)
    draft.create(name, invalid_df.schema)
    already_quarantined = semi_join(
        draft[name], broadcast_if_small(invalid_df.select("change_id")), ["change_id"]
    )
    draft.append(
        name, invalid_df.distinct().join(already_quarantined, "change_id", "left_anti")
    )


def upsert_latest_changes(
    draft: PendingSnapshot,
    name: str,
    changes: DataFrame,
    keys: list[str],
    *sequence_cols: str
) -> DataFrame:
    """Upsert the latest change per key into table ``name``, and return the changes that have yet to be applied.

    ``sequence_cols`` order the changes for a key, so the result is unaffected by arrival order or redeliveries.
    """
    incoming = changes.withColumn("applied_in_version", F.lit(draft.version))
    draft.create(name, incoming.schema)
    order_by = [*map(F.desc, sequence_cols), "applied_in_version"]
    draft.write(
        name,
        top_k_per_group(draft[name].unionByName(incoming), keys, order_by, 1).select(
            *incoming.columns
        ),
    )
    return draft[name].where(F.col("applied_in_version") == draft.version)


def merge_into(
    draft: PendingSnapshot,
    name: str,
    keys: DataFrame,
    new_rows: DataFrame,
    partition_by: str,
    touched: Collection,
) -> None:
    """Replace all stored rows matching ``keys`` with ``new_rows``, which inserts, updates or deletes each key.

    ``touched`` lists the partitions that contain those keys. Only these partitions are read and rewritten.
    """
    if not touched:
        return
    existing = draft[name].where(in_periods(partition_by, touched))
    unchanged = join_summary(existing, keys, keys.columns, "left_anti").select(
        *existing.columns
    )
    partition_values = {str(value) for value in touched}
    draft.replace_partitions(
        name,
        unchanged.union(new_rows.select(*existing.columns)),
        partition_by,
        partition_values.__contains__,
    )
