"""Join a stream of sales to a stream of post-invoice deductions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfall.functions.dates import in_periods, month_start
from tallyfall.functions.predicates import all_not_null
from tallyfall.operators.cleaning import cast_customer_code
from tallyfall.operators.joins import prefilter_by_keys, union_all
from tallyfall.operators.periods import collect_distinct_periods
from tallyfall.schemas import SALE_KEY
from tallyfall.sources.scratch import workspace
from tallyfall.sources.store import PendingSnapshot, TableStore
from tallyfall.streaming.runner import LiveTable, start_table_stream

MATCHES = "deduction_matches"
ARRIVALS = "arrivals"

_RATES = ("discounts_pct", "other_deductions_pct")


def stream_deduction_match(
    sales: DataFrame,
    deductions: DataFrame,
    output: str | None = None,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Join sales to deductions on the sales key, appending each match as soon as both sides have arrived.

    A matching row can arrive arbitrarily late, so every row must be retained. Spark's stream-stream join would hold
    them all in the state store, where a hot key cannot be split, so they go to a Parquet table partitioned by month.
    Each batch reads only its own months and prefilters the stored rows by its join keys before the shuffle.
    """
    tagged_streams = [
        sales.select(*SALE_KEY, "sold_quantity", F.lit(True).alias("is_sale")),
        cast_customer_code(deductions).select(
            *SALE_KEY, *_RATES, F.lit(False).alias("is_sale")
        ),
    ]
    arrivals_df = (
        union_all(tagged_streams)
        .where(all_not_null(*SALE_KEY))
        .withColumn("month_start", month_start("date"))
    )

    def match_batch(batch_df: DataFrame, snapshot: PendingSnapshot) -> None:
        stored_df = snapshot[ARRIVALS]
        new_df = snapshot.append(
            ARRIVALS,
            batch_df.sortWithinPartitions("month_start", "customer_code"),
            "month_start",
        )
        pruned_df = stored_df.where(
            in_periods("month_start", collect_distinct_periods(new_df, "month_start"))
        )
        with workspace(sales.sparkSession) as materialize:
            candidates_df = prefilter_by_keys(pruned_df, new_df, SALE_KEY, materialize)
            snapshot.append(
                MATCHES,
                _join_sales_to_deductions(new_df, candidates_df.union(new_df)).union(
                    _join_sales_to_deductions(candidates_df, new_df)
                ),
            )

    schemas = {
        MATCHES: arrivals_df.select(*SALE_KEY, "sold_quantity", *_RATES).schema,
        ARRIVALS: arrivals_df.schema,
    }
    return start_table_stream(
        arrivals_df,
        TableStore(sales.sparkSession, output),
        schemas,
        match_batch,
        trigger_interval,
    )


def _join_sales_to_deductions(
    sales_side: DataFrame, deductions_side: DataFrame
) -> DataFrame:
    sales = sales_side.where("is_sale").select(*SALE_KEY, "sold_quantity")
    return sales.join(
        deductions_side.where("NOT is_sale").select(*SALE_KEY, *_RATES), SALE_KEY
    )
