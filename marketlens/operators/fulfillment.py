"""Order fulfilment reports over the distinct purchase orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import expressions as E
from marketlens.operators.base import FACT_COLUMNS, order_facts
from marketlens.sources.tables import Tables

# Lead-time buckets: (label, inclusive upper edge in days); the last bucket takes the rest.
LEAD_TIME_BUCKETS: tuple[tuple[str, float | None], ...] = (
    ("0-3 days", 3),
    ("4-7 days", 7),
    ("8-14 days", 14),
    ("15-21 days", 21),
    ("22-30 days", 30),
    ("30+ days", None),
)


def _lead_stats(prefix: str = "") -> list:
    lead = F.col("lead_micros")
    return [
        E.sum_micros(lead).alias(f"{prefix}lead_sum"),
        F.count(lead).alias(f"{prefix}lead_n"),
    ]


def fulfillment_kpis(t: Tables) -> DataFrame:
    """One row of headline figures over delivered orders."""
    o = order_facts(t.orders(*FACT_COLUMNS, "order_approved_at").where(E.is_delivered()))
    approval = E.micros_between("order_purchase_timestamp", "order_approved_at")
    promised_midnight = F.col("order_estimated_delivery_date").cast("timestamp_ntz")
    early = E.micros_between("order_delivered_customer_date", promised_midnight)
    agg = o.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("on_time")).alias("delivered_on_time"),
        F.count("order_delivered_customer_date").alias("with_delivery"),
        *_lead_stats(),
        E.sum_micros(approval).alias("approval_sum"),
        F.count(approval).alias("approval_n"),
        E.sum_micros(early).alias("early_sum"),
        F.count(early).alias("early_n"),
    )
    return agg.select(
        F.col("total_orders").cast("long"),
        F.col("delivered_on_time").cast("long"),
        E.pct(F.col("delivered_on_time"), F.col("with_delivery")).alias("on_time_delivery_rate_pct"),
        E.avg_days(F.col("lead_sum"), F.col("lead_n")).alias("avg_lead_time_days"),
        E.round_ratio(F.col("approval_sum"), F.col("approval_n") * F.lit(E.MICROS_PER_HOUR), 1).alias(
            "avg_approval_lag_hours"
        ),
        E.avg_days(F.col("early_sum"), F.col("early_n")).alias("avg_days_early_positive_late_negative"),
    )


def monthly_fulfillment(t: Tables) -> DataFrame:
    """Per purchase month: volume, deliveries, on-time rate, lead time, change in volume.

    The on-time numerator counts on-time orders of any status and the denominator
    delivered orders only, so the rate can exceed 100. The change is against the
    previous month that has orders (a NULL month sorts last).
    """
    o = order_facts(t.orders(*FACT_COLUMNS))
    monthly = o.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("delivered")).alias("delivered_orders"),
        F.count_if(F.col("on_time")).alias("on_time_orders"),
        *_lead_stats(),
    )
    w = Window.orderBy(F.col("order_month").asc_nulls_last())
    return monthly.select(
        "order_month",
        F.col("total_orders").cast("long"),
        F.col("delivered_orders").cast("long"),
        F.col("on_time_orders").cast("long"),
        E.pct(F.col("on_time_orders"), F.col("delivered_orders")).alias("on_time_rate_pct"),
        E.avg_days(F.col("lead_sum"), F.col("lead_n")).alias("avg_lead_time_days"),
        (F.col("total_orders") - F.lag("total_orders").over(w)).cast("long").alias("mom_order_volume_change"),
    ).orderBy(F.col("order_month").asc_nulls_last())


def status_funnel(t: Tables, funnel: Sequence[str] = E.FUNNEL_ORDER) -> DataFrame:
    """Orders per status in funnel order with share and mean days to reach the status."""
    o = t.orders("order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date")
    to_approval = E.micros_between("order_purchase_timestamp", "order_approved_at")
    to_delivery = E.micros_between("order_approved_at", "order_delivered_customer_date")
    status = F.col("order_status")
    step = F.when(status == "approved", to_approval).when(status == "delivered", to_delivery)
    per_status = o.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("order_count"),
        E.sum_micros(step).alias("step_sum"),
        F.count(step).alias("step_n"),
    )
    rank = F.lit(len(funnel))
    for i, name in reversed(list(enumerate(funnel))):
        rank = F.when(status == name, F.lit(i)).otherwise(rank)
    total = F.sum("order_count").over(Window.partitionBy())
    return per_status.select(
        "order_status",
        F.col("order_count").cast("long"),
        E.pct(F.col("order_count"), total).alias("pct_of_all_orders"),
        E.avg_days(F.col("step_sum"), F.col("step_n")).alias("avg_days_in_status"),
        rank.alias("_rank"),
    ).orderBy("_rank", F.col("order_status").asc_nulls_last()).drop("_rank")


def lead_time_bucket(lead_micros_col, buckets=LEAD_TIME_BUCKETS):
    """Label and position of the bucket a lead time falls in (NULL goes to the last bucket)."""
    label = F.lit(buckets[-1][0])
    pos = F.lit(len(buckets) - 1)
    for i, (name, edge) in reversed(list(enumerate(buckets))):
        if edge is None:
            continue
        hit = lead_micros_col <= F.lit(int(edge * E.MICROS_PER_DAY))
        label = F.when(hit, F.lit(name)).otherwise(label)
        pos = F.when(hit, F.lit(i)).otherwise(pos)
    return label, pos


def lead_time_distribution(t: Tables, buckets=LEAD_TIME_BUCKETS) -> DataFrame:
    """Completed orders per lead-time bucket with their share."""
    o = order_facts(t.orders(*FACT_COLUMNS).where(E.is_delivered() & F.col("order_delivered_customer_date").isNotNull()))
    label, pos = lead_time_bucket(F.col("lead_micros"), buckets)
    counted = o.groupBy(label.alias("lead_time_bucket"), pos.alias("_pos")).agg(
        F.count(F.lit(1)).alias("order_count")
    )
    total = F.sum("order_count").over(Window.partitionBy())
    return counted.select(
        "lead_time_bucket",
        F.col("order_count").cast("long"),
        E.pct(F.col("order_count"), total).alias("pct_of_delivered"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


def weekend_vs_weekday(t: Tables) -> DataFrame:
    """Weekend against weekday purchases: volume, lead time and on-time rate."""
    o = order_facts(t.orders(*FACT_COLUMNS))
    day_type = F.when(E.is_weekend_day("order_purchase_timestamp"), "Weekend").otherwise("Weekday")
    agg = o.groupBy(day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("order_count"),
        *_lead_stats(),
        F.count_if(F.col("on_time")).alias("on_time"),
        F.count_if(F.col("delivered")).alias("delivered"),
    )
    return agg.select(
        "day_type",
        F.col("order_count").cast("long"),
        E.avg_days(F.col("lead_sum"), F.col("lead_n")).alias("avg_lead_time_days"),
        E.pct(F.col("on_time"), F.col("delivered")).alias("on_time_rate_pct"),
    ).orderBy("day_type")
