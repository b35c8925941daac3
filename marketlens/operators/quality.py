"""Raw-data audits, row counts and constraint checks over the stored rows.

Audits count rows as stored: repeated rows count each time. Key checks are
``groupBy(key)`` counts and reference checks ``left_anti`` joins; neither gathers a
key group anywhere, so a hot key costs one pre-aggregated row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import expressions as E
from marketlens.sources.schemas import TABLE_NAMES
from marketlens.sources.tables import Tables


NULLABLE_ORDER_TIMES = {
    "null_purchase_ts": "order_purchase_timestamp",
    "null_approved_at": "order_approved_at",
    "null_carrier_date": "order_carrier_delivery_date",
    "null_delivered_date": "order_delivered_customer_date",
    "null_estimated_date": "order_estimated_delivery_date",
}


def _orders_by_status(t: Tables) -> DataFrame:
    """Stored order rows per status with everything that the audits without a key count. A report
    that uses some of it computes and reads only that."""
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    return t.purchase_orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("order_count"),
        *[F.count_if(F.col(c).isNull()).alias(name) for name, c in NULLABLE_ORDER_TIMES.items()],
        F.min(bought).alias("first"),
        F.max(bought).alias("last"),
        F.collect_set(F.trunc(F.to_date(bought), "month")).alias("months"),
        F.count_if(delivered < bought).alias("impossible_deliveries"),
        F.count_if(delivered < F.col("order_carrier_delivery_date")).alias("impossible_carrier_timing"),
    )


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def _order_measures() -> dict[str, dict[str, Column]]:
    """Audit -> measure -> aggregate over :func:`_orders_by_status`."""
    missing = {name: _total(name) for name in NULLABLE_ORDER_TIMES}
    total = _total("order_count")
    return {
        "order_null_profile": {"total_orders": total, **missing, "pct_undelivered": E.pct(missing["null_delivered_date"], total)},
        "date_coverage": {
            "earliest_order": F.to_date(F.min("first")),
            "latest_order": F.to_date(F.max("last")),
            "months_covered": F.size(F.array_distinct(F.flatten(F.collect_list("months")))).cast("long"),
        },
        "impossible_deliveries": {"impossible_deliveries": _total("impossible_deliveries")},
        "impossible_carrier_timing": {"impossible_carrier_timing": _total("impossible_carrier_timing")},
    }


def _order_report(t: Tables, audit: str) -> DataFrame:
    return _orders_by_status(t).agg(*[value.alias(name) for name, value in _order_measures()[audit].items()])


def order_null_profile(t: Tables) -> DataFrame:
    """Missing lifecycle timestamps over all stored order rows."""
    return _order_report(t, "order_null_profile")


def product_null_profile(t: Tables) -> DataFrame:
    """Missing category, weight and dimension (length only) over all product rows."""
    p = t.products
    return p.agg(
        F.count(F.lit(1)).cast("long").alias("total_products"),
        F.count_if(F.col("product_category_name").isNull()).cast("long").alias("null_category"),
        F.count_if(F.col("product_weight_g").isNull()).cast("long").alias("null_weight"),
        F.count_if(F.col("product_length_cm").isNull()).cast("long").alias("null_dimensions"),
    )


def _repeated(df: DataFrame, key: str, count_name: str, n: int) -> DataFrame:
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)
    return (
        counted.select(key, F.col(count_name).cast("long"))
        .orderBy(F.col(count_name).desc(), F.col(key).asc_nulls_last())
        .limit(n)
    )


def duplicate_orders(t: Tables, n: int = 10) -> DataFrame:
    """Order ids on more than one stored row, most frequent first."""
    return _repeated(t.purchase_orders, "order_id", "occurrences", n)


def multi_review_orders(t: Tables, n: int = 10) -> DataFrame:
    """Orders with more than one review row, most first."""
    return _repeated(t.order_reviews, "order_id", "review_count", n)


def date_coverage(t: Tables) -> DataFrame:
    """First and last purchase date and the number of calendar months with purchases."""
    return _order_report(t, "date_coverage")


def impossible_deliveries(t: Tables) -> DataFrame:
    """Stored order rows delivered strictly before they were purchased."""
    return _order_report(t, "impossible_deliveries")


def impossible_carrier_timing(t: Tables) -> DataFrame:
    """Stored order rows delivered strictly before the carrier received them."""
    return _order_report(t, "impossible_carrier_timing")


def _missing_references(t: Tables, references: dict[str, tuple[str, str, str, str]], count_nulls: bool) -> DataFrame:
    """One row with a column for each reference ``name: (table, column, target, target_key)``: stored
    rows whose value no row of the target has. Nulls count as missing with ``count_nulls``.

    Each table is read once for all its references, and each target once. Rows are first counted per
    value (partial aggregation), so a value held by a third of all rows reaches the join as one row.
    """
    used, keys = [], {}
    for table in dict.fromkeys(table for table, *_ in references.values()):
        values = [
            F.struct(F.lit(name).alias("name"), F.lit(target).alias("target"), F.col(column).alias("key"))
            for name, (of, column, target, _) in references.items()
            if of == table
        ]
        used.append(t.table(table).select(F.explode(F.array(*values)).alias("value")).select("value.*"))
    for *_, target, key in references.values():
        keys[target] = t.table(target).select(F.lit(target).alias("target"), F.col(key).alias("key")).where("key IS NOT NULL").distinct()
    per_key = reduce(DataFrame.unionByName, used).groupBy("target", "key").agg(*[F.count_if(F.col("name") == name).alias(name) for name in references])
    if not count_nulls:
        per_key = per_key.where("key IS NOT NULL")
    # An outer join, as Spark would move an anti join below the counting and the union.
    known = reduce(DataFrame.unionByName, keys.values()).withColumn("known", F.lit(True))
    missing = per_key.join(known, ["target", "key"], "left").where("known IS NULL")
    return missing.agg(*[_total(name).alias(name) for name in references])


ITEM_REFERENCES = {
    "orphaned_items": ("order_items", "order_id", "purchase_orders", "order_id"),
    "items_missing_product": ("order_items", "product_id", "products", "product_id"),
    "items_missing_seller": ("order_items", "seller_id", "sellers", "seller_id"),
}


def _item_report(t: Tables, audit: str) -> DataFrame:
    return _missing_references(t, {audit: ITEM_REFERENCES[audit]}, count_nulls=True)


def orphaned_items(t: Tables) -> DataFrame:
    return _item_report(t, "orphaned_items")


def items_missing_product(t: Tables) -> DataFrame:
    return _item_report(t, "items_missing_product")


def items_missing_seller(t: Tables) -> DataFrame:
    return _item_report(t, "items_missing_seller")


def status_distribution(t: Tables) -> DataFrame:
    """Stored order rows per status with each status's share."""
    counted = t.purchase_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    total = F.sum("order_count").over(Window.partitionBy())
    return counted.select(
        "order_status",
        F.col("order_count").cast("long"),
        E.pct(F.col("order_count"), total).alias("pct_of_total"),
    ).orderBy(F.col("order_count").desc(), F.col("order_status").asc_nulls_last())


def price_outliers(t: Tables, k: float = 3.0) -> DataFrame:
    """Item prices outside mean +- k sample standard deviations of the positive prices."""
    items = t.order_items
    price = F.col("price")
    stats = items.where(price > 0).agg(
        F.avg(price.cast("double")).alias("_mean"), F.stddev_samp(price.cast("double")).alias("_sd")
    )
    key = "__stats_key"
    joined = items.select("price").withColumn(key, F.lit(1)).join(
        F.broadcast(stats.withColumn(key, F.lit(1))), key
    )
    p = price.cast("double")
    hi = F.col("_mean") + F.lit(k) * F.col("_sd")
    lo = F.col("_mean") - F.lit(k) * F.col("_sd")
    outliers = joined.where((p > hi) | (p < lo))
    return outliers.agg(
        F.count(F.lit(1)).cast("long").alias("outlier_items"),
        F.min("price").alias("min_outlier_price"),
        F.max("price").alias("max_outlier_price"),
    )


def invalid_amounts(t: Tables) -> DataFrame:
    """Item rows with zero or negative price and with negative freight."""
    items = t.order_items
    return items.agg(
        F.count_if(F.col("price") == 0).cast("long").alias("zero_price_items"),
        F.count_if(F.col("price") < 0).cast("long").alias("negative_price_items"),
        F.count_if(F.col("freight_value") < 0).cast("long").alias("negative_freight_items"),
    )


# ---------------------------------------------------------------- all audits as one table

# Audits with a scan of their own -> their group column. The others share one pass over a table.
AUDITS = {
    "product_null_profile": (product_null_profile, None),
    "duplicate_orders": (duplicate_orders, "order_id"),
    "multi_review_orders": (multi_review_orders, "order_id"),
    "price_outliers": (price_outliers, None),
    "invalid_amounts": (invalid_amounts, None),
}


def _as_double(c: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.datediff(c, F.lit("1970-01-01").cast("date")).cast("double")
    return c.cast("double")


def audit_cells(check_name: str, result: DataFrame, group: str | None) -> DataFrame:
    """One audit's output as ``check_name, measure, value`` rows (one per cell)."""
    types = dict(result.dtypes)
    values = [c for c in result.columns if c != group]
    cells = []
    for c in values:
        if group is None:
            measure = F.lit(c)
        else:
            measure = F.concat(F.lit(f"{c}|"), F.coalesce(F.col(group).cast("string"), F.lit("null")))
        cells.append(F.struct(measure.alias("measure"), _as_double(F.col(c), types[c]).alias("value")))
    exploded = result.select(F.explode(F.array(*cells)).alias("cell"))
    return exploded.select(F.lit(check_name).alias("check_name"), "cell.measure", "cell.value")


def _cell(check: str, measure: str | Column, value: Column) -> Column:
    measure = F.lit(measure) if isinstance(measure, str) else measure
    return F.struct(F.lit(check).alias("check_name"), measure.alias("measure"), value.cast("double").alias("value"))


def _order_cells(t: Tables) -> DataFrame:
    """The cells of all audits over orders that need no key, from one pass over the orders."""
    measures = [(audit, name, value) for audit, columns in _order_measures().items() for name, value in columns.items()]
    row = _orders_by_status(t).agg(
        *[value.alias(name) for _, name, value in measures], F.collect_list(F.struct("order_status", "order_count")).alias("statuses")
    )
    types = dict(row.dtypes)
    cells = F.array(*[_cell(audit, name, _as_double(F.col(name), types[name])) for audit, name, _ in measures])

    def of_status(s: Column) -> Column:
        status = F.coalesce(s["order_status"], F.lit("null"))
        return F.array(
            _cell("status_distribution", F.concat(F.lit("order_count|"), status), s["order_count"]),
            _cell("status_distribution", F.concat(F.lit("pct_of_total|"), status), E.pct(s["order_count"], F.col("total_orders"))),
        )

    return row.select(F.explode(F.concat(cells, F.flatten(F.transform("statuses", of_status)))).alias("cell")).select("cell.*")


def _item_cells(t: Tables) -> DataFrame:
    """The cells of all audits of items' references, from one pass over the items."""
    row = _missing_references(t, ITEM_REFERENCES, count_nulls=True)
    return row.select(F.explode(F.array(*[_cell(audit, audit, F.col(audit)) for audit in ITEM_REFERENCES])).alias("cell")).select("cell.*")


def data_quality_audit(t: Tables) -> DataFrame:
    """All thirteen audits as one long table of cells."""
    parts = [audit_cells(name, fn(t), group) for name, (fn, group) in AUDITS.items()]
    return reduce(DataFrame.unionByName, [_order_cells(t), _item_cells(t), *parts])


def row_counts(t: Tables) -> DataFrame:
    """Stored rows of each of the nine tables."""
    parts = [
        t.table(name).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- declared constraints

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "product_categories": ("category_name_portuguese",),
    "products": ("product_id",),
    "purchase_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
}

FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("purchase_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "purchase_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "purchase_orders", "order_id"),
    ("order_reviews", "order_id", "purchase_orders", "order_id"),
)


def _broken_rows() -> dict[str, dict[str, Column]]:
    """Table -> constraint -> condition that a row breaking it meets."""
    score = F.col("review_score")
    return {
        "customers": {"nn_customers_customer_unique_id": F.col("customer_unique_id").isNull()},
        "order_reviews": {"ck_order_reviews_review_score": score.isNotNull() & ~score.between(1, 5)},
    }


def _own_violations(df: DataFrame, table: str, key: tuple[str, ...], broken: dict[str, Column]) -> DataFrame:
    """Violations of a table's key and of its row conditions, in one pass. Of a key, each row with a
    null in it and each repetition counts."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(condition).alias(name) for name, condition in broken.items()])
    groups = groups.withColumn(f"pk_{table}", F.when(any_null, F.col("n")).otherwise(F.col("n") - 1))
    return groups.agg(*[_total(name).alias(name) for name in (f"pk_{table}", *broken)])


def _as_rows(row: DataFrame, tables: dict[str, str]) -> DataFrame:
    """A row of one column for each constraint as one row for each."""
    cells = [
        F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), F.col(name).alias("violations"))
        for name, table in tables.items()
    ]
    return row.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")


def constraint_violations(t: Tables) -> DataFrame:
    """Violations per declared key, reference, not-null rule and score range (16 rows)."""
    parts, broken = [], _broken_rows()
    for table, key in PRIMARY_KEYS.items():
        own = _own_violations(t.table(table), table, key, broken.get(table, {}))
        parts.append(_as_rows(own, dict.fromkeys(own.columns, table)))
    references = {f"fk_{table}_{column}": (table, column, *target) for table, column, *target in FOREIGN_KEYS}
    parts.append(_as_rows(_missing_references(t, references, count_nulls=False), {name: table for name, (table, *_) in references.items()}))
    return reduce(DataFrame.unionByName, parts)
