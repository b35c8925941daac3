"""The risk that a new order arrives late, learned from past orders and known when it is bought.

A logistic regression over what an order says at purchase: the time promised, where it goes from and
to, what is in it and how it is paid. It learns from orders whose outcome was known at a cutoff.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import expressions as E
from marketlens.sources.store import written
from marketlens.sources.tables import Tables

NUMBERS = ["promised_days", "items", "sellers", "weight", "price", "freight", "instalments"]
NAMES = ["customer_state", "seller_state", "lane", "payment_type", "weekday", "month"]
#: Times that an order gets after its purchase.
LATER = ["order_approved_at", "order_carrier_delivery_date", "order_delivered_customer_date"]


def purchase_features(t: Tables, orders: DataFrame) -> DataFrame:
    """``order_id`` and what is known of each order when it is bought. Missing names are '?', missing
    amounts 0."""
    items = t.order_items_distinct().join(t.products.select("product_id", "product_weight_g"), "product_id", "left")
    items = items.join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum("product_weight_g").alias("weight"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        F.min("seller_state").alias("seller_state"),
    )
    payments = t.order_payments.groupBy("order_id").agg(F.max("payment_installments").alias("instalments"), F.max_by("payment_type", "payment_value").alias("payment_type"))
    rows = orders.join(t.customers.select("customer_id", "customer_state"), "customer_id", "left").join(items, "order_id", "left").join(payments, "order_id", "left")
    rows = rows.withColumns({
        "promised_days": F.datediff("order_estimated_delivery_date", E.purchase_date()),
        "lane": F.concat_ws(">", "seller_state", "customer_state"),
        "weekday": F.weekday(E.purchase_date()).cast("string"),
        "month": F.month(E.purchase_date()).cast("string"),
    })
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return rows.select(
        "order_id",
        number("promised_days").alias("promised_days"),
        *[F.log1p(F.greatest(number(c), F.lit(0.0))).alias(c) for c in NUMBERS[1:]],
        *[F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("?")).alias(c) for c in NAMES],
    )


def known_outcomes(orders: DataFrame, cutoff: Column) -> DataFrame:
    """``order_id, late`` of the orders whose outcome was known at ``cutoff``: delivered by then, and
    promised for an earlier day. Of orders promised for later, only the fast ones would have arrived."""
    delivered = F.col("order_delivered_customer_date")
    known = (F.col("order_purchase_timestamp") < cutoff) & (delivered <= cutoff) & (F.col("order_estimated_delivery_date") < F.to_date(cutoff))
    return orders.where(known).select("order_id", E.is_late().cast("double").alias("late"))


def train_late_risk(features: DataFrame, outcomes: DataFrame) -> PipelineModel:
    """Fit the model. It can be saved with ``write().save(path)`` and loaded with ``PipelineModel.load``.

    One late and one punctual order of no weight to speak of are added, so that there is a model
    even where no outcome is known.
    """
    # Every step of the fit reads these rows again.
    rows = written(features.join(outcomes, "order_id"), "known-orders").withColumn("weight_of_row", F.lit(1.0))
    added = features.sparkSession.range(2).select(
        F.lit("").alias("order_id"), *[F.lit(0.0).alias(c) for c in NUMBERS], *[F.lit("?").alias(c) for c in NAMES], F.col("id").cast("double").alias("late"), F.lit(1e-3).alias("weight_of_row")
    )
    steps = [
        # In steps, as the risk doesn't fall evenly with the time promised.
        QuantileDiscretizer(inputCol="promised_days", outputCol="promised_step", numBuckets=20, handleInvalid="keep"),
        StringIndexer(inputCols=NAMES, outputCols=[f"{c}_index" for c in NAMES], handleInvalid="keep"),
        OneHotEncoder(inputCols=["promised_step", *[f"{c}_index" for c in NAMES]], outputCols=["promised_code", *[f"{c}_code" for c in NAMES]], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, "promised_code", *[f"{c}_code" for c in NAMES]], outputCol="features"),
        LogisticRegression(labelCol="late", weightCol="weight_of_row", regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(rows.unionByName(added))


def late_risk(features: DataFrame, model: PipelineModel) -> DataFrame:
    """``order_id, late_risk``: the probability of delivery after the promised day."""
    return model.transform(features).select("order_id", vector_to_array("probability")[1].alias("late_risk"))


def late_delivery_risk(t: Tables, model_path: str, days: int = 90) -> DataFrame:
    """Learn from the orders before the last ``days`` days, keep the model in ``model_path`` and score all
    later orders with it: ``order_id, late_risk, was_late``.

    The order's own status, approval, handoff and delivery play no part in its score. ``was_late`` is
    null for orders not delivered.
    """
    orders = t.orders(*[c for c in t.purchase_orders.columns]).where(F.col("order_purchase_timestamp").isNotNull())
    latest = orders.agg(F.max("order_purchase_timestamp")).head()[0]
    cutoff = F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {days} DAYS")
    past, new = orders.where(F.col("order_purchase_timestamp") < cutoff), orders.where(F.col("order_purchase_timestamp") >= cutoff)
    train_late_risk(purchase_features(t, past.drop(*LATER, "order_status")), known_outcomes(past, cutoff)).write().save(model_path)
    scores = late_risk(purchase_features(t, new.drop(*LATER, "order_status")), PipelineModel.load(model_path))
    was_late = F.when(E.is_delivered() & F.col("order_delivered_customer_date").isNotNull(), E.is_late())
    return scores.join(new.select("order_id", was_late.alias("was_late")), "order_id")
