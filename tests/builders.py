"""Small marketplace tables built row by row for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.sources.schemas import SCHEMAS, TABLE_NAMES
from marketlens.sources.tables import Tables


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def make_tables(spark, **rows) -> Tables:
    """A bundle whose tables hold the given rows (dicts); unspecified columns are NULL."""
    frames = {}
    for name in TABLE_NAMES:
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(**frames)


def order(order_id, status="delivered", purchase="2018-01-01 10:00:00", delivered=None, estimated="2018-01-20",
          customer_id=None, approved=None, carrier=None):
    return {
        "order_id": order_id,
        "customer_id": customer_id or f"c-{order_id}",
        "order_status": status,
        "order_purchase_timestamp": ts(purchase) if purchase else None,
        "order_approved_at": ts(approved) if approved else None,
        "order_carrier_delivery_date": ts(carrier) if carrier else None,
        "order_delivered_customer_date": ts(delivered) if delivered else None,
        "order_estimated_delivery_date": d(estimated) if estimated else None,
    }


def item(order_id, n=1, product_id="p1", seller_id="s1", price=10.0, freight=1.0):
    return {
        "order_id": order_id,
        "order_item_id": n,
        "product_id": product_id,
        "seller_id": seller_id,
        "shipping_limit_date": None,
        "price": money(price),
        "freight_value": money(freight),
    }


def payment(order_id, value, seq=1):
    return {"order_id": order_id, "payment_sequential": seq, "payment_type": "credit_card",
            "payment_installments": 1, "payment_value": money(value)}


def review(order_id, score, review_id=None):
    return {"review_id": review_id or f"r-{order_id}-{score}", "order_id": order_id, "review_score": score,
            "review_creation_date": ts("2018-02-01 00:00:00")}


def customer(customer_id, state="SP", unique_id=None, city="sao paulo"):
    return {"customer_id": customer_id, "customer_unique_id": unique_id or f"u-{customer_id}",
            "customer_zip_code": "01037", "customer_city": city, "customer_state": state}


def seller(seller_id, state="SP", city="campinas"):
    return {"seller_id": seller_id, "seller_zip_code": "13000", "seller_city": city, "seller_state": state}


def product(product_id, category="beleza_saude", weight=500):
    return {"product_id": product_id, "product_category_name": category, "product_weight_g": money(weight),
            "product_length_cm": money(10), "product_height_cm": money(10), "product_width_cm": money(10)}
