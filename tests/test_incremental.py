"""The daily mart under deliveries, and raw tables split by their constraints."""

import os
from collections import Counter, defaultdict

import pytest

from builders import customer, item, make_tables, order, payment, product, review, seller
from marketlens.operators.marts import category_daily_orders
from marketlens.operators.quality import FOREIGN_KEYS, PRIMARY_KEYS, constraint_violations
from marketlens.plans import category_mart
from marketlens.plans.category_mart import CategoryMart
from marketlens.plans.quarantine import clean_tables, judged_rows, quarantine_invalid_rows
from marketlens.sources.tables import read_tables

JAN_1, JAN_2, JAN_3 = "2018-01-01 10:00:00", "2018-01-02 10:00:00", "2018-01-03 10:00:00"


def _tables(spark, *orders):
    items = [item("a", price=10), item("b", price=20), item("b", 2, "p2", price=5), item("c", price=40), item("d", price=80)]
    return make_tables(spark, purchase_orders=list(orders), order_items=[*items, items[0]], products=[product("p1"), product("p2", "moveis")])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_deliveries_change_only_their_days(spark, scratch):
    mart = CategoryMart(spark, scratch)
    assert mart.read().count() == 0
    first = [order("a", "created", JAN_1), order("b", "created", JAN_2), order("b", "created", JAN_2), order("c", "created", JAN_3)]
    assert mart.receive("first", _tables(spark, *first))
    assert _rows(mart.read()) == _rows(category_daily_orders(_tables(spark, *first)))
    before = mart._store.folders("mart")

    # b turns out canceled, so its day has no rows left; d is new on the day of c.
    second = [order("b", "canceled", JAN_2), order("d", "created", JAN_3)]
    assert mart.receive("second", _tables(spark, *second))
    newest = _rows(category_daily_orders(_tables(spark, first[0], first[3], *second)))
    assert _rows(mart.read()) == newest and {str(r[0]) for r in newest} == {"2018-01-01", "2018-01-03"}
    after = mart._store.folders("mart")
    assert after["2018-01-01"] == before["2018-01-01"] and after["2018-01-03"] != before["2018-01-03"]

    # Names received before change nothing, even where newer versions of the orders came since.
    for name, orders in (("first", first), ("second", second)):
        assert not mart.receive(name, _tables(spark, *orders))
    assert mart._store.folders("mart") == after and _rows(CategoryMart(spark, scratch).read()) == newest


def test_orders_that_move_to_another_day_or_to_none(spark, scratch):
    mart = CategoryMart(spark, scratch)
    mart.receive("1", _tables(spark, order("a", purchase=JAN_1), order("c", purchase=JAN_1), order("d", purchase=None)))
    mart.receive("2", _tables(spark, order("a", purchase=JAN_2), order("c", purchase=None), order("d", purchase=JAN_3)))
    assert _rows(mart.read()) == _rows(category_daily_orders(_tables(spark, order("a", purchase=JAN_2), order("d", purchase=JAN_3))))


def test_a_delivery_that_stops_midway_shows_nothing_and_can_be_repeated(spark, scratch, monkeypatch):
    mart, tables = CategoryMart(spark, scratch), _tables(spark, order("a", purchase=JAN_1))
    mart.receive("1", tables)
    before = _rows(mart.read())
    second = _tables(spark, order("a", "canceled", JAN_1), order("b", purchase=JAN_1))

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(category_mart, "category_daily_orders", stopped)
        with pytest.raises(RuntimeError):
            mart.receive("2", second)
    assert _rows(mart.read()) == before
    assert mart.receive("2", second)
    assert _rows(mart.read()) == _rows(category_daily_orders(_tables(spark, order("b", purchase=JAN_1))))


def _outcomes(t):
    """The outcome of every stored row, one table after the other, in plain Python."""
    clean, found = {}, Counter()
    for name, key in PRIMARY_KEYS.items():
        rows = Counter(tuple(r) for r in t.table(name).collect())
        columns = t.table(name).columns
        value = lambda row, c: row[columns.index(c)]
        same_key = defaultdict(int)
        for row in rows:
            same_key[tuple(value(row, c) for c in key)] += 1
        kept = []
        for row, n in rows.items():
            found[name, "copy"] += n - 1
            ids = tuple(value(row, c) for c in key)
            references = [(value(row, column), clean[target, target_key]) for table, column, target, target_key in FOREIGN_KEYS if table == name]
            if None in ids:
                outcome = "null_key"
            elif same_key[ids] > 1:
                outcome = "duplicate_key"
            elif name == "customers" and value(row, "customer_unique_id") is None:
                outcome = "missing_value"
            elif name == "order_reviews" and value(row, "review_score") is not None and not 1 <= value(row, "review_score") <= 5:
                outcome = "bad_value"
            elif any(v is not None and v not in known for v, known in references):
                outcome = "unknown_reference"
            else:
                outcome = "clean"
                kept.append(row)
            found[name, outcome] += 1
        for c in columns:
            clean[name, c] = {value(row, c) for row in kept}
    return {k: n for k, n in found.items() if n}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_outcomes_equal_a_plain_version(spark, data_root, scratch, folder):
    t = read_tables(spark, os.path.join(data_root, folder))
    found = {(r.table_name, r.outcome): r.row_count for r in quarantine_invalid_rows(t, scratch).collect()}
    assert found == _outcomes(t)
    for name in PRIMARY_KEYS:
        assert Counter(tuple(r)[1:-1] for r in judged_rows(t, scratch, name).collect()) == Counter(tuple(r) for r in t.table(name).collect())
    assert {r.violations for r in constraint_violations(clean_tables(t, scratch)).collect()} == {0}


def test_a_rejected_order_takes_its_rows_with_it(spark, scratch, monkeypatch):
    monkeypatch.setattr("marketlens.plans.quarantine.RUN", 3)
    t = make_tables(
        spark, customers=[customer("c-good"), {**customer("c-bad"), "customer_unique_id": None}], sellers=[seller("s1")], products=[product("p1")],
        purchase_orders=[*[order("good")] * 11, order("bad"), order("twice", "shipped", customer_id="c-good"), order("twice", customer_id="c-good")],
        order_items=[item("good"), item("bad"), item("twice"), item("good", 2, "gone"), item(None)],
        order_payments=[payment("good", 1), payment("bad", 1)], order_reviews=[review("good", 5), review("good", 6), review("bad", 5)],
    )
    found = {(r.table_name, r.outcome): r.row_count for r in quarantine_invalid_rows(t, scratch).collect()}
    assert found == _outcomes(t)
    assert found["purchase_orders", "copy"] == 10 and found["purchase_orders", "duplicate_key"] == 2
    assert found["order_items", "unknown_reference"] == 3 and found["order_payments", "unknown_reference"] == 1
    reasons = {(r.order_id, r.outcome) for r in judged_rows(t, scratch, "order_reviews").collect()}
    assert reasons == {("good", "clean"), ("good", "bad_value"), ("bad", "unknown_reference")}


def test_empty_tables_have_no_outcomes(spark, scratch):
    assert quarantine_invalid_rows(make_tables(spark), scratch).count() == 0
