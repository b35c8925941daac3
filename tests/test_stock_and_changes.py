"""Order backlog, product classes, review words, addresses and load changes on hand-made rows."""

from builders import item, make_tables, order
from marketlens.operators.addresses import clean_addresses
from marketlens.operators.backlog import order_backlog
from marketlens.operators.changes import load_changes
from marketlens.operators.reviews import review_words
from marketlens.operators.stock_classes import product_abc_classes


def test_an_order_is_in_one_stage_a_day(spark):
    t = make_tables(
        spark,
        purchase_orders=[
            order("a", purchase="2018-01-01 23:00:00", approved="2018-01-02 01:00:00", carrier="2018-01-03 10:00:00", delivered="2018-01-05 10:00:00", estimated="2018-01-04"),
            order("late", status="created", purchase="2018-01-05 10:00:00", estimated="2018-03-01"),
            order("unknown end", purchase="2018-01-01 10:00:00"),
            order("gone", status="canceled", purchase="2017-01-01 10:00:00"),
        ],
    )
    rows = [tuple(r)[1:] for r in order_backlog(t).orderBy("day").collect()]
    assert rows == [(1, 1, 0, 0, 0), (1, 0, 1, 0, 0), (1, 0, 0, 1, 0), (1, 0, 0, 1, 1), (1, 1, 0, 0, 0)]
    assert order_backlog(make_tables(spark)).count() == 0


def test_the_product_that_crosses_a_border_keeps_the_better_class(spark):
    prices = {"p1": 79, "p2": 10, "p3": 6, "p4": 5, "p5": None}
    t = make_tables(spark, purchase_orders=[order("a"), order("a")], order_items=[item("a", n, p, price=x) for n, (p, x) in enumerate(prices.items())])
    rows = [(r.product_id, r.revenue_rank, r.cumulative_pct, r.abc_class) for r in product_abc_classes(t).orderBy("revenue_rank").collect()]
    assert rows == [("p1", 1, 79.0, "A"), ("p2", 2, 89.0, "A"), ("p3", 3, 95.0, "B"), ("p4", 4, 100.0, "C"), ("p5", 5, 100.0, "C")]
    assert product_abc_classes(make_tables(spark)).count() == 0


def test_accents_and_case_make_no_new_word(spark):
    # Made-up reviews.
    texts = [(1, "Ótimo!", None), (5, "otimo", "OTIMO 10x"), (3, None, "\r\n 😀"), (0, "nada", None), (5, "bom", "")]
    t = make_tables(spark, order_reviews=[{"review_score": s, "review_comment_title": a, "review_comment_message": b} for s, a, b in texts])
    rows = {r.word: (r.reviews, r.avg_review_score, round(r.score_gap, 6)) for r in review_words(t).collect()}
    assert rows == {"otimo": (2, 3.0, -0.666667), "x": (1, 5.0, 1.333333), "bom": (1, 5.0, 1.333333)}


def test_cleaning_twice_changes_nothing(spark):
    def customer(key, zip_code, city, state):
        return {"customer_id": key, "customer_unique_id": f"u{key}", "customer_zip_code": zip_code, "customer_city": city, "customer_state": state}

    customers = [customer("1", "1001", "  São   Paulo ", "sp"), customer("2", " 01001", None, " "), customer("3", None, None, "RJ")]
    once = clean_addresses(make_tables(spark, customers=customers))["customers"]
    rows = sorted(map(tuple, once.collect()))
    assert rows == [("1", "u1", "01001", "sao paulo", "SP"), ("2", "u2", "01001", "sao paulo", "SP"), ("3", "u3", None, None, "RJ")]
    again = clean_addresses(make_tables(spark, customers=[r.asDict() for r in once.collect()]))["customers"]
    assert sorted(map(tuple, again.collect())) == rows


def test_swapped_loads_swap_added_and_removed(spark):
    schema = "order_id string, a int, b string"
    older = spark.createDataFrame([("gone", 1, "x"), ("same", None, None), ("same", None, None), ("other", 1, None)], schema)
    newer = spark.createDataFrame([("new", 1, "x"), ("same", None, None), ("other", 2, "y")], schema)
    found = {tuple(r) for r in load_changes(older, newer).collect()}
    assert found == {("gone", "removed", "*"), ("new", "added", "*"), ("other", "changed", "a"), ("other", "changed", "b")}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in load_changes(newer, older).collect()} == {(key, swap[change], column) for key, change, column in found}
