"""The most-ordered category where some products have no type."""

from datetime import date
from decimal import Decimal

import pytest

from atelier.plans.report import customer_report, order_lines, top_category


@pytest.mark.parametrize(
    ("types", "expected"),
    [([None, None, "toys"], None), ([None, "toys", "toys"], "toys"), ([None, "toys"], None), (["b", "a"], "a"), (["", "", "a"], ""), ([None], None)],
)
def test_missing_types_count_alike_in_report_and_ranking(spark, types, expected):
    day = date(2024, 5, 2)
    fact = spark.createDataFrame(
        [(i, 1, 1, day, None, "created") for i in range(len(types))],
        "product_id long, craftsman_id long, customer_id long, order_created_date date, order_completion_date date, order_status string",
    )
    products = spark.createDataFrame([(i, Decimal(5), t) for i, t in enumerate(types)], "product_id long, product_price decimal(15,2), product_type string")
    customers = spark.createDataFrame(
        [(1, "n", "a", day, "e")], "customer_id long, customer_name string, customer_address string, customer_birthday date, customer_email string"
    )
    assert [r.top_product_category for r in customer_report(fact, products, customers).collect()] == [expected]
    assert [r.top_product_category for r in top_category(order_lines(fact, products)).collect()] == [expected]
