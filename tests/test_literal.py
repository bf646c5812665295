"""The original refresh statement, computed without copying orders."""

from pyspark.sql import functions as F

from atelier import jobs
from atelier import schemas as S
from atelier.functions import money, platform_fee
from atelier.plans.literal import repeated_measures
from atelier.plans.report import customer_report, monthly_measures


def test_orders_repeated_per_mart_row_are_counted_not_copied(spark, tiny_dir):
    wh = jobs.loaded_warehouse(spark, tiny_dir, "repeated")
    lines = jobs.lines_of(wh)
    mart = lines.where("customer_id % 3 != 0").select("customer_id")
    copies = mart.select("customer_id", F.lit(1).alias("_copy"))
    copied = monthly_measures(lines.join(copies, "customer_id", "left"))
    counted = repeated_measures(lines, mart)
    columns = [c for c in copied.columns if c in S.REPORT_COLUMNS]
    assert sorted(map(str, counted.select(*columns).collect())) == sorted(map(str, copied.select(*columns).collect()))
    assert {r.customer_id % 3 != 0 for r in counted.where("known").collect()} == {True}


def test_known_customers_repeat_a_row_and_new_ones_have_all(spark, tiny_dir):
    cutoffs = [jobs.END_2023, jobs.END_2025]
    first, last = (jobs.warehouse_by_batch(spark, tiny_dir, c, "expected") for c in (cutoffs[:1], cutoffs))
    before, after = (customer_report(wh.fact(), wh.products(), wh.customers(), ties="all") for wh in (first, last))
    had = {r.customer_id: r["count"] for r in before.groupBy("customer_id").count().collect()}
    times = F.coalesce("count", F.lit(1))
    total = money(F.col("total_spent") * times.cast("decimal(15,0)"))
    scaled = {c: F.col(c) * times for c in S.REPORT_COLUMNS if c.startswith("count_order")}
    scaled |= {"total_spent": total, "platform_earnings": platform_fee(total)}
    possible = after.join(before.groupBy("customer_id").count(), "customer_id", "left").withColumns(scaled).select(*S.REPORT_COLUMNS).collect()

    mart = jobs.refresh_mart_literal(spark, tiny_dir).select(*S.REPORT_COLUMNS).collect()
    assert set(mart) <= set(possible)
    new = lambda rows: sorted(str(r) for r in rows if r.customer_id not in had)
    assert new(mart) == new(possible) != []
    assert {i: sum(r.customer_id == i for r in mart) for i in had} == had
