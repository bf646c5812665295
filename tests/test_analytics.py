"""Approximate queries against exact answers, identity resolution against brute force."""

import pytest
from pyspark.sql import functions as F

from atelier import jobs
from atelier.plans.identities import connected_records


def test_approx_distinct_customers_within_two_percent(spark, small_dir):
    from atelier.sources import Sources, split_rejects, stage_orders

    good, _ = split_rejects(stage_orders(Sources(spark, small_dir)))
    exact = {
        r["p"]: r["n"]
        for r in good.groupBy(F.date_format("order_created_date", "yyyy-MM").alias("p"))
        .agg(F.count_distinct("customer_name", "customer_email").alias("n"))
        .collect()
    }
    approx = {r["report_period"]: r["customers"] for r in jobs.approx_distinct_customers_per_month(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    for period, n in exact.items():
        assert abs(approx[period] - n) <= 0.02 * n


def brute_force_people(records, links):
    parent = {r: r for r in records}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for rec, link in links:
        by_link.setdefault(link, []).append(rec)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for r in records:
        groups.setdefault(find(r), []).append(r)
    return {r: min(g) for g in groups.values() for r in g}


def test_identity_components_match_union_find(spark):
    # made-up records: a chain linked through alternating e-mails and names, plus loners
    records = [("shop_orders", i) for i in range(1, 13)] + [("wide_orders", i) for i in range(1, 6)]
    links = [(("shop_orders", i), f"e:{i // 2}") for i in range(1, 13)]
    links += [(("shop_orders", i), f"n:{(i + 1) // 2}") for i in range(1, 9)]
    links += [(("wide_orders", 3), "e:2"), (("wide_orders", 4), "e:99"), (("wide_orders", 5), "e:99")]
    rec_df = spark.createDataFrame(records, "source string, customer_id long")
    edge_df = spark.createDataFrame([(s, c, link) for (s, c), link in links], "source string, customer_id long, link string")
    got = {
        (r["source"], r["customer_id"]): (r["person_source"], r["person_customer_id"])
        for r in connected_records(rec_df, edge_df).collect()
    }
    assert got == brute_force_people(records, links)


def test_identity_resolution_covers_every_record(spark, tiny_dir):
    out = jobs.resolve_customer_identities(spark, tiny_dir)
    assert out.count() == out.select("source", "customer_id").distinct().count()
    # every person is represented by one of its own records
    persons = out.select("person_source", "person_customer_id").distinct()
    own = out.where((F.col("source") == F.col("person_source")) & (F.col("customer_id") == F.col("person_customer_id")))
    assert own.count() == persons.count()


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_prediction_beats_the_type_median(spark, sf):
    import os

    from atelier.plans.prediction import CANDIDATES, fit, labelled, mae, predict, predict_completion_days

    wh = jobs.loaded_warehouse(spark, os.path.join(os.environ["TEST_DATA_DIR"], sf))
    lines = jobs.lines_of(wh)
    data = labelled(lines)
    train = data.where(F.col("order_created_date") < F.lit("2024-07-01"))
    held = data.where(F.col("order_created_date") >= F.lit("2024-07-01"))
    baseline = mae(predict(fit(train, CANDIDATES["type"]), held))
    ours = mae(predict_completion_days(lines))
    assert ours <= baseline + 1e-9
