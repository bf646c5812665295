"""Batches of loads at several cutoffs, and tables written in many steps."""

from pyspark.sql import types as T

from atelier.plans.deliveries import rows_by_cutoff
from atelier.plans.store import TableStore, new_run_dir


def test_each_cutoff_gets_the_rows_that_changed(spark):
    # the bits of the second column say at which of three cutoffs a row is in force
    rows = spark.createDataFrame(
        [("a", 0b011, "old"), ("a", 0b110, "new"), ("a", 0b110, "new"), ("b", 0b101, "same"), ("c", 0b111, None), ("d", 0b100, "late")],
        "key string, _during long, value string",
    )
    got = {(r["key"], r["_load"]): (r["value"], r["_candidates"]) for r in rows_by_cutoff(rows, ["key"], ["value"], 3).collect()}
    assert got == {
        ("a", 0): ("old", 1), ("a", 2): ("new", 1), ("b", 0): ("same", 1), ("b", 2): ("same", 1), ("c", 0): (None, 1), ("d", 2): ("late", 1),
    }


def test_table_written_in_many_steps_is_read_as_one(spark):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("month", T.StringType())])
    store = TableStore(spark, new_run_dir(spark, "steps"))
    parts = []
    for n, month in enumerate(["2024-01", "2024-02", "a:b/c=d [%]"]):
        parts += store.save("steps", spark.createDataFrame([(n, month), (n, "2023-12")], schema), schema, "month")
    whole = store.frame(parts, schema)
    assert sorted(map(tuple, whole.collect())) == sorted([(0, "2024-01"), (1, "2024-02"), (2, "a:b/c=d [%]"), *[(n, "2023-12") for n in range(3)]])
    assert whole._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert [tuple(r) for r in store.frame(parts, schema, only=["2024-02"]).collect()] == [(1, "2024-02")]
    # a table begins without rows, and so without months
    empty = store.save("steps", spark.createDataFrame([], schema), schema)
    assert store.frame(empty + parts, schema).count() == 6
