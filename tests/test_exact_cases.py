"""Ties between money totals, and lists of any length."""

from pyspark.sql import functions as F

from clickpulse.operators.joins import prefix_with_list


def test_a_list_may_have_any_number_of_items(spark):
    items = spark.range(10_001).select(F.format_string("%05d", "id").alias("item"))
    text = prefix_with_list(spark.createDataFrame([("x",)], "t string"), "t", items, "item").first()["text"]
    assert text.startswith("[00000, 00001") and text.endswith("10000] : x")
