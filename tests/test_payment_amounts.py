"""Payment amounts are checked without holding a task's whole input in memory."""

from __future__ import annotations

from pyspark.sql import functions as F

from clearbook.operators.sales import payment_amount_check
from clearbook.operators.settlement import latest_delivery
from clearbook.sources.schemas import SETTLEMENT_LINES


def test_no_task_sorts_or_sums_its_input_before_the_shuffle(spark):
    rows = spark.range(4)
    settlements = rows.select(*(F.col("id").cast("string").try_cast(f.dataType).alias(f.name)
                                for f in SETTLEMENT_LINES))
    orders = rows.withColumnRenamed("id", "order_id")
    lines = orders.withColumn("amount_total", F.col("order_id").cast("decimal(18,2)"))
    plan = (payment_amount_check(latest_delivery(settlements), orders, lines)
            ._jdf.queryExecution().executedPlan().toString())
    assert "WindowGroupLimit" not in plan
    below_sum = plan[plan.index("partial_sum("):].split("\n")[1]
    assert "Exchange hashpartitioning(order_id" in below_sum
