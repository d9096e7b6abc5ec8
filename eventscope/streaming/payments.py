"""Live payments: each one is joined with its order, whichever of the two arrives first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventscope.functions.time import to_instant, whole_seconds
from eventscope.plans.orders import PAY

MATCHED, UNKNOWN_ORDER = "matched", "unknown_order"


def match_payments(events: DataFrame, orders: DataFrame, wait: int | str = "1 hour",
                   delay: int | str = "1 hour") -> DataFrame:
    """One row per payment of the stream ``events``, with buyer and amount from the stream ``orders``.

    A payment and its order match if their times are at most ``wait`` apart.  A payment
    whose order has not come by the end of the wait is returned as ``'unknown_order'``.
    ``delay`` is how late rows may arrive; later ones are dropped.  Rows delivered again
    count once.  State is forgotten when wait and delay are over.
    """
    wait_s, delay = whole_seconds(wait), f"{whole_seconds(delay)} seconds"
    paid = (events.withColumn("_paid", to_instant("epoch_seconds")).withWatermark("_paid", delay)
            .where(F.col("event_type") == PAY)
            .dropDuplicatesWithinWatermark(["seq"])
            .select("seq", "order_id", F.col("epoch_seconds").alias("pay_seconds"), "_paid"))
    placed = (orders.withColumn("_placed", to_instant("placed_seconds")).withWatermark("_placed", delay)
              .dropDuplicatesWithinWatermark(["order_id"])
              .select(F.col("order_id").alias("_order"), "user_id", "amount_cents", "_placed"))
    near = F.expr(f"order_id = _order AND _placed >= _paid - INTERVAL {wait_s} SECONDS"
                  f" AND _placed <= _paid + INTERVAL {wait_s} SECONDS")
    return paid.join(placed, near, "left_outer").select(
        "seq", "order_id", "pay_seconds",
        F.when(F.col("_order").isNotNull(), MATCHED).otherwise(UNKNOWN_ORDER).alias("status"),
        "user_id", "amount_cents")


PAYMENT_MATCH_SQL = """
SELECT DISTINCT e.seq, e.order_id, e.epoch_seconds AS pay_seconds,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order' ELSE 'matched' END AS status, o.user_id, o.amount_cents
FROM order_events e LEFT JOIN shop_orders o USING (order_id) WHERE event_type = 'pay'
"""
