"""Which orders are likely to arrive late, judged by what is known at their purchase."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.temporal import day_difference
from emporium.plans.marketplace import distinct_orders

FEATURES = ("promised_days", "promised", "distance", "located", "lines", "freight", "same_state")
DELIVERED, ESTIMATE = "order_delivered_customer_date", "order_estimated_delivery_date"


def order_features(orders: DataFrame, shipped: DataFrame) -> DataFrame:
    """Each order with FEATURES, all known at its purchase, and ``is_late``, NULL until it is delivered.

    ``shipped`` holds items with their distance, as ``shipped_items`` returns
    them.  What is missing counts as 0, and ``promised`` and ``located`` say so.
    """
    ways = shipped.groupBy("order_id").agg(
        F.max("distance").alias("distance"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("freight_value").alias("freight"),
        F.avg((F.col("seller_state") == F.col("customer_state")).cast("double")).alias("same_state"),
    )
    promised = day_difference(ESTIMATE, "order_purchase_timestamp")
    known = distinct_orders(orders).join(ways, "order_id", "left").withColumns(
        {"promised_days": promised, "promised": promised.isNotNull(), "located": F.col("distance").isNotNull()}
    )
    return known.select(
        "order_id", "order_purchase_timestamp", DELIVERED, ESTIMATE,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
        (day_difference(DELIVERED, ESTIMATE) > 0).alias("is_late"),
    )


def known_outcomes(orders: DataFrame, cutoff: str) -> DataFrame:
    """Orders that were due and delivered before ``cutoff``.

    Orders due later are left out: of these, only early arrivals would be known.
    """
    end = F.lit(cutoff).cast("timestamp")
    return orders.where((F.col(DELIVERED) < end) & (F.col(ESTIMATE) < end) & (F.col("order_purchase_timestamp") < end))


class LateDeliveryModel:
    """A logistic regression of late arrival on FEATURES, which can be stored and used again."""

    def __init__(self, fitted: PipelineModel):
        self.fitted = fitted

    @classmethod
    def learn(cls, outcomes: DataFrame) -> LateDeliveryModel:
        """Learn from orders with ``is_late``.

        One order of either outcome is added, with all features 0, so that the
        model is defined for any input, also for none.
        """
        rows = outcomes.select(*FEATURES, F.col("is_late").cast("double").alias("label"))
        neutral = [(*[0.0] * len(FEATURES), label) for label in (0.0, 1.0)]
        rows = rows.unionByName(rows.sparkSession.createDataFrame(neutral, rows.schema))
        steps = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(regParam=1e-4, maxIter=100, probabilityCol="probabilities"),
        ]
        return cls(Pipeline(stages=steps).fit(rows))

    def save(self, path: str) -> None:
        self.fitted.save(path)

    @classmethod
    def load(cls, path: str) -> LateDeliveryModel:
        return cls(PipelineModel.load(path))

    def score(self, orders: DataFrame) -> DataFrame:
        """(order_id, late_probability, is_late).

        Rounded to six places: sums over partitions may differ in their last digits.
        """
        late = F.round(vector_to_array("probabilities")[1], 6)
        return self.fitted.transform(orders).select("order_id", late.alias("late_probability"), "is_late")
