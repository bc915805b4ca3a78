"""Payment type and tipping analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cabstand.functions.columns import percent


def compute_payment_mix(facts: DataFrame) -> DataFrame:
    """Aggregate daily trips, revenue and tips by vendor and payment type, including unknown vendors and types."""
    trip_count = count("*")
    vendor_day_window = Window.partitionBy("stat_date", "vendor_id")
    return (
        facts.withColumnRenamed("pickup_date", "stat_date")
        .groupBy("stat_date", "vendor_id", "payment_type")
        .agg(
            trip_count.alias("trip_count"),
            percent(trip_count, F.sum(trip_count).over(vendor_day_window)).alias(
                "share_pct"
            ),
            count_if(col("tip_amount") > 0).alias("tipped_trips"),
            F.sum("total_amount").alias("total_revenue"),
            percent(F.sum("tip_amount"), F.sum("fare_amount")).alias("avg_tip_pct"),
        )
    )
