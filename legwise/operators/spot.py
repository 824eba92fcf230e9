"""The index as of any minute, also where its bar is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwise.functions.timeofday import minute_of_day

TOLERANCE_MINUTES = 5


def latest_spot(moments: DataFrame, clean_spot: DataFrame, tolerance: int = TOLERANCE_MINUTES) -> DataFrame:
    """``moments`` (book_id, trade_date, minute of the day) with ``spot``, the latest known close.

    A close counts in its own minute and for ``tolerance`` minutes after it; later
    ones never do. Moments and closes are merged in order of time, book by book and
    day by day, so no moment is paired with all closes of its day.
    """
    closes = (clean_spot.where(F.col("underlying_close").isNotNull())
              .select("book_id", "trade_date", minute_of_day("bar_minute").alias("minute"), "underlying_close"))
    recent = (Window.partitionBy("book_id", "trade_date").orderBy("minute")
              .rangeBetween(-tolerance, Window.currentRow))
    return (moments.withColumn("_asked", F.lit(True)).unionByName(closes, allowMissingColumns=True)
            .withColumn("spot", F.last("underlying_close", ignorenulls=True).over(recent))
            .where("_asked").select("book_id", "trade_date", "minute", "spot"))
