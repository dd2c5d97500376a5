"""Running maximum over the arrival order, without a single-task window.

A window ordered over a whole table would move every row into one task. Here
time is cut into short buckets: a window inside each bucket sees its own rows,
and the maximum of all earlier buckets comes from one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MICROS = 60_000_000


def running_max_before(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = the largest ``value`` among rows strictly earlier in
    ``order`` (null for the first row; nulls in ``value`` are ignored).

    ``order`` must identify rows uniquely and begin with a timestamp column.
    """
    micros = F.unix_micros(F.col(order[0]))
    keyed = df.withColumn("_bucket", F.coalesce(micros - F.pmod(micros, F.lit(BUCKET_MICROS)), F.lit(-2**63)))
    before = (Window.unboundedPreceding, -1)
    buckets = keyed.groupBy("_bucket").agg(F.max(value).alias("_largest"))
    earlier = buckets.select("_bucket", F.max("_largest").over(Window.orderBy("_bucket").rowsBetween(*before))
                             .alias("_earlier"))
    inside = F.max(value).over(Window.partitionBy("_bucket").orderBy(*order).rowsBetween(*before))
    return (keyed.withColumn("_inside", inside).join(earlier, "_bucket")
            .withColumn(out, F.greatest("_inside", "_earlier"))
            .drop("_bucket", "_inside", "_earlier"))
