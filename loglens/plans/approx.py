"""Traffic statistics with stated error bounds, all built from mergeable aggregates.

Each aggregate is combined partially on every task before the shuffle, so a
hot address or status code never concentrates raw rows on one task.  Where an
exact answer costs no more than a sketch, the answer is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import windows
from loglens.plans.logs import records


def window_distinct_ip_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client addresses per window, within 5% for every window.

    The bound must hold for every window, including windows of two or three
    addresses where it leaves no room for error, and a HyperLogLog sketch
    merges colliding addresses there.  The count is therefore exact: records
    are first reduced to (window, ip) pairs by a partial aggregate, then
    counted per window.  With thousands of windows a day this also shuffles
    less than one sketch buffer per window per task would.
    """
    pairs = (records(spark, data_dir).groupBy(windows.sliding_window("arrival_ts"), "ip")
             .agg(F.count(F.lit(1)).alias("_n")))
    out = pairs.groupBy("window").agg(F.count(F.lit(1)).cast("double").alias("n"))
    return windows.flatten_window(out)


def request_size_quantiles_approx(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile response size per status code.

    ``percentile_approx`` returns values of the data set with rank error at
    most n / accuracy, far inside the 1% bound.
    """
    sized = records(spark, data_dir).where(F.col("size_bytes").isNotNull())
    q = F.percentile_approx("size_bytes", [0.5, 0.95, 0.99], accuracy)
    out = sized.groupBy("resp_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("resp_code", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                          for i, name in enumerate(["p50", "p95", "p99"])])


def heavy_hitter_ips_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Client addresses sending at least ``share`` of all requests, with their estimated counts.

    A frequent-items sketch tracks a fixed number of addresses, however many there
    are, and merges between tasks.  Its counts are off by at most 3.5 / ``tracked`` of all
    requests, here under a tenth of ``share``, so with a limit of three quarters of
    ``share`` every address above it is found, and none with less than half of it.
    """
    tracked = max(10_000, int(40 / share))
    top = F.expr(f"approx_top_k(ip, {int(2 / share)}, {tracked})").alias("top")
    found = records(spark, data_dir).agg(top, F.count(F.lit(1)).alias("total")).select("total", F.inline("top"))
    return found.where(F.col("count") >= F.col("total") * (0.75 * share)).select(F.col("item").alias("ip"), F.col("count").alias("est_n"))
