"""Steps from one requested URL to the next, as edges of a navigation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.windows import interval_seconds

#: Records of a client are put in order within intervals of this length.
PANE = "1 minute"


def navigation_steps(records: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """How often clients went from one request to another: src_request, dst_request, n.

    Each ``line_id`` counts once.  A client's records are ordered by arrival, equal
    times by ``line_id``; two that follow each other give a step unless the second arrives more than
    ``pause`` later.

    Records are ordered within short intervals, whose first and last records
    are then joined to the neighbouring ones, so a client with much of the
    traffic is spread over as many groups as it was active minutes.
    """
    once = records.select("line_id", "ip", "arrival_ts", "request").dropDuplicates(["line_id"])
    event = F.struct("arrival_ts", "line_id", "request")
    panes = once.select("ip", F.window("arrival_ts", PANE).start.alias("pane"), event.alias("event"))

    inside = Window.partitionBy("ip", "pane").orderBy("event")
    rows = panes.select("ip", "pane", "event", F.lead("event").over(inside).alias("next"),
                        F.first("event").over(inside).alias("first"))
    # The last record of an interval goes on to the first one of the client's next interval.
    ends = rows.where("next IS NULL").select("ip", "event", F.lead("first").over(Window.partitionBy("ip").orderBy("pane")).alias("next"))
    steps = rows.where("next IS NOT NULL").select("event", "next").unionByName(ends.where("next IS NOT NULL").select("event", "next"))
    waited = F.unix_micros("next.arrival_ts") - F.unix_micros("event.arrival_ts")
    return (steps.where(waited <= interval_seconds(pause) * 1_000_000)
            .groupBy(F.col("event.request").alias("src_request"), F.col("next.request").alias("dst_request"))
            .agg(F.count(F.lit(1)).alias("n")))
