"""Client-host visits: requests of a host separated by more than a silence gap.

Time is cut into slices no longer than the gap, so all lines of a host within one
slice belong to the same visit.  Lines are summed up per host and slice first,
in every task before the shuffle; only these sums are put in order to find where
visits end.  A host's series thus has a row per half hour of the log's time span,
however many lines it sends, and no task ever holds all lines of a host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import clf
from logsift.session import materialize

GAP_SECONDS = 1800


def _slice(seconds: int) -> Column:
    return F.floor(F.unix_seconds("instant") / seconds).cast("bigint")


def visit_parts(requests: DataFrame, gap_seconds: int = GAP_SECONDS, *more: Column) -> DataFrame:
    """Sums per host, time slice and URL, from which :func:`visits` builds visits.

    Parts of separate loads can be put in one table and need not be merged.
    ``more`` are further aggregates to keep.
    """
    return requests.groupBy("host", _slice(max(1, gap_seconds)).alias("slice"), "url").agg(
        F.min("instant").alias("first"),
        F.max("instant").alias("last"),
        F.count(F.lit(1)).alias("requests"),
        clf.count_if(clf.is_error()).alias("errors"),
        *more,
    )


def visit_starts(parts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """(host, slice, session_start): the visit that each of a host's slices belongs to."""
    slices = parts.groupBy("host", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("host").orderBy("slice")
    silence = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    begun = slices.withColumn("_begins", F.when(silence.isNull() | (silence > gap_seconds), F.col("first")))
    return begun.select("host", "slice", F.last("_begins", ignorenulls=True).over(in_order).alias("session_start"))


def visits(parts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per visit: host, start, end, requests, errors and distinct URLs.

    ``parts`` is read twice and should be a stored table.
    """
    starts = visit_starts(parts, gap_seconds)
    return (
        parts.join(starts, ["host", "slice"])
        .groupBy("host", "session_start", "url")
        .agg(F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
        .groupBy("host", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            F.count("url").alias("urls"),
        )
        .select("host", "session_start", "session_end", "requests", "errors", "urls")
    )


def host_sessions(requests: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Visits of all hosts, see :func:`visits`.

    A visit ends when the host's next line comes more than ``gap_seconds``
    later; lines at the same instant stay together.
    """
    return visits(materialize(requests.sparkSession, visit_parts(requests, gap_seconds)), gap_seconds)


def session_daily_summary(requests: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Visits, distinct visitors, mean requests and mean length per UTC day."""
    without_urls = requests.withColumn("url", F.lit(None).cast("string"))
    length = F.unix_micros("session_end") - F.unix_micros("session_start")
    return host_sessions(without_urls, gap_seconds).groupBy(clf.utc_date("session_start").alias("utc_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("host").alias("hosts"),
        F.avg("requests").alias("mean_requests"),
        F.avg(length / F.lit(1_000_000.0)).alias("mean_seconds"),
    )


def page_transitions(requests: DataFrame, gap_seconds: int = GAP_SECONDS, slice_seconds: int = 60) -> DataFrame:
    """How often one URL was requested directly after another within a visit, and by how many hosts.

    ``requests`` holds every line once, with its file_name; lines without a URL
    do not count.  Lines at the same instant follow their place in the files.
    Neighbours are found within each slice of ``slice_seconds``, then between the
    last line of a slice and the first of the host's next one.
    """
    place = ["instant", "file_name", "line_no"]
    slice_seconds = max(1, min(slice_seconds, gap_seconds))
    lines = requests.where(F.col("url").isNotNull()).select("host", _slice(slice_seconds).alias("slice"), "url", *place)
    within = Window.partitionBy("host", "slice").orderBy(*place)
    steps = lines.select(
        "host",
        "slice",
        "instant",
        F.col("url").alias("from_url"),
        F.lead("url").over(within).alias("to_url"),
        F.lag("url").over(within).isNull().alias("opens"),
    )
    edge = F.when(F.col("opens") | F.col("to_url").isNull(), F.struct("slice", "instant", "opens"))
    counted = materialize(
        requests.sparkSession,
        steps.groupBy("host", "from_url", "to_url", edge.alias("edge")).agg(F.count(F.lit(1)).alias("n")),
    )
    onward = Window.partitionBy("host").orderBy("edge.slice", F.desc("edge.opens"))
    silence = F.unix_seconds(F.lead("edge.instant").over(onward)) - F.unix_seconds("edge.instant")
    between = (
        counted.where("edge IS NOT NULL")
        .select("host", "from_url", "to_url", F.lead("from_url").over(onward).alias("next"), silence.alias("silence"), "n")
        .where(F.col("to_url").isNull() & (F.col("silence") <= gap_seconds))
        .select("host", "from_url", F.col("next").alias("to_url"), "n")
    )
    return (
        counted.where("to_url IS NOT NULL")
        .select("host", "from_url", "to_url", "n")
        .union(between)
        .groupBy("host", "from_url", "to_url")
        .agg(F.sum("n").alias("n"))
        .groupBy("from_url", "to_url")
        .agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("hosts"))
    )
