"""When the server-error rate of a URL changed for good, and between which levels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions import clf


def _cost(lines: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Minus twice the log-likelihood of stretches under one rate each."""
    good = lines - errors
    part = lambda n: n * np.log(np.where(n > 0, n / lines, 1.0))
    return -2 * (part(errors) + part(good))


def level_starts(lines: np.ndarray, errors: np.ndarray, penalty: float) -> list[int]:
    """Where the stretches of a series begin whose cost, with a penalty for each further one, is least.

    The best cut of each beginning of the series follows from shorter ones.  A cut that is
    worse than no cut by now can never win later, since joining stretches saves no cost, and is dropped;
    so a series takes little longer than its number of levels times its length.
    """
    total, failed = np.append(0, np.cumsum(lines)), np.append(0, np.cumsum(errors))
    best, cut = np.full(len(total), -penalty), np.zeros(len(total), int)
    open_cuts = np.array([0])
    for end in range(1, len(total)):
        cost = best[open_cuts] + _cost(total[end] - total[open_cuts], failed[end] - failed[open_cuts])
        at = int(cost.argmin())
        best[end], cut[end] = cost[at] + penalty, open_cuts[at]
        open_cuts = np.append(open_cuts[cost <= best[end] + 1e-6], end)
    starts, end = [], len(total) - 1
    while end:
        end = cut[end]
        starts.append(int(end))
    return starts[::-1]


def error_rate_shifts(requests: DataFrame, min_errors: int = 10, weight: float = 3.0) -> DataFrame:
    """(url, start_hour, requests, server_errors, error_rate): the levels of each URL's error rate.

    URLs with fewer than ``min_errors`` server errors are left out.  A further level has to explain the
    series better by ``weight`` times the logarithm of the URL's lines.  A URL's series has a row for
    each UTC hour with lines, however many there are.
    """
    hour = F.floor(F.unix_seconds("instant") / 3600).cast("long")
    hourly = requests.where("url is not null").groupBy("url", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), clf.count_if(clf.is_server_error()).alias("server_errors")
    )

    def levels(series: pd.DataFrame) -> pd.DataFrame:
        if series["server_errors"].sum() < min_errors:
            return series.iloc[:0]
        series = series.sort_values("hour", ignore_index=True)
        lines, errors = series["requests"].to_numpy(float), series["server_errors"].to_numpy(float)
        starts = level_starts(lines, errors, weight * np.log(lines.sum()))
        level = np.searchsorted(starts, np.arange(len(series)), side="right")
        return series.groupby(level).agg({"url": "first", "hour": "first", "requests": "sum", "server_errors": "sum"})

    found = hourly.groupBy("url").applyInPandas(levels, "url string, hour long, requests long, server_errors long")
    return found.select(
        "url", F.timestamp_seconds(F.col("hour") * 3600).alias("start_hour"), "requests", "server_errors", (F.col("server_errors") / F.col("requests")).alias("error_rate")
    )
