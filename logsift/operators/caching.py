"""What a shared cache in front of the site would have served.

A copy of a URL is kept for a fixed time after it was fetched.  Whether a line fetches
anew depends on the fetch before it, so a URL's lines must be walked in order.
They are first summed up by second, which bounds a busy URL's rows by the log's time span, and
then stream through a task in order, of which it holds one batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TTLS = (60, 3600, 86400)
FETCHES = "ttl_seconds bigint, requests bigint, bytes bigint, fetches bigint, fetched_bytes bigint"


def _fetches(ttls: Sequence[int]):
    """Counts fetches over batches of (url, second, requests, bytes, first_bytes) in order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        url, expires = None, [0] * len(ttls)
        sums = np.zeros((len(ttls), 4), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            urls = batch.column(0)
            second, requests, size, first_size = (batch.column(i).to_numpy() for i in range(1, 5))
            changed = pc.not_equal(urls[1:], urls[:-1]).to_numpy(zero_copy_only=False)
            page = np.concatenate([[0], np.cumsum(changed)])
            start = int(second.min())
            # Pages lie so far apart in time that no copy outlasts its own page.
            at = page * (int(second.max()) - start + max(ttls) + 1) + second - start
            carried = urls[0].as_py() == url
            for i, ttl in enumerate(ttls):
                following = np.searchsorted(at, at + ttl).tolist()
                row = int(np.searchsorted(at, expires[i] - start)) if carried else 0
                fetched = []
                while row < len(at):
                    fetched.append(row)
                    row = following[row]
                if fetched:
                    expires[i] = int(second[fetched[-1]]) + ttl
                sums[i] += (requests.sum(), size.sum(), len(fetched), first_size[fetched].sum())
            url = urls[-1].as_py()
        yield pa.RecordBatch.from_arrays(
            [pa.array(ttls, pa.int64()), *[pa.array(column) for column in sums.T.copy()]],
            names=["ttl_seconds", "requests", "bytes", "fetches", "fetched_bytes"],
        )

    return count


def cache_savings(requests: DataFrame, ttls: Sequence[int] = TTLS) -> DataFrame:
    """Requests and bytes that a cache keeping copies for each of ``ttls`` seconds would have saved.

    Successful GET requests count.  ``requests`` has url, method, code, instant, bytes, and
    file_name and line_no, which order the lines of one second.  The cache has room for everything.
    """
    size = F.coalesce("bytes", F.lit(0))
    seconds = (
        requests.where("method = 'GET' AND code = '200' AND url IS NOT NULL")
        .select("url", F.unix_seconds("instant").alias("second"), "file_name", "line_no", size.alias("size"))
        .groupBy("url", "second")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("size").alias("bytes"),
            F.min(F.struct("file_name", "line_no", "size"))["size"].alias("first_bytes"),
        )
    )
    parts = seconds.repartition("url").sortWithinPartitions("url", "second").mapInArrow(_fetches(ttls), FETCHES)
    times = requests.sparkSession.createDataFrame([(ttl,) for ttl in ttls], "ttl_seconds bigint")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return (
        times.join(parts, "ttl_seconds", "left")
        .groupBy("ttl_seconds")
        .agg(
            total("requests").alias("requests"),
            total("bytes").alias("bytes"),
            (total("requests") - total("fetches")).alias("saved_requests"),
            (total("bytes") - total("fetched_bytes")).alias("saved_bytes"),
        )
    )
