"""How much a query has to read."""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import DataFrame


class Scan(NamedTuple):
    """What a query returned and read, and how long it ran."""

    result_rows: int
    rows_scanned: int
    files_scanned: int
    bytes_scanned: int
    seconds: float


def files_read(query: DataFrame) -> dict[str, int]:
    """Path and size of each file that the query's plan reads.

    They are taken from the scans of the physical plan, after filters on partition
    columns have left out folders.
    """
    leaves, files = query._jdf.queryExecution().sparkPlan().collectLeaves(), {}
    for at in range(leaves.size()):
        if leaves.apply(at).getClass().getSimpleName() != "FileSourceScanExec":
            continue
        partitions = leaves.apply(at).selectedPartitions().filePartitionIterator()
        while partitions.hasNext():
            own = partitions.next().files()
            while own.hasNext():
                status = own.next()
                files[status.getPath().toString()] = status.getLen()
    return files


def measure(query: DataFrame) -> Scan:
    """Run ``query`` to its end, without keeping its rows, and report what it read.

    ``rows_scanned`` counts all rows stored in the files that it reads.
    """
    files = files_read(query)
    stored = query.sparkSession.read.parquet(*files).count() if files else 0
    start = time.perf_counter()
    query.write.format("noop").mode("overwrite").save()
    seconds = time.perf_counter() - start
    # counted by itself: once a session has observed a query, forests trained in it can't be sent to tasks
    return Scan(query.count(), stored, len(files), sum(files.values()), seconds)
