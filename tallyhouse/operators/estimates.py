"""Query plan statistics and comparisons. These call the JVM because PySpark only exposes plans as printed text."""

from pyspark.sql import DataFrame


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's input files."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's estimate of the rows' size is within `spark.sql.autoBroadcastJoinThreshold`."""
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def same_result(left: DataFrame, right: DataFrame) -> bool:
    """Like `sameSemantics`, but compare optimized plans, ignoring aliases, unused columns and redundant casts."""
    return (
        left._jdf.queryExecution()
        .optimizedPlan()
        .sameResult(right._jdf.queryExecution().optimizedPlan())
    )
