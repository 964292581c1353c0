"""Freshness checks and load lag metrics for the source tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import EPOCH, MICROS_PER_SECOND, micros
from tallyhouse.operators.frames import named_columns, create_small_df, union_all
from tallyhouse.operators.quantiles import (
    group_by_shard,
    estimate_quantiles,
    quantile_sketch_sql,
)
from tallyhouse.sources.schema import LOOKBACK, Sources, SourceTable

FRESHNESS_REPORT = "reports.source_freshness"

LAG_QUANTILES = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}


def freshness(sources: Sources, as_of: datetime) -> DataFrame:
    """Return the age of each table's latest load at `as_of`, rated `pass`, `warn` or `error` by its thresholds.

    `as_of` must be timezone-aware. An empty table is treated as never loaded and gets the status `error`.
    """

    def check_table(table: SourceTable) -> DataFrame:
        age_sql = f"({micros(as_of - EPOCH)} - unix_micros(max(_loaded_at)))"
        warn_after, fail_after = map(micros, table.freshness)
        return sources[table].selectExpr(
            f"'{table.name}' as table_name",
            "max(_loaded_at) as max_loaded_at",
            f"floor({age_sql} / {MICROS_PER_SECOND}) as age_seconds",
            f"if({age_sql} <= {warn_after}, 'pass', if({age_sql} <= {fail_after}, 'warn', 'error')) as status",
        )

    return union_all(map(check_table, sources))


def estimate_load_lag(sources: Sources) -> DataFrame:
    """Estimate each table's update-to-load lag quantiles in seconds, and count rows whose lag exceeds the lookback."""
    lag_sql = f"(unix_micros(_loaded_at) - unix_micros(updated_at)) / {MICROS_PER_SECOND} as seconds"
    lags = union_all(
        df.selectExpr(f"'{table.name}' as table_name", lag_sql)
        for table, df in sources.items()
    )
    aggregates = named_columns(
        seen="count(*)",
        late=f"count_if(seconds > {LOOKBACK.total_seconds()})",
        sketch=quantile_sketch_sql("seconds"),
    )
    zero_counts = [(table.name, 0, 0) for table in sources]
    shards = union_all(
        [
            group_by_shard(lags, "table_name").agg(*aggregates),
            create_small_df(
                lags.sparkSession,
                zero_counts,
                "table_name string, seen bigint, late bigint",
            ),
        ]
    )
    return estimate_quantiles(
        shards,
        "table_name",
        LAG_QUANTILES,
        row_count="sum(seen)",
        rows_over_3_days="sum(late)",
    )
