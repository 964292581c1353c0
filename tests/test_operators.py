import math
import random
import statistics
from itertools import accumulate
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import (
    count_rows_by_frame,
    named_columns,
    create_small_df,
    with_columns,
)
from tallyhouse.operators.joins import find_hot_keys, lookup_join
from tallyhouse.operators.merge import (
    SchemaChangeError,
    old_and_new_rows,
    latest_per_key,
    upsert_rows,
    require_same_columns,
)
from tallyhouse.operators.quantiles import (
    RANK_ERROR,
    group_by_shard,
    estimate_quantiles,
    exact_medians,
    quantile_sketch_sql,
)
from tallyhouse.operators.running import running_totals
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import materialize
from tests.comparing import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def skewed(distant_spark):
    """Return a skewed DataFrame (1/3 with key 7, 1/6 with one unmatched key, 1/6 null) and its lookup table."""
    key_expr = "case when id % 3 = 0 then 7 when id % 6 = 1 then -1 when id % 6 != 2 then id % 5000 end as key"
    skewed_df = materialize(
        distant_spark.range(30_000).selectExpr(
            "id", key_expr, "xxhash64(id) as payload"
        )
    )
    return skewed_df, materialize(
        distant_spark.range(4_000).selectExpr("id as key", "id * 2 as doubled")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, how):
    skewed_df, lookup_df = skewed
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, "key", how, spread_by="id"),
        skewed_df.join(lookup_df, "key", how),
    )


def test_find_hot_keys_returns_only_skewed_keys(skewed):
    skewed_df, lookup_df = skewed
    assert set(find_hot_keys(skewed_df, "key")) == {7, -1, None}
    assert find_hot_keys(lookup_df, "key") == []


def test_lookup_join_distributes_hot_key_across_partitions(distant_spark, skewed):
    def get_max_partition_fraction(joined_df) -> float:
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("doubled"))
            .collect()
        )
        return max(row[1] for row in partition_stats) / 30_000

    skewed_df, lookup_df = skewed
    distant_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert (
            get_max_partition_fraction(skewed_df.join(lookup_df, "key", "left")) > 1 / 3
        )
        assert (
            get_max_partition_fraction(
                lookup_join(skewed_df, lookup_df, "key", "left", spread_by="id")
            )
            < 1.5 / 8
        )
    finally:
        distant_spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_accumulate_across_partitions_within_group(spark, descending):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    groups = {
        name: [rng.randint(0, 9) for _ in range(size)]
        for name, size in (("a", 900), ("b", 1), (None, 60))
    }
    rows = [
        (name, position, n)
        for name, counts in groups.items()
        for position, n in enumerate(counts)
    ]

    df = create_small_df(session, rows, "name string, position int, n bigint")
    result = rows_of(running_totals(df, ["name"], "position", ["n"], descending))

    step = -1 if descending else 1
    for name, counts in groups.items():
        expected = [
            (running_total, sum(counts)) for running_total in accumulate(counts[::step])
        ][::step]
        assert [row[3:] for row in result if row[0] == name] == expected


def test_medians_are_exact(spark):
    rng = random.Random(3)
    columns = {
        "even": [float(n) for n in range(100)],
        "odd": [None] + [rng.gauss(0, 50) for _ in range(99)],
        "tied": [0.0] * 50 + [5.0] * 50,
        "mostly_zero": [0.0] * 51 + [9.0] * 49,
        "missing": [None] * 100,
    }
    df = create_small_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    non_null_values = {
        name: [value for value in values if value is not None]
        for name, values in columns.items()
    }
    assert exact_medians(df, list(columns)) == {
        name: statistics.median(values) if values else None
        for name, values in non_null_values.items()
    }


def test_exact_medians_sorts_only_values_near_median(spark):
    df = spark.range(20_000).selectExpr(
        "id as amount", "-id / 4 as debt", "id % 3 as units"
    )
    with patch(
        "tallyhouse.operators.quantiles.running_totals", wraps=running_totals
    ) as running_totals_spy:
        assert exact_medians(df, df.columns) == {
            "amount": 9_999.5,
            "debt": -2_499.875,
            "units": 1,
        }
    assert running_totals_spy.call_args.args[0].count() < 200


def test_medians_are_exact_for_clustered_extreme_and_non_finite_values(spark):
    columns = {
        "crowded": [1e12 + n for n in range(6)],
        "tiny": [n * 1e-300 for n in range(-2, 4)],
        "distant": [-1e300, -7.001, -7.0, 1e9, 1e9 + 1, 1e300],
        "framed": [-math.inf, 1.0, 2.0, 3.0, math.inf, math.nan],
        "infinite": [1.0, 2.0, 3.0, math.inf, math.nan, math.nan],
        "undefined": [1.0, 2.0, 3.0, math.nan, math.nan, math.nan],
    }
    df = create_small_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    medians = exact_medians(df, list(columns))
    assert math.isnan(medians.pop("undefined"))
    assert medians == {
        name: (values[2] + values[3]) / 2
        for name, values in columns.items()
        if name != "undefined"
    }
    assert exact_medians(df.limit(0), ["tiny"]) == {"tiny": None}


def test_quantiles_of_uneven_shards_are_within_rank_error(spark):
    range_dfs = [
        spark.range(0, 90_000, 1, 2),
        spark.range(90_000, 99_990, 1, 5),
        spark.range(99_990, 100_000, 1, 200),
    ]
    df = (
        range_dfs[0]
        .union(range_dfs[1])
        .union(range_dfs[2])
        .selectExpr("'all' as name", "id")
    )
    quantiles = {"low": 0.01, "middle": 0.5, "high": 0.95}

    shard_sketches = group_by_shard(df, "name").agg(
        *named_columns(seen="count(*)", sketch=quantile_sketch_sql("id"))
    )
    [(_, row_count, *estimates)] = estimate_quantiles(
        shard_sketches, "name", quantiles, seen="sum(seen)"
    ).collect()
    assert row_count == 100_000
    assert [estimate / row_count for estimate in estimates] == pytest.approx(
        list(quantiles.values()), abs=RANK_ERROR
    )


def test_upsert_applies_latest_version_per_key(spark):
    target_df = create_small_df(
        spark, [(1, "kept", 0), (2, "old", 0)], "id int, text string, version int"
    )
    source_df = create_small_df(
        spark,
        [(2, "new", 5), (2, "stale", 4), (3, None, 6), (3, None, 6)],
        target_df.schema,
    )
    changes_df = latest_per_key(source_df, ["id"], "version")

    assert rows_of(upsert_rows(target_df, changes_df, ["id"])) == [
        (1, "kept", 0),
        (2, "new", 5),
        (3, None, 6),
    ]
    assert rows_of(old_and_new_rows(target_df, changes_df, ["id"])) == [
        (2, "new", 5),
        (2, "old", 0),
        (3, None, 6),
    ]


def test_schema_change_error_lists_all_mismatched_columns(spark):
    stored_schema = StructType.fromDDL(
        "id bigint not null, units int, margin decimal(14,2)"
    )
    require_same_columns(
        "facts",
        stored_schema,
        StructType.fromDDL("margin decimal(14,2), units int, id bigint"),
    )
    with pytest.raises(
        SchemaChangeError, match="units was int and is string"
    ) as exc_info:
        require_same_columns(
            "facts",
            stored_schema,
            StructType.fromDDL("id bigint, units string, coupon string"),
        )
    assert exc_info.value.columns == ["units", "margin", "coupon"]


def test_dataframe_helpers(spark):
    swapped_df = with_columns(
        create_small_df(spark, [(1, 2)], "a int, b int"), c="a + b", a="b", b="a"
    )
    assert swapped_df.first().asDict() == {"a": 2, "b": 1, "c": 3}
    assert count_rows_by_frame(
        some=spark.range(3), none=swapped_df.filter("false")
    ).first().asDict() == {"some": 3, "none": 0}


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
