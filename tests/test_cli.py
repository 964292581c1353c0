import pytest

from tallyhouse.cli import main
from tallyhouse.sources.schema import ORDERS, RETURNS
from tests.comparing import column_values


@pytest.fixture
def tallyhouse(spark, store, capsys):
    """Provide a CLI runner for the test store that returns the exit code and captured output."""

    def run(*args: str) -> tuple[int, str]:
        exit_code = main(["--store", store.root, "--now", "2024-09-03", *args])
        return exit_code, "".join(capsys.readouterr())

    return run


def test_end_to_end_from_baseline_load_to_scoring(tallyhouse, shop, store, tmp_path):
    shop.open(customers=2)
    for month in range(1, 10):
        shop.sell(month, f"2024-{month:02}-02")
    shop.sell(10, "2024-01-02", customer_id=2)
    shop.deliver(RETURNS, 1, "2024-01-10", refund_amount=4)

    assert tallyhouse("load-baseline", shop.write())[0] == 0
    assert tallyhouse("freshness")[0] == 1
    assert tallyhouse("build")[0] == 0
    assert column_values(store.read("marts.mart_customer_360"), "recency_days") == [
        1,
        245,
    ]
    assert (
        "100.00"
        in tallyhouse(
            "sql",
            "select sum(net_sales) from fct_orders join stg_orders using (order_id)",
        )[1]
    )

    assert tallyhouse("load-deltas", shop.folder)[0] == 0
    assert "outdated" in tallyhouse("drift")[1]
    assert "raw.returns" in tallyhouse("merge")[1]
    assert tallyhouse("build", "--lookback", "365")[0] == 0
    assert "outdated" not in tallyhouse("drift")[1]
    assert "shop_core.fct_orders" in tallyhouse("publish", "--prefix", "shop")[1]
    assert tallyhouse("test", "--select", "dim_*.unique", "raw_returns.*")[0] == 0
    assert (
        "purchased_quantity" in tallyhouse("failures", "*.returns_within_purchased")[1]
    )

    assert (
        "logistic_regression"
        in tallyhouse("train", "--metrics", str(tmp_path / "quality.json"))[1]
    )
    assert "roc_auc" in (tmp_path / "quality.json").read_text()
    assert "2024-08-01" in tallyhouse("backtest")[1]
    assert tallyhouse("score", "--date", "2024-09-01")[0] == 0
    assert column_values(
        store.read("ml.customer_scores").filter("prediction = 1"), "customer_id"
    ) == [1]
    assert "ml.repeat_purchase_model" in tallyhouse("tables")[1]


def test_output_option_writes_all_failing_rows(tallyhouse, spark, shop, tmp_path):
    shop.open()
    for key in range(1, 4):
        shop.sell(key, "2024-01-05")
        shop.add(RETURNS, key, order_item_id=key, return_quantity=2)
    tallyhouse("load-baseline", shop.write())

    tallyhouse(
        "--rows",
        "1",
        "--output",
        str(tmp_path / "failing"),
        "failures",
        "*.returns_within_purchased",
    )
    assert column_values(
        spark.read.parquet(str(tmp_path / "failing")), "order_item_id"
    ) == [1, 2, 3]


def test_rolled_back_batch_exits_nonzero(tallyhouse, shop):
    shop.deliver(ORDERS, 1, currency="USD")
    tallyhouse("load-baseline", shop.write())
    exit_code, output = tallyhouse("load-deltas", shop.folder, "--whole-batches")
    assert exit_code == 1 and "rolled_back" in output


def test_gated_build_reports_blocking_test(tallyhouse, shop, store):
    shop.open()
    shop.sell(1, "2024-01-05")
    shop.add(RETURNS, 1, return_quantity=2)
    tallyhouse("load-baseline", shop.write())

    exit_code, output = tallyhouse("build", "--gated", "--warn-only", "dim_*")
    assert (
        exit_code == 1
        and "int_returns_by_order_item.returns_within_purchased" in output
    )
    assert (
        "core.dim_products" in store.snapshot()
        and "core.fct_orders" not in store.snapshot()
    )


def test_reload_supersedes_previous_table_version(tallyhouse, shop):
    for _ in range(2):
        tallyhouse("load-baseline", shop.write())
    output = tallyhouse("superseded", "--keep", "1")[1]
    assert "raw/orders/v1-" in output and "/v2-" not in output


def test_inspection_commands_succeed_on_empty_store(tallyhouse):
    assert tallyhouse("quarantine")[0] == tallyhouse("tables")[0] == 0
    assert "Sales per day and channel" in tallyhouse("models")[1]


def test_follow_prints_streaming_results(tallyhouse, shop):
    shop.add(RETURNS, 1, refund_amount="12.34")
    exit_code, output = tallyhouse("follow", "return-totals", shop.write())
    assert exit_code == 0 and "12.34" in output


def test_reports_usage_errors(tallyhouse):
    exit_code, output = tallyhouse("train")
    assert exit_code == 2 and "holds no table ml.ml_customer_training_dataset" in output
    with pytest.raises(SystemExit):
        tallyhouse("test", "--select", "no_such_model.*")
