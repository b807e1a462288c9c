"""Tests for the CLI. All URLs and passwords in these configs are dummy values."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import assert_matches_sql, write_table
from tillhouse.cli import main
from tillhouse.operators.validation import Require, QuarantineUnless, Unique
from tillhouse.plans.refresh import WAREHOUSE_REFRESH_SQL, DailyLoad
from tillhouse.retail.outages import OUTAGE_LOST_UNITS_SQL
from tillhouse.settings import Settings
from tillhouse.storage.lake import Lake


@pytest.fixture
def command(spark, odd, root, tmp_path):
    config_path = tmp_path / "tillhouse.toml"
    config_path.write_text(f'root = "{root}"\n[source]\nfolder = "{odd}"\n')

    def run(*args):
        main(
            [*args, "--config", str(config_path), "--output", str(tmp_path / "result")]
        )
        return spark.read.parquet(str(tmp_path / "result"))

    return run


def test_refresh(command, odd):
    assert_matches_sql(command("refresh", "2021-05-08"), odd, WAREHOUSE_REFRESH_SQL)


def test_refresh_single_layer(command):
    args = ["refresh", "2021-05-08", "--tables", "dim_stores", "--layers"]
    with pytest.raises(SystemExit, match="no finished snapshot"):
        command(*args, "gold")
    assert {row.layer for row in command(*args, "bronze").collect()} == {"bronze"}


def test_snapshot_writing_report_requires_run_date(command):
    with pytest.raises(SystemExit, match="run_date"):
        command("report", "orders_quarantine")


def test_backfill(spark, command, root):
    command("backfill", "2021-05-08", "2021-05-10")
    assert Lake(spark, root).silver.dates("out_of_stock") == [
        date(2021, 5, 8),
        date(2021, 5, 9),
    ]


def test_report_with_parameter(command):
    with pytest.raises(SystemExit, match="no parameter size"):
        command("report", "top_actors_by_rentals", "--set", "size=3")
    assert command("report", "top_actors_by_rentals", "--set", "count=3").count() == 3


def test_report_reads_silver_snapshot(spark, command, odd, root):
    DailyLoad.at(spark, odd, root).run(date(2021, 5, 8), ["facts_orders"])
    result_df = command("report", "outage_lost_units", "--silver", "2021-05-08")
    assert_matches_sql(result_df, odd, OUTAGE_LOST_UNITS_SQL)


def test_merge(command, export):
    assert (
        command(
            "merge", "orders", export(order_lines=[(1, 1, *[None] * 6)] * 2)
        ).count()
        == 1
    )


def test_migrate(spark, command, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/old/2021-08-05/orders")
    assert (
        command("migrate", f"{tmp_path}/old", "silver", "orders").first().row_count == 3
    )


def test_stream(command, tmp_path):
    write_table(
        tmp_path / "inbox" / "products" / "a.parquet", "products", [(1, *[None] * 6)]
    )
    assert command("stream", "products_upsert", f"{tmp_path}/inbox").count() == 1


def test_settings_read_passwords_from_environment(spark, tmp_path, monkeypatch):
    config_path = tmp_path / "tillhouse.toml"
    config_path.write_text("""
        root = "hdfs:///lake"
        source = { url = "jdbc:postgresql://db.example/shop", password_env = "SHOP_PASSWORD" }
        warehouse = { url = "jdbc:postgresql://dw.example/dw", connections = 32 }
        rules.orders = { priced = "unit_price >= 0", keyed = { unique = ["order_id"] } }
        rules.stores = { no_id = { quarantine_unless = "store_id > 0" } }

        [stock_service]
        base_url = "https://stock.example"
        username = "loader"
        password_env = "SHOP_PASSWORD"
        per_store = false
        connections = 3
        """)
    with pytest.raises(LookupError, match="SHOP_PASSWORD"):
        Settings.load(config_path)
    monkeypatch.setenv("SHOP_PASSWORD", "made-up-secret")
    settings = Settings.load(config_path)
    feed = settings.feed(spark).feed
    assert settings.source.password == feed.client.password == "made-up-secret"
    assert (settings.warehouse.connections, feed.connections, feed.stores) == (
        32,
        3,
        None,
    )
    assert settings.rules == {
        "orders": [
            Require("priced", "unit_price >= 0"),
            Unique("keyed", ("order_id",)),
        ],
        "stores": [QuarantineUnless("no_id", "store_id > 0")],
    }
    assert "made-up-secret" not in repr(settings) + repr(feed)
