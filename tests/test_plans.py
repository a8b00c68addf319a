"""Physical plan checks: the shapes that keep the jobs scalable."""

from conftest import data_root
from tickboard.operators.mutations import KEY, existing_keys, insert_ignore, newest_rows, newest_rows_approx
from tickboard.plans import prices
from tickboard.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_prices_prunes_before_shuffle(spark):
    root = data_root("sf0.001")
    plan = prices.latest_prices_job(spark, root)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(code), StringContains(code,IRR)]" in plan
    assert "BroadcastHashJoin" in plan


def test_retention_has_no_single_partition_exchange(spark):
    root = data_root("sf0.001")
    plan = _plan(newest_rows(read_table(spark, root, "quote_ticks")))
    assert "SinglePartition" not in plan
    assert "Exchange" not in plan


def test_time_filters_reach_the_scan(spark):
    ticks = read_table(spark, data_root("sf0.001"), "quote_ticks")
    keys = ticks.select(*KEY).orderBy("last_update").limit(5)
    for df in [existing_keys(ticks, keys), newest_rows(ticks), newest_rows_approx(ticks)]:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
        assert any("GreaterThan" in line and "(last_update," in line for line in pushed)


def test_reading_an_insert_looks_up_no_keys(spark):
    ticks = read_table(spark, data_root("sf0.001"), "quote_ticks")
    offered = ticks.limit(5).selectExpr("*", "'a' AS file_name", "1 AS pos")
    plan = _plan(insert_ignore(ticks, offered))
    assert "Join" not in plan and plan.count("Scan parquet") == 2
