"""The jobs that set up and refresh a whole warehouse, over the smallest landed tables."""

from pricelake.plans import jobs


def test_declared_tables_start_with_the_landed_star(spark, small_tables):
    found = {r["table_name"]: r["rows_count"] for r in jobs.warehouse_tables_setup(spark, small_tables).collect()}
    landed = {t: spark.read.parquet(f"{small_tables}/{t}.parquet").count() for t in ("dim_commodity", "dim_time", "fact_commodity_price")}
    assert found == landed | {"bronze_commodity_prices": 0, "silver_commodity_prices": 0, "silver_rejects": 0}


def test_refresh_adds_the_new_quotes_to_gold(spark, small_tables):
    def pairs(history):
        return {(r["commodity_name"], r["full_timestamp"]) for r in history.collect()}

    loaded = pairs(jobs.gold_incremental_load(spark, small_tables))
    refreshed = pairs(jobs.end_to_end_refresh(spark, small_tables))
    quoted = {r["commodity_name"].lower() for r in jobs.quote_snapshot(spark, small_tables).collect()}
    assert loaded <= refreshed
    assert {name.lower() for name, _ in refreshed - loaded} <= quoted
