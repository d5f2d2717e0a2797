"""Runnable jobs: each takes a SparkSession and the folder holding the landed tables.

Every job reads the whole input tables it needs and returns a DataFrame. Jobs that
write (Bronze, Silver and Gold loads, exports) create a fresh warehouse folder under the
session's shared checkpoint folder, write there and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from pricelake import session
from pricelake.operators import analytics as A
from pricelake.operators import candles
from pricelake.operators import gold as G
from pricelake.operators import price_checks as PC
from pricelake.operators import quality as Q
from pricelake.operators import run_log
from pricelake.operators import silver as S
from pricelake.operators import quote_history as QH
from pricelake.operators import quotes as QT
from pricelake.operators import stats as ST
from pricelake.operators.backfill import bar_observations
from pricelake.operators.versions import price_versions as price_version_spans
from pricelake.plans import load as L
from pricelake.plans import refresh as R
from pricelake.plans import stages as PS
from pricelake.plans.cleanup import clean_warehouse, layers_of
from pricelake.plans.warehouse import DAILY_BRONZE, TABLES, Warehouse
from pricelake.schemas import PRICE, SILVER
from pricelake.sources import snapshots as SN
from pricelake.sources.tables import read_bars, read_table, table_path

# Default run clock of the reports: the end of the landed data's span.
DEFAULT_AS_OF = dt.datetime(2026, 12, 1, 0, 0, 0)


def _prep(spark: SparkSession) -> SparkSession:
    return session.prepare(spark)


def _bronze(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_prices")


def _silver(spark, tables_dir) -> DataFrame:
    return S.silver_clean(_bronze(spark, tables_dir))


def _star(spark, tables_dir):
    return (
        read_table(spark, tables_dir, "dim_commodity"),
        read_table(spark, tables_dir, "dim_time"),
        read_table(spark, tables_dir, "fact_commodity_price"),
    )


def _history(spark, tables_dir) -> DataFrame:
    return G.gold_history(*_star(spark, tables_dir))


def _seeded_warehouse(spark, tables_dir, label: str) -> Warehouse:
    """A new warehouse whose Gold starts from the landed star (read in place, not copied)."""
    seeds = {t: table_path(tables_dir, t) for t in ("dim_commodity", "dim_time", "fact_commodity_price")}
    wh = Warehouse(spark, session.new_run_dir(spark, label), seeds)
    wh.setup()
    return wh


def _as_of(as_of):
    return L.as_timestamp(as_of if as_of is not None else DEFAULT_AS_OF)


# ---- Silver ---------------------------------------------------------------------------


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean all Bronze rows into Silver, append them to the Silver table and return it."""
    _prep(spark)
    wh = Warehouse(spark, session.new_run_dir(spark, "silver"))
    wh.setup()
    L.append_silver(wh, _bronze(spark, tables_dir), as_of=DEFAULT_AS_OF)
    return wh.table("silver_commodity_prices").select(*S.SILVER_COLUMNS)


def silver_clean_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store Silver with the change restarting in every landed file (one landing at a time)."""
    _prep(spark)
    return session.stored(S.silver_clean_per_landing(_bronze(spark, tables_dir)), "silver_per_landing")


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every Bronze row that cleaning drops, with its raw text and the first rule it fails."""
    _prep(spark)
    stored = session.stored(S.quarantine_rows(_bronze(spark, tables_dir)), "silver_rejects")
    return stored.select("ingest_seq", "reason")


def name_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw commodity spelling with its normalised name and row count, to expose variants."""
    _prep(spark)
    return S.name_spellings(_bronze(spark, tables_dir))


def dedupe_natural_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver without repeats: the first arrival of each (commodity, timestamp)."""
    _prep(spark)
    return S.dedupe_first_arrival(_silver(spark, tables_dir))


def restrict_to_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose commodity is an instrument of the catalog."""
    _prep(spark)
    return S.restrict_to_catalog(_silver(spark, tables_dir), read_table(spark, tables_dir, "commodity_catalog"))


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows that arrived after a newer observation of the same name."""
    _prep(spark)
    return S.late_rows(S.cleaned_rows(_bronze(spark, tables_dir)))


def silver_gaps(spark: SparkSession, tables_dir: str, min_gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Feed outages: neighbouring Silver times of a commodity more than ``min_gap`` apart."""
    _prep(spark)
    return S.silver_gaps(S.cleaned_rows(_bronze(spark, tables_dir)), min_gap)


def silver_bar_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Silver price beside the market bar of its time, to expose wrong or stale prices."""
    _prep(spark)
    bars, catalog = read_table(spark, tables_dir, "price_bars"), _catalog(spark, tables_dir)
    return PC.silver_bar_check(S.cleaned_rows(_bronze(spark, tables_dir)), bars, catalog)


def price_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices that later rows restated but Gold ignores, since its load keeps the first one."""
    _prep(spark)
    return PC.price_corrections(S.cleaned_rows(_bronze(spark, tables_dir)), _history(spark, tables_dir))


def price_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each observed price with the span in which it was the latest known."""
    _prep(spark)
    return price_version_spans(session.stored(S.cleaned_rows(_bronze(spark, tables_dir)), "cleaned"))


def group_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned name with its catalog group, or 'Other'."""
    _prep(spark)
    names = S.cleaned_rows(_bronze(spark, tables_dir)).select("commodity_name").distinct()
    catalog = read_table(spark, tables_dir, "commodity_catalog")
    groups = catalog.groupBy("commodity_name").agg(F.max("commodity_group").alias("commodity_group"))
    return names.join(groups, "commodity_name", "left").select(
        "commodity_name", F.coalesce("commodity_group", F.lit("Other")).alias("commodity_group")
    )


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each commodity's Silver prices, exact count."""
    _prep(spark)
    return A.approx_price_quantiles(S.cleaned_rows(_bronze(spark, tables_dir)))


# ---- Bronze and Silver checks ---------------------------------------------------------


def layer_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the Bronze and Silver layers."""
    _prep(spark)
    bronze = _bronze(spark, tables_dir)
    return Q.layer_row_count(bronze, S.cleaned_rows(bronze))


def bronze_rows_by_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per raw commodity name (null is a group)."""
    _prep(spark)
    return Q.bronze_rows_by_commodity(_bronze(spark, tables_dir))


def bronze_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest parsable market time per raw commodity name."""
    _prep(spark)
    return Q.bronze_time_range(_bronze(spark, tables_dir))


def bronze_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze observations seen more than once: same raw name, market time and raw source."""
    _prep(spark)
    return Q.bronze_duplicates(_bronze(spark, tables_dir))


def bronze_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze without repeats by raw name, market time and raw source, keeping the first arrival."""
    _prep(spark)
    return Q.bronze_dedupe(_bronze(spark, tables_dir))


def silver_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(commodity, timestamp) pairs that occur in two or more Silver rows, with the group size."""
    _prep(spark)
    return Q.silver_duplicates(S.cleaned_rows(_bronze(spark, tables_dir)))


def top_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 largest Silver duplicate groups, numbered."""
    _prep(spark)
    return Q.top_duplicates(S.cleaned_rows(_bronze(spark, tables_dir)))


def silver_latest_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest market time per commodity in Silver."""
    _prep(spark)
    return Q.silver_latest_ts(S.cleaned_rows(_bronze(spark, tables_dir)))


def required_field_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with any field that Silver requires missing (null)."""
    _prep(spark)
    return Q.required_field_nulls(_bronze(spark, tables_dir))


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of landed snapshot files: rows, landings, lateness and name-pattern check."""
    _prep(spark)
    return Q.landed_files(_bronze(spark, tables_dir))


def warehouse_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of Bronze, Silver and the three Gold tables in one labelled list."""
    _prep(spark)
    bronze = _bronze(spark, tables_dir)
    dim_c, dim_t, fact = _star(spark, tables_dir)
    return Q.warehouse_row_counts(bronze, S.cleaned_rows(bronze), fact, dim_c, dim_t)


def validation_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """All warehouse checks as one (check, subject, value) table; it reports and never fails."""
    _prep(spark)
    bronze = _bronze(spark, tables_dir)
    dim_c, dim_t, fact = _star(spark, tables_dir)
    return Q.validation_report(
        bronze, S.cleaned_rows(bronze), dim_c, dim_t, fact, G.gold_history(dim_c, dim_t, fact), _as_of(as_of)
    )


# ---- Gold checks ----------------------------------------------------------------------


def fact_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose commodity or time is missing from its dimension."""
    _prep(spark)
    return Q.fact_orphans(*_star(spark, tables_dir))


def gold_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the three Gold tables, labelled with their names."""
    _prep(spark)
    return Q.gold_row_counts(*_star(spark, tables_dir))


def gold_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the Gold constraints that Parquet does not enforce, per check."""
    _prep(spark)
    return Q.gold_constraint_audit(*_star(spark, tables_dir))


def freshness_hours(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Whole hours since each commodity's latest Gold price, stalest first."""
    _prep(spark)
    return Q.freshness_hours(_history(spark, tables_dir), _as_of(as_of))


def catalog_without_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog instruments that have bars but no Gold price yet, with the time of their last bar."""
    _prep(spark)
    bars = read_table(spark, tables_dir, "price_bars")
    return Q.catalog_without_gold(_catalog(spark, tables_dir), bars, *_star(spark, tables_dir))


# ---- Gold loads -----------------------------------------------------------------------


def new_commodities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver commodity names the Gold commodity dimension does not hold yet."""
    _prep(spark)
    return G.new_commodities(S.cleaned_rows(_bronze(spark, tables_dir)), read_table(spark, tables_dir, "dim_commodity"))


def new_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver market times the Gold time dimension does not hold yet, with calendar parts."""
    _prep(spark)
    return G.new_times(S.cleaned_rows(_bronze(spark, tables_dir)), read_table(spark, tables_dir, "dim_time"))


def new_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts an incremental Gold load would add, with their first-arrived price."""
    _prep(spark)
    return G.new_facts(S.cleaned_rows(_bronze(spark, tables_dir)), *_star(spark, tables_dir))


def gold_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append Silver, extend the landed star from it, and return the resolvable history."""
    _prep(spark)
    wh = _seeded_warehouse(spark, tables_dir, "gold-load")
    L.append_silver(wh, _bronze(spark, tables_dir), as_of=DEFAULT_AS_OF)
    L.extend_gold(wh, wh.table("silver_commodity_prices"))
    return G.gold_history(wh.table("dim_commodity"), wh.table("dim_time"), wh.table("fact_commodity_price"))


def daily_price_mart(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Load Gold, then store the daily table behind price dashboards and return it."""
    return session.stored(A.daily_price_mart(gold_incremental_load(spark, tables_dir), days), "daily_price_mart")


def warehouse_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a warehouse, clean it, and tell for each landed row which layers still hold it."""
    _prep(spark)
    wh, landed = Warehouse(spark, session.new_run_dir(spark, "cleanup"), layout=DAILY_BRONZE), _bronze(spark, tables_dir)
    wh.setup()
    L.land_bronze(wh, landed, DEFAULT_AS_OF)
    L.append_silver(wh, landed, as_of=DEFAULT_AS_OF)
    clean_warehouse(wh, landed, _catalog(spark, tables_dir))
    return layers_of(landed, wh)


def gold_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extend the landed star with the whole history of market bars and return its history."""
    _prep(spark)
    wh = _seeded_warehouse(spark, tables_dir, "gold-backfill")
    bars = read_table(spark, tables_dir, "price_bars")
    L.extend_gold(wh, bar_observations(bars, _catalog(spark, tables_dir)).checkpoint())
    return G.gold_history(wh.table("dim_commodity"), wh.table("dim_time"), wh.table("fact_commodity_price"))


def gold_full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the star from Silver alone into a fresh warehouse and return its history."""
    _prep(spark)
    wh = Warehouse(spark, session.new_run_dir(spark, "gold-rebuild"))
    wh.setup()
    L.rebuild_gold(wh, S.cleaned_rows(_bronze(spark, tables_dir)))
    return G.gold_history(wh.table("dim_commodity"), wh.table("dim_time"), wh.table("fact_commodity_price"))


def gold_snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the Gold snapshot CSV and return the numbered snapshot rows."""
    _prep(spark)
    history = _history(spark, tables_dir)
    out = session.new_run_dir(spark, "gold-snapshot")
    L.export_gold_snapshot(history, f"{out}/gold_fact_snapshot")
    return A.gold_snapshot(history)


def warehouse_tables_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the warehouse tables in a fresh folder and count the rows that each starts with.

    The landed tables are the warehouse's starting Gold, read in place. Declaring the tables
    again changes nothing.
    """
    _prep(spark)
    wh = _seeded_warehouse(spark, tables_dir, "tables")
    rows = Q.labelled_counts({name: wh.table(name) for name in TABLES}, "table_name", "rows_count")
    return wh.setup().join(rows, "table_name")


# ---- Gold analytics -------------------------------------------------------------------


def gold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold star denormalised into (commodity, time, price) rows."""
    _prep(spark)
    return _history(spark, tables_dir)


def latest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest Gold price of each commodity, numbered by name."""
    _prep(spark)
    return A.latest_price(_history(spark, tables_dir))


def latest_price_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest Gold price of each commodity, dearest first."""
    _prep(spark)
    return A.latest_price_ranking(_history(spark, tables_dir))


def watchlist_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest Gold price of each watchlist commodity, with its place in the list."""
    _prep(spark)
    return A.watchlist_latest(_history(spark, tables_dir))


def watchlist_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole Gold history of the watchlist commodities, newest first."""
    _prep(spark)
    return A.watchlist_history(_history(spark, tables_dir))


def group_latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest Gold price per commodity with its catalog group, ranked within the group."""
    _prep(spark)
    return A.group_latest_prices(_history(spark, tables_dir), read_table(spark, tables_dir, "commodity_catalog"))


def group_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price index of each commodity group, whatever its members' price levels."""
    _prep(spark)
    return A.group_price_index(_history(spark, tables_dir), _catalog(spark, tables_dir))


def gold_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold history in time order, numbered."""
    _prep(spark)
    return A.gold_timeline(_history(spark, tables_dir))


def gold_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and first five rows of the time-ordered Gold history."""
    _prep(spark)
    return A.gold_preview(_history(spark, tables_dir))


def price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One time-ordered price series per commodity, for trend charts."""
    _prep(spark)
    return A.price_trend(_history(spark, tables_dir))


def price_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamp by commodity matrix of mean Gold price; gaps stay missing."""
    _prep(spark)
    return A.price_pivot(_history(spark, tables_dir))


def daily_last_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each commodity's last Gold price of every UTC day."""
    _prep(spark)
    return A.daily_last_price(_history(spark, tables_dir))


def daily_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of each commodity's last daily Gold price."""
    _prep(spark)
    return A.daily_price_change(_history(spark, tables_dir))


def price_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of commodities over the timestamps they share."""
    _prep(spark)
    return ST.price_correlation(_history(spark, tables_dir))


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each commodity's Gold prices counted in 20 equal-width bins over its own range."""
    _prep(spark)
    return ST.price_histogram(_history(spark, tables_dir))


def price_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of each commodity's Gold prices on the histogram's count scale."""
    _prep(spark)
    return ST.price_density(_history(spark, tables_dir))


def correlation_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of commodities whose Gold prices move together (strong positive correlation)."""
    _prep(spark)
    session.shared_dir(spark)
    return ST.correlation_clusters(ST.price_correlation(_history(spark, tables_dir)))


# ---- Bars and quotes ------------------------------------------------------------------


def _bars(spark, tables_dir) -> DataFrame:
    return read_bars(spark, tables_dir)


def _catalog(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "commodity_catalog")


def bars_ingest(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each ticker's quote lookback as of a run time: last day of minute bars, last five daily dates."""
    _prep(spark)
    return QT.bars_ingest(_bars(spark, tables_dir), _as_of(as_of))


def price_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly, weekly and monthly candles of each catalog instrument over the whole bar history."""
    _prep(spark)
    return candles.price_candles(read_table(spark, tables_dir, "price_bars"), _catalog(spark, tables_dir))


def ticker_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bars of catalog tickers with the instrument's name."""
    _prep(spark)
    return QT.ticker_lookup(_bars(spark, tables_dir), _catalog(spark, tables_dir))


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog tickers against the bar feed: distinct bar counts per interval, both ways."""
    _prep(spark)
    return Q.catalog_coverage(_catalog(spark, tables_dir), read_table(spark, tables_dir, "price_bars"))


def bars_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars reshaped wide (columns per field and ticker) and back to long rows."""
    _prep(spark)
    return QT.bars_reshaped(_bars(spark, tables_dir))


def quote_snapshot(spark: SparkSession, tables_dir: str, as_of=None, label: str = QT.DEFAULT_LABEL) -> DataFrame:
    """Quote every catalog instrument; land the Bronze snapshot and the report."""
    _prep(spark)
    out = session.new_run_dir(spark, "quotes")
    return R.run_quotes(spark, _bars(spark, tables_dir), _catalog(spark, tables_dir), out, as_of or DEFAULT_AS_OF, label)


def quote_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The printable quote report: renamed columns and the change as signed four-place text."""
    _prep(spark)
    quotes = QT.quote_snapshot(_bars(spark, tables_dir), _catalog(spark, tables_dir), _as_of(as_of))
    return QT.quote_report(quotes)


def watchlist_quotes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Quote report rows of the fixed watchlist, in watchlist order."""
    _prep(spark)
    quotes = QT.quote_snapshot(_bars(spark, tables_dir), _catalog(spark, tables_dir), _as_of(as_of))
    return QT.watchlist_quotes(QT.quote_report(quotes))


# ---- Bronze landing and files ---------------------------------------------------------


def bronze_append(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Append the landed rows to a Bronze table partitioned by batch and return it."""
    _prep(spark)
    wh = Warehouse(spark, session.new_run_dir(spark, "bronze"))
    wh.setup()
    L.land_bronze(wh, _bronze(spark, tables_dir), as_of or DEFAULT_AS_OF)
    return wh.table("bronze_commodity_prices").select(
        "ingest_seq", "batch_id", "commodity_name", "price_usd", "timestamp", "source", "ingested_at"
    )


def bronze_csv_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Bronze as header CSV files and read them back with the declared schema."""
    _prep(spark)
    path = session.new_run_dir(spark, "bronze-csv") + "/bronze_prices"
    cols = ["ingest_seq", "batch_id", "commodity_name", "price_usd", "timestamp", "source"]
    SN.write_csv(_bronze(spark, tables_dir).select(*cols), path)
    return SN.read_bronze_csv(spark, path)


def latest_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest Bronze snapshot file by name, from its latest landing."""
    _prep(spark)
    return SN.latest_snapshot(_bronze(spark, tables_dir))


def end_to_end_refresh(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Quote, land, clean, load, export and validate once over the landed tables."""
    _prep(spark)
    wh = _seeded_warehouse(spark, tables_dir, "refresh")
    out = R.end_to_end_refresh(
        spark, wh, _bars(spark, tables_dir), _catalog(spark, tables_dir), _bronze(spark, tables_dir),
        as_of or DEFAULT_AS_OF,
    )
    return out["history"]


def staged_refresh(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Quote, clean and load in three stages that hand over snapshot files; the rows loaded."""
    _prep(spark)
    wh = _seeded_warehouse(spark, tables_dir, "staged")
    exchange = f"{wh.root}/exchange"
    PS.quote_stage(spark, _bars(spark, tables_dir), _catalog(spark, tables_dir), exchange, as_of)
    PS.clean_stage(spark, exchange)
    return _loaded(spark, PS.load_stage(wh, exchange, as_of)).drop("ingest_seq", "batch_id", "inserted")


def _loaded(spark: SparkSession, rows: DataFrame | None) -> DataFrame:
    """What a load returned; a typed empty table if there was nothing to load."""
    return rows if rows is not None else spark.createDataFrame([], StructType(SILVER.fields + [StructField("gold_price_usd", PRICE), StructField("inserted", BooleanType())]))


def silver_snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every landing's Silver snapshot and load the newest one into the landed star."""
    _prep(spark)
    wh, landed = _seeded_warehouse(spark, tables_dir, "snapshot-load"), _bronze(spark, tables_dir)
    PS.write_landing_snapshots(landed, f"{wh.root}/exchange/silver")
    silver = SN.read_newest_silver(spark, f"{wh.root}/exchange/silver")
    if silver is None:
        return _loaded(spark, None)
    newest = landed.join(SN.latest_snapshot(landed).select("ingest_seq"), "ingest_seq", "left_semi")
    return _loaded(spark, PS.load_snapshots(wh, newest, silver, DEFAULT_AS_OF)).drop("batch_id")


def load_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each landed file brought to Bronze, Silver and Gold, load by load."""
    _prep(spark)
    return run_log.load_run_log(_bronze(spark, tables_dir), *_star(spark, tables_dir))


# Run grid of the quote history: every five minutes over the landed data's span.
HISTORY_START = dt.datetime(2026, 9, 1, 0, 5, 0)
HISTORY_END = dt.datetime(2026, 12, 1, 0, 0, 0)


def quote_history(
    spark: SparkSession, tables_dir: str, start=HISTORY_START, end=HISTORY_END, step_minutes: int = 5
) -> DataFrame:
    """Quotes as a five-minute refresh loop would have produced them over the whole span."""
    _prep(spark)
    return QH.quote_history(_bars(spark, tables_dir), _catalog(spark, tables_dir), start, end, step_minutes)


def price_jumps(spark: SparkSession, tables_dir: str, threshold_pct: float = 5.0) -> DataFrame:
    """Silver rows that moved at least ``threshold_pct`` percent from the previous price."""
    _prep(spark)
    return Q.price_jumps(_silver(spark, tables_dir), threshold_pct)
