"""Ready-to-run jobs over a folder holding the raw feed tables.

Each job takes a SparkSession and the folder with `trades.parquet`,
`tickers.parquet` and `exchange_feed.parquet`, and returns a DataFrame.
Jobs that maintain stored tables write them under a fresh folder inside the
cluster's checkpoint directory and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import bars, corrections, exchanges, export, lookups, reports, series, tickers, validate
from tickbars.plans import warehouse
from tickbars.sources import exchange_csv, store, tables, workdir


def _valid_trades(spark: SparkSession, folder: str) -> DataFrame:
    return validate.valid_trades(tables.read_raw_trades(spark, folder))


def bars_1m(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars of the trades allowed to update intraday bars."""
    return bars.bars_1m(_valid_trades(spark, folder))


def bars_1d(spark: SparkSession, folder: str) -> DataFrame:
    """New York daily bars of the trades allowed to update daily bars."""
    return bars.bars_1d(_valid_trades(spark, folder))


def bars_1d_intraday(spark: SparkSession, folder: str) -> DataFrame:
    """New York daily bars rolled up from the one-minute bars."""
    return bars.bars_1d_intraday(_valid_trades(spark, folder))


def bars_1m_consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars under consolidated-tape rules."""
    return bars.bars_1m_consolidated(_valid_trades(spark, folder))


def bars_1d_consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """New York daily bars under consolidated-tape rules."""
    return bars.bars_1d_consolidated(_valid_trades(spark, folder))


# ---------------------------------------------------------------- exports

EXPORT_TICKER = "QXZ"


def export_ticker_bars(spark: SparkSession, folder: str, ticker: str = EXPORT_TICKER) -> DataFrame:
    """One ticker's consolidated one-minute bars in the export format, read from a stored bar table.

    Only the ticker's trades are read to fill that table. Where the bars of
    all tickers are stored already, export from those instead.
    """
    root = workdir.new_run_folder(spark, "export")
    warehouse.store_bars(spark, root, store.AGG1M_CONS, _valid_trades(spark, folder).where(F.col("ticker") == ticker))
    return export.export_bars(warehouse.read_bars(spark, root, store.AGG1M_CONS, tickers=[ticker]))


def export_ticker_daily_bars(spark: SparkSession, folder: str, ticker: str = EXPORT_TICKER) -> DataFrame:
    """One ticker's consolidated daily bars in the export format."""
    return export.export_ticker_bars(bars.bars_1d_consolidated(_valid_trades(spark, folder)), ticker)


def export_all_ticker_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticker's consolidated one-minute bars in the export format, ticker first."""
    return export.export_bars(bars.bars_1m_consolidated(_valid_trades(spark, folder)), with_ticker=True)


def export_live_bars(spark: SparkSession, folder: str, ticker: str = EXPORT_TICKER) -> DataFrame:
    """One ticker's live one-minute bars in the export format."""
    return export.export_ticker_bars(bars.bars_1m(_valid_trades(spark, folder)), ticker)


# ---------------------------------------------------------------- flags and code tables


def trade_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The two stored eligibility flags of every valid trade."""
    return lookups.trade_flags(_valid_trades(spark, folder))


def consolidated_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated-tape eligibility flags of every valid trade."""
    return lookups.consolidated_flags(_valid_trades(spark, folder))


def sql_rule_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Every flag computed in SQL by the rule functions registered by name."""
    return lookups.flags_by_sql(spark, _valid_trades(spark, folder))


def decode_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Venue names of every valid trade's exchange and reporting facility."""
    return lookups.decode_venues(_valid_trades(spark, folder))


def decode_tape(spark: SparkSession, folder: str) -> DataFrame:
    """Tape label of every valid trade."""
    return lookups.decode_tape(_valid_trades(spark, folder))


def decode_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Sale-condition labels of every valid trade."""
    return lookups.decode_conditions(_valid_trades(spark, folder))


def lookup_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Venue attributes of every valid trade from the latest venue reference response."""
    venues = exchanges.venue_table(tables.read_exchange_feed(spark, folder))
    return lookups.lookup_exchange(_valid_trades(spark, folder), venues)


# ---------------------------------------------------------------- trade reports

BACKFILL_CUTOFF = "2024-03-15"


def quarantine_bad_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows that break the format's rules, with the rules they break."""
    return validate.quarantine_trades(tables.read_raw_trades(spark, folder))


def dedupe_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trades with repeated rows removed."""
    return reports.dedupe_trades(_valid_trades(spark, folder))


def late_trade_report(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trades delivered in a file dated differently from their trade date."""
    return reports.late_trade_report(_valid_trades(spark, folder))


def venue_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily prints, volume and volume share per venue."""
    return reports.venue_daily_volume(_valid_trades(spark, folder))


def condition_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each sale-condition code occurs, with its exclusion sets."""
    return reports.condition_usage(_valid_trades(spark, folder))


def plan_backfill(spark: SparkSession, folder: str, cutoff: str = BACKFILL_CUTOFF) -> DataFrame:
    """Daily trade files to load up to the cutoff, newest first."""
    files = tables.read_raw_trades(spark, folder).select(F.col("source_file").alias("path"))
    return reports.plan_backfill(files, cutoff)


# ---------------------------------------------------------------- ticker snapshots

AS_OF_DATE = "2024-02-29"


def _stored_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return validate.conform_snapshots(tables.read_raw_tickers(spark, folder))


def quarantine_bad_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows whose file name or numbers break the table's rules."""
    return validate.quarantine_snapshots(tables.read_raw_tickers(spark, folder))


def ticker_snapshot_latest(spark: SparkSession, folder: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """Each ticker's attributes from its latest snapshot on or before the as-of date."""
    return tickers.snapshot_as_of(_stored_tickers(spark, folder), as_of)


def ticker_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes of each ticker that changed from one snapshot to its next."""
    return tickers.ticker_changes(_stored_tickers(spark, folder))


def ticker_listing_spans(spark: SparkSession, folder: str) -> DataFrame:
    """First and last snapshot date per ticker and the snapshot days it missed."""
    return tickers.ticker_listing_spans(_stored_tickers(spark, folder))


def daily_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Daily close valued by the latest weighted shares outstanding."""
    daily = bars.bars_1d(_valid_trades(spark, folder))
    return tickers.daily_market_cap(daily, _stored_tickers(spark, folder))


# ---------------------------------------------------------------- venue reference feed


def flatten_exchange_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every venue record of every saved reference response."""
    return exchanges.flatten_feed(tables.read_exchange_feed(spark, folder))


def exchange_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Venue ids shared by several records of one response."""
    return exchanges.exchange_id_conflicts(tables.read_exchange_feed(spark, folder))


def exchange_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of the venue table from each saved response to the next."""
    return exchanges.exchange_changes(tables.read_exchange_feed(spark, folder))


def load_exchange_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The venue lookup table of the latest response, written to CSV and read back."""
    venues = exchanges.venue_table(tables.read_exchange_feed(spark, folder))
    path = workdir.new_run_folder(spark, "exchanges") + "/exchanges.csv"
    exchange_csv.write_exchanges_csv(venues, path)
    return exchange_csv.read_exchanges_csv(spark, path)


# ---------------------------------------------------------------- stored warehouse

SCAN_TICKERS = ["QXZ", "ZVQ"]
SCAN_START_NS = 1_704_205_800_000_000_000  # 2024-01-02T14:30:00Z
SCAN_END_NS = 1_704_402_000_000_000_000  # 2024-01-04T21:00:00Z
RELOAD_FILE = "2024-01-05.csv.zst"
UPSERT_STORED_THROUGH = "2024-02-15"


def rebuild_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate every stored table from the raw trades and tickers; returns each table's row count."""
    root = workdir.new_run_folder(spark, "warehouse")
    raw_trades, raw_tickers = tables.read_raw_trades(spark, folder), tables.read_raw_tickers(spark, folder)
    return warehouse.rebuild_warehouse(spark, raw_trades, raw_tickers, root)


def ingest_trade_files(spark: SparkSession, folder: str, cutoff: str = BACKFILL_CUTOFF) -> DataFrame:
    """Load the daily trade files up to the cutoff, newest first; returns the stored trades."""
    root = workdir.new_run_folder(spark, "ingest")
    warehouse.ingest_trade_files(spark, tables.read_raw_trades(spark, folder), root, cutoff)
    return warehouse.read_trades(spark, root)


def ingest_ticker_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily ticker snapshot files; returns the stored ticker rows."""
    root = workdir.new_run_folder(spark, "tickers")
    warehouse.load_ticker_snapshots(spark, tables.read_raw_tickers(spark, folder), root)
    return warehouse.read_tickers(spark, root)


def reload_trade_day(spark: SparkSession, folder: str, source_file: str = RELOAD_FILE) -> DataFrame:
    """Load every file, then one file again; the stored trades hold each row once."""
    root = workdir.new_run_folder(spark, "reload")
    raw = tables.read_raw_trades(spark, folder)
    warehouse.ingest_trade_files(spark, raw, root)
    warehouse.reload_trade_file(spark, raw, root, source_file)
    return warehouse.read_trades(spark, root)


def scan_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trades of two tickers in a time range, reading only the days it covers."""
    root = workdir.new_run_folder(spark, "scan-trades")
    raw = tables.read_raw_trades(spark, folder)
    store.write_table(spark, store.TRADES, warehouse.stored_trade_rows(raw, "all"), store.table_path(root, store.TRADES), "replace")
    return warehouse.scan_trades(spark, root, SCAN_TICKERS, SCAN_START_NS, SCAN_END_NS)


def scan_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stored minute bars of two tickers in a time range, reading only the months it covers."""
    root = workdir.new_run_folder(spark, "scan-bars")
    warehouse.store_bars(spark, root, store.AGG1M, _valid_trades(spark, folder))
    return warehouse.scan_bars(spark, root, SCAN_TICKERS, SCAN_START_NS, SCAN_END_NS)


def merge_partial_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Minute bars computed per delivering file, then merged exactly."""
    per_file = bars.partial_bars(bars.intraday_trades(_valid_trades(spark, folder)), bars.MINUTE, by=["source_file"])
    return bars.finish_bars(bars.merge_partials(per_file.drop("source_file")))


def upsert_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the minute bars of later files into a stored minute-bar table, twice; returns the table."""
    root = workdir.new_run_folder(spark, "upsert")
    valid = _valid_trades(spark, folder)
    early = reports.file_date() <= F.to_date(F.lit(UPSERT_STORED_THROUGH))
    warehouse.store_bars(spark, root, store.AGG1M, valid.where(early), "initial")
    batch = valid.where(~early)
    load_id = f"files after {UPSERT_STORED_THROUGH}"
    warehouse.upsert_bars(spark, root, store.AGG1M, batch, load_id)
    warehouse.upsert_bars(spark, root, store.AGG1M, batch, load_id)
    return warehouse.read_bars(spark, root, store.AGG1M)


def compact_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load files one by one with their partial bars, compact every table, and return the minute bars."""
    root = workdir.new_run_folder(spark, "compact")
    by_file = [store.AGG1M, store.AGG1D_INTRA]
    warehouse.ingest_trade_files(spark, tables.read_raw_trades(spark, folder), root, bar_tables=by_file)
    for name in store.BAR_TABLES:
        if name not in by_file:
            warehouse.store_bars(spark, root, name, warehouse.read_trades(spark, root))
    warehouse.compact_tables(spark, root)
    return warehouse.read_bars(spark, root, store.AGG1M)


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load trades and ticker snapshots file by file, then compact both; returns the files of each partition."""
    root = workdir.new_run_folder(spark, "compact-history")
    warehouse.ingest_trade_files(spark, tables.read_raw_trades(spark, folder), root)
    warehouse.append_ticker_snapshots(spark, tables.read_raw_tickers(spark, folder), root)
    return warehouse.compact_history(spark, root)


def vwap_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """VWAP per ticker, New York day and clock session, with condition-12 print counts."""
    return reports.vwap_by_session(_valid_trades(spark, folder))


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes with a consolidated bar but no live bar, with the reasons their trades were kept out."""
    return reports.bar_gaps(_valid_trades(spark, folder))


def bars_with_reference(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars with the ticker's reference attributes as of each bar's New York day."""
    minute = bars.bars_1m(_valid_trades(spark, folder))
    return tickers.bars_with_reference(minute, _stored_tickers(spark, folder))


def trade_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected prints next to the prints they correct."""
    notices = spark.read.parquet(tables.table_path(folder, "correction_notices"))
    return reports.trade_corrections(_valid_trades(spark, folder), notices)


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The trades that stand after all correction notices, at their original times."""
    notices = spark.read.parquet(tables.table_path(folder, "correction_notices"))
    run = workdir.RunFolder(spark, "corrections")
    return corrections.apply_corrections(_valid_trades(spark, folder), notices, run.store)


def reporting_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How long trades take to reach the consolidated tape, per day, venue and clock."""
    return reports.reporting_delays(_valid_trades(spark, folder))


def running_last_sale(spark: SparkSession, folder: str) -> DataFrame:
    """The last sale price standing after each valid trade."""
    return series.running_last_sale(_valid_trades(spark, folder))


def fill_minute_series(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless regular-session minute series of every ticker and day with a live bar."""
    return series.fill_minute_series(bars.bars_1m(_valid_trades(spark, folder)))


def closing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Official or last price of each ticker and New York day."""
    venues = exchanges.venue_table(tables.read_exchange_feed(spark, folder))
    return series.closing_prices(_valid_trades(spark, folder), _stored_tickers(spark, folder), venues)


def find_bad_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Trades of the live bars whose price is out of line with the trades around them."""
    return series.find_bad_prints(_valid_trades(spark, folder))


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each daily bar as it was known after every delivery that changed it."""
    return bars.bar_revisions(_valid_trades(spark, folder))


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """A daily index over all tickers, weighted by market value."""
    return series.market_index(bars.bars_1d(_valid_trades(spark, folder)), _stored_tickers(spark, folder))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each day's trade and snapshot files brought, and where the two disagree."""
    return reports.delivery_audit(tables.read_raw_trades(spark, folder), tables.read_raw_tickers(spark, folder))
