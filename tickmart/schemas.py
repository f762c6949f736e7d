"""Column lists, table names and constraints of the bar tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Tables of a market data folder, each stored as <root>/<name>.parquet.
PRICE_HISTORY = "price_history"
VENDOR_BARS = "vendor_bars"
LISTINGS = "listings"
LANDING_FILES = "landing_files"
LANDING_LINES = "landing_lines"

# Names the published tables carry in a relational database.
RAW_TABLE_NAME = "raw.stock_prices_raw"
DAILY_MART_NAME = "mart.stock_daily_mart"
MONTHLY_MART_NAME = "mart.stock_monthly_mart"

KEY = ["symbol", "trade_date"]
MONTH_KEY = ["symbol", "month_start"]

BAR_COLUMNS = [
    "symbol",
    "trade_date",
    "company_name",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]

# Limits of the raw table's text columns, in characters (code points).
SYMBOL_MAX_CHARS = 20
COMPANY_MAX_CHARS = 150

# The eight columns a landing CSV must name, in landing order.
LANDING_COLUMNS = ["date", "ticker", "company", "open", "high", "low", "close", "volume"]

# Landing column -> raw column.
LANDING_TO_RAW = {
    "date": "trade_date",
    "ticker": "symbol",
    "company": "company_name",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
}

PRICE_TYPE = DecimalType(15, 4)

RAW_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("trade_date", DateType(), False),
        StructField("symbol", StringType(), False),
        StructField("company_name", StringType(), False),
        StructField("open_price", PRICE_TYPE, False),
        StructField("high_price", PRICE_TYPE, False),
        StructField("low_price", PRICE_TYPE, False),
        StructField("close_price", PRICE_TYPE, False),
        StructField("volume", LongType(), False),
        StructField("ingested_at", TimestampNTZType(), False),
    ]
)

DAILY_MART_COLUMNS = [
    "id",
    "symbol",
    "trade_date",
    "company_name",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "daily_return_pct",
    "ma_7d",
    "ma_30d",
    "volatility_7d",
    "transformed_at",
]

MONTHLY_MART_COLUMNS = [
    "id",
    "month_start",
    "symbol",
    "company_name",
    "avg_close_price",
    "min_close_price",
    "max_close_price",
    "month_open_price",
    "month_close_price",
    "monthly_return_pct",
    "total_volume",
    "trading_days",
    "transformed_at",
]

# Non-nullable columns of each mart; a NULL in one fails a refresh.
DAILY_MART_REQUIRED = [
    "id",
    "symbol",
    "trade_date",
    "company_name",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "transformed_at",
]
MONTHLY_MART_REQUIRED = [c for c in MONTHLY_MART_COLUMNS if c != "monthly_return_pct"]

CHECK_SCHEMA = StructType(
    [
        StructField("check", StringType(), False),
        StructField("observed", LongType(), True),
        StructField("expected", LongType(), True),
        StructField("passed", BooleanType(), True),
    ]
)

TRADING_DAYS_TYPE = IntegerType()
