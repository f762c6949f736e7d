"""Loading landed bars into the raw table: type, validate, deduplicate, append.

The file is the unit of atomicity: one bad row, or a header without the
required names, rejects the whole file while other files still load. Among
accepted files the first row of each (symbol, trade_date) in (path, line_no)
order wins, and keys already stored are skipped even when values differ.

Shuffles: lines meet their file's header on ``path`` (the inventory is small
per file and AQE may broadcast it); the file-level verdict is a grouped
aggregate per path joined back to the lines; first-write-wins is a grouped
``min`` over a struct ordered by (path, line_no). Both aggregate partially
inside each task, so a key landed by many files (an index carried by every
feed), or one very large file, is reduced before the shuffle instead of
piling up in one task. A load orders only the rows of keys not stored yet.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.dates import parse_iso_date
from tickmart.functions.numeric import PRICE
from pyspark.sql.types import DecimalType

from tickmart.session import stored
from tickmart.sources import landing

_WHOLE = DecimalType(38, 18)

TYPED_COLUMNS = ["path", "line_no"] + schemas.BAR_COLUMNS

# The order in which missing values are reported: the date first, as in a
# landed line, then the raw table's other columns.
REQUIRED_ORDER = [
    "trade_date",
    "symbol",
    "company_name",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
]


def parse_price(text: Column) -> Column:
    """A decimal text rounded to 4 places, half away from zero; NULL when
    empty, not a number, or beyond ``decimal(15,4)``.

    Spark's cast from text to a decimal rounds half up (away from zero)
    when the text has more places than the type, in a single step.
    """
    return text.try_cast(PRICE)


def parse_volume(text: Column) -> Column:
    """A number truncated toward zero (``100.9`` gives 100); NULL when empty,
    not a number, or beyond ``bigint``.

    Decimals are cut off as text, since a cast would round them; a number with
    an exponent keeps 18 of them. Plain digits, the usual case, need neither.
    """
    whole = F.regexp_replace(text, r"^(\s*[+-]?)(\d*)\.\d+\s*$", "$10$2")  # group 1, a zero, group 2
    return F.when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("long")).otherwise(whole.try_cast(_WHOLE).try_cast("long"))


def type_fields(parsed: DataFrame) -> DataFrame:
    """Typed raw columns for parsed rows, keeping the parser's counts."""
    return parsed.select(
        "path",
        "line_no",
        F.col("ticker").alias("symbol"),
        parse_iso_date(F.col("date")).alias("trade_date"),
        F.col("company").alias("company_name"),
        parse_price(F.col("open")).alias("open_price"),
        parse_price(F.col("high")).alias("high_price"),
        parse_price(F.col("low")).alias("low_price"),
        parse_price(F.col("close")).alias("close_price"),
        parse_volume(F.col("volume")).alias("volume"),
        "field_count",
        "header_count",
    )


def to_raw_schema(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed rows of every file whose header names all eight columns."""
    parsed = landing.read_landing_csv(files, lines).where("header_complete")
    return type_fields(parsed).select(*TYPED_COLUMNS)


def violations(typed: DataFrame) -> Column:
    """The raw-table rules a typed row breaks, in a fixed order.

    The list is put together only for rows that break one, as nearly none does.
    """
    rules = {"fields": F.col("field_count") != F.col("header_count")}
    rules |= {f"null:{c}": F.col(c).isNull() for c in REQUIRED_ORDER}
    rules |= {
        "length:symbol": F.char_length("symbol") > schemas.SYMBOL_MAX_CHARS,
        "length:company_name": F.char_length("company_name") > schemas.COMPANY_MAX_CHARS,
    }
    broken = F.array_compact(F.array(*[F.when(breaks, F.lit(name)) for name, breaks in rules.items()]))
    return F.when(reduce(or_, rules.values()), broken).otherwise(F.array().cast("array<string>"))


IS_BAD = "size(violations) > 0 as bad"


def typed_with_violations(files: DataFrame, lines: DataFrame) -> DataFrame:
    parsed = landing.read_landing_csv(files, lines).where("header_complete")
    typed = type_fields(parsed)
    return typed.select(*TYPED_COLUMNS, violations(typed).alias("violations"))


def checked_lines(files: DataFrame, lines: DataFrame, columns: list[str] = TYPED_COLUMNS) -> DataFrame:
    """``columns`` of the typed lines and whether they are ``bad``, written once to a work folder.

    A line is bad if it breaks a rule. Filters on that then read finished columns. Left to the optimizer, they
    would move into the join of lines and headers, where the condition splits
    each line again for every field.
    """
    return stored(typed_with_violations(files, lines).selectExpr(*columns, IS_BAD), "checked-lines")


def check_constraints(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per typed line that breaks at least one rule, with the rules."""
    checked = stored(typed_with_violations(files, lines).select("path", "line_no", "violations"), "broken-rules")
    return checked.where(F.size("violations") > 0)


def file_status(files: DataFrame, lines: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Per listed file: verdict, reason, bad rows, first ticker and line count.

    ``reason`` is 'missing columns' when the header lacks a required name,
    else 'bad rows' when any line breaks a rule, else NULL (accepted). The
    per-file figures are one grouped aggregate over the typed lines;
    ``checked`` may pass the lines as ``checked_lines`` wrote them, so they
    are not parsed again.
    """
    listed = landing.listed_files(files).select(
        "path", F.size(landing.missing_columns(F.col("header"))).alias("_missing")
    )
    if checked is None:
        checked = typed_with_violations(files, lines).selectExpr("path", "line_no", "symbol", IS_BAD)
    per_file = checked.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("bad").alias("bad_rows"),
        F.min_by("symbol", "line_no").alias("ticker"),
    )
    joined = listed.join(per_file, "path", "left")
    reason = (
        F.when(F.col("_missing") > 0, F.lit("missing columns"))
        .when(F.coalesce(F.col("bad_rows"), F.lit(0)) > 0, F.lit("bad rows"))
    )
    return joined.select(
        "path",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.when(F.col("_missing") > 0, F.lit(0)).otherwise(F.coalesce("bad_rows", F.lit(0))).cast("long").alias("bad_rows"),
        F.when(F.col("_missing") > 0, F.lit(None)).otherwise(F.col("ticker")).alias("ticker"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
    )


def reject_bad_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Accept or reject each listed file whole, with the reason and bad rows."""
    return file_status(files, lines).select("path", "accepted", "reason", "bad_rows")


def without_bad_files(checked: DataFrame) -> DataFrame:
    """Typed lines of the files in which no line breaks a rule.

    Only the paths of bad files are matched with the lines. They are few
    beside the lines and written beforehand, so their size is known: Spark
    broadcasts them and leaves the lines where they are. If they are too many,
    both sides shuffle on ``path`` and a large file's partition is split.
    """
    bad = stored(checked.where("bad").select("path").distinct(), "bad-files")
    return checked.join(bad, "path", "left_anti").drop("bad")


def accepted_rows(files: DataFrame, lines: DataFrame, columns: list[str] = TYPED_COLUMNS) -> DataFrame:
    """Typed rows of accepted files only (``union_snapshots``).

    A file is dropped when any of its rows breaks a rule. Files whose header
    lacks a name never reach this point. Each line is parsed once. All its
    fields are checked, but only ``columns`` (with ``path``) are kept.
    """
    return without_bad_files(checked_lines(files, lines, columns))


def first_write_wins(rows: DataFrame, priority: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """One row per (symbol, trade_date): the first in ``priority`` order.

    The default priority is the smallest path, then line. A grouped ``min``
    over a struct led by the priority columns picks the winner; it
    aggregates partially inside each task before the shuffle.
    """
    rest = [c for c in TYPED_COLUMNS if c not in ("symbol", "trade_date") and c not in priority]
    payload = list(priority) + rest
    won = rows.groupBy("symbol", "trade_date").agg(F.min(F.struct(*payload)).alias("w"))
    extra = [c for c in priority if c not in TYPED_COLUMNS]
    return won.select("symbol", "trade_date", *[F.col(f"w.{c}").alias(c) for c in payload]).select(
        *TYPED_COLUMNS, *extra
    )


def stored_keys(stored: DataFrame) -> DataFrame:
    return stored.select("symbol", "trade_date")


def new_bars(winners: DataFrame, stored: DataFrame) -> DataFrame:
    """Winning landed bars whose key is not stored yet; stored rows never change."""
    new = winners.join(stored_keys(stored), ["symbol", "trade_date"], "left_anti")
    return new.select(*winners.columns)


def rows_of_new_bars(rows: DataFrame, bars: DataFrame) -> DataFrame:
    """The landed rows whose key is not among the stored ``bars`` yet.

    Every file repeats years of stored history. The new keys are found from the
    keys alone and written beforehand, so their size is known: Spark broadcasts
    a usual load's few and only their rows need to be put in order. An empty
    table lacks all keys, so nothing is looked up.
    """
    if bars.isEmpty():
        return rows
    keys = stored(new_bars(rows.select(*schemas.KEY).distinct(), bars), "new-keys")
    return rows.join(keys, schemas.KEY, "left_semi").select(*rows.columns)


def load_stats(status: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per listed file: ticker, bars inserted, and rows skipped.

    ``inserted`` is the new bars (with their ``path``). A rejected file
    reports zero and zero; an accepted one skips every line that did not
    insert (stored keys, repeats, keys won by an earlier file).
    """
    per_file = inserted.groupBy("path").agg(F.count(F.lit(1)).alias("_ins"))
    joined = status.join(per_file, "path", "left")
    ins = F.when(F.col("accepted"), F.coalesce("_ins", F.lit(0))).otherwise(F.lit(0)).cast("long")
    return joined.select(
        "path",
        "ticker",
        ins.alias("inserted"),
        F.when(F.col("accepted"), F.col("lines") - ins).otherwise(F.lit(0)).cast("long").alias("skipped"),
    )


def combined_bars(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The raw table as it would stand after appending ``new``."""
    return stored.select(*schemas.BAR_COLUMNS).unionByName(new.select(*schemas.BAR_COLUMNS))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``landing_files``, ``landing_lines`` and
# ``price_history``, used by the tests.
# ---------------------------------------------------------------------------

_ISO_SQL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"

TYPED_LINES_SQL = f"""
SELECT path, line_no, ticker AS symbol,
  CASE WHEN regexp_matches("date", '{_ISO_SQL}') THEN TRY_CAST(substr("date", 1, 10) AS DATE) END AS trade_date,
  company AS company_name,
  TRY_CAST("open" AS DECIMAL(15,4)) AS open_price, TRY_CAST(high AS DECIMAL(15,4)) AS high_price,
  TRY_CAST(low AS DECIMAL(15,4)) AS low_price, TRY_CAST("close" AS DECIMAL(15,4)) AS close_price,
  TRY_CAST(trunc(TRY_CAST(volume AS DECIMAL(38,6))) AS BIGINT) AS volume,
  field_count, header_count
FROM ({landing.PARSED_LINES_SQL}) WHERE header_complete
"""

_NULL_RULES_SQL = ", ".join(
    f"CASE WHEN {c} IS NULL THEN 'null:{c}' END" for c in REQUIRED_ORDER
)

CHECKED_LINES_SQL = f"""
SELECT *, list_filter([
    CASE WHEN field_count <> header_count THEN 'fields' END, {_NULL_RULES_SQL},
    CASE WHEN length(symbol) > 20 THEN 'length:symbol' END,
    CASE WHEN length(company_name) > 150 THEN 'length:company_name' END
  ], lambda x: x IS NOT NULL) AS violations
FROM ({TYPED_LINES_SQL})
"""

_BAR_SQL = "path, line_no, symbol, trade_date, company_name, open_price, high_price, low_price, close_price, volume"

TO_RAW_SCHEMA_SQL = f"SELECT {_BAR_SQL} FROM ({TYPED_LINES_SQL})"

CHECK_CONSTRAINTS_SQL = f"""
SELECT path, line_no, violations FROM ({CHECKED_LINES_SQL}) WHERE len(violations) > 0
"""

FILE_STATUS_SQL = f"""
WITH listed AS (
  SELECT path, len(list_filter({landing.REQUIRED_NAMES_SQL}, lambda x: NOT list_contains(string_split(header, ','), x))) AS missing
  FROM ({landing.LIST_LANDING_FILES_SQL.replace("SELECT path, modified_at, size_bytes", "SELECT path, header").replace("ORDER BY path", "")})
), per_file AS (
  SELECT path, count(*) AS lines, count(*) FILTER (WHERE len(violations) > 0) AS bad,
    arg_min(symbol, line_no) AS ticker
  FROM ({CHECKED_LINES_SQL}) GROUP BY path
), judged AS (
  SELECT l.path, l.missing, coalesce(p.bad, 0) AS bad, p.ticker, coalesce(p.lines, 0) AS lines,
    CASE WHEN l.missing > 0 THEN 'missing columns' WHEN coalesce(p.bad, 0) > 0 THEN 'bad rows' END AS reason
  FROM listed l LEFT JOIN per_file p USING (path)
)
SELECT path, reason IS NULL AS accepted, reason,
  CAST(CASE WHEN missing > 0 THEN 0 ELSE bad END AS BIGINT) AS bad_rows,
  CASE WHEN missing > 0 THEN NULL ELSE ticker END AS ticker, CAST(lines AS BIGINT) AS lines
FROM judged
"""

REJECT_BAD_FILES_SQL = f"SELECT path, accepted, reason, bad_rows FROM ({FILE_STATUS_SQL})"

UNION_SNAPSHOTS_SQL = f"""
SELECT {_BAR_SQL} FROM ({CHECKED_LINES_SQL})
WHERE path IN (SELECT path FROM ({FILE_STATUS_SQL}) WHERE accepted)
"""

FIRST_WRITE_WINS_SQL = f"""
SELECT {_BAR_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY path, line_no) AS rn
  FROM ({UNION_SNAPSHOTS_SQL})
) WHERE rn = 1
"""

NEW_BARS_SQL = f"""
SELECT {_BAR_SQL} FROM ({FIRST_WRITE_WINS_SQL}) w
WHERE NOT EXISTS (
  SELECT 1 FROM price_history p WHERE p.symbol = w.symbol AND p.trade_date = w.trade_date
)
"""

LOAD_STATS_SQL = f"""
SELECT s.path, s.ticker,
  CAST(CASE WHEN s.accepted THEN coalesce(n.inserted, 0) ELSE 0 END AS BIGINT) AS inserted,
  CAST(CASE WHEN s.accepted THEN s.lines - coalesce(n.inserted, 0) ELSE 0 END AS BIGINT) AS skipped
FROM ({FILE_STATUS_SQL}) s
LEFT JOIN (SELECT path, count(*) AS inserted FROM ({NEW_BARS_SQL}) GROUP BY path) n USING (path)
"""
