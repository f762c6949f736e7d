"""The landing folder: listing, header checks and by-name CSV parsing.

A landing folder is described by two DataFrames:

* ``files``: one row per landed file (``path, run_date, modified_at,
  size_bytes, header``), the header being the file's first line;
* ``lines``: one row per data line (``path, line_no, line``).

They can come from inventory tables or from a folder of real CSV files
(:func:`scan_landing_folder`). Either way, parsing runs as built-in column
expressions: each line is split with a quote-aware regular expression and
every column is taken from its position in that file's own header, so files
with reordered or extra columns bind by name, as the loader requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart import schemas
from tickmart.functions.csvtext import field_at, split_fields

# Paths the loader picks up: <folders>/<anything>_raw_<anything>.csv.
_ANY = r"[^/\n\r\x{85}\x{2028}\x{2029}]*"
LANDING_PATH = rf"(?:^|/){_ANY}_raw_{_ANY}\.csv$"


def file_name(path):
    """The text after the last ``/``."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def listed_files(files: DataFrame) -> DataFrame:
    """Files the loader sees: matching name, not zero bytes (unordered).

    Spark carries a condition on a join's key over to the other side, so the
    pattern would be matched with the path of every line. As a computed column,
    the path keeps it to the files.
    """
    seen = files.where((F.col("size_bytes") != 0) & F.col("path").rlike(LANDING_PATH))
    return seen.withColumn("path", F.concat("path", F.lit("")))


def list_landing_files(files: DataFrame) -> DataFrame:
    """Files to load, in path order (bytewise), which is the load priority."""
    return listed_files(files).select("path", "modified_at", "size_bytes").orderBy("path")


def header_names(header) -> "F.Column":
    """Header split on commas; names compare exactly, with no trimming."""
    return F.split(header, ",", -1)


def missing_columns(header) -> "F.Column":
    """Required landing names absent from the header, in landing order."""
    required = F.array(*[F.lit(c) for c in schemas.LANDING_COLUMNS])
    return F.array_except(required, header_names(header))


def validate_landing_headers(files: DataFrame) -> DataFrame:
    """Each listed file whose header lacks required names, and which ones."""
    checked = listed_files(files).select("path", missing_columns(F.col("header")).alias("missing"))
    return checked.where(F.size("missing") > 0)


def header_positions(files: DataFrame) -> DataFrame:
    """Per listed file: the 1-based position of each landing name (0 if absent),
    the header's field count, and whether all eight names are present."""
    names = header_names(F.col("header"))
    return listed_files(files).select(
        "path",
        *[F.array_position(names, F.lit(c)).cast("int").alias(f"_p_{c}") for c in schemas.LANDING_COLUMNS],
        F.size(names).cast("int").alias("header_count"),
        (F.size(missing_columns(F.col("header"))) == 0).alias("header_complete"),
    )


def read_landing_csv(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every data line of a listed file as named text fields.

    Header positions are worked out once per file and travel with each line
    through a join on ``path``; the file inventory grows with files, not
    lines, and AQE broadcasts it when its runtime size is small, otherwise
    both sides shuffle on ``path``. Each line is then split once.
    """
    joined = lines.join(header_positions(files), "path")
    split = joined.select(
        "path",
        "line_no",
        split_fields(F.col("line")).alias("_fields"),
        *[f"_p_{c}" for c in schemas.LANDING_COLUMNS],
        "header_count",
        "header_complete",
    )
    return split.select(
        "path",
        "line_no",
        *[field_at(F.col("_fields"), F.col(f"_p_{c}")).alias(c) for c in schemas.LANDING_COLUMNS],
        F.size("_fields").cast("int").alias("field_count"),
        "header_count",
        "header_complete",
    )


TEXT_OPTIONS = {
    "wholetext": "true",
    "pathGlobFilter": "*_raw_*.csv",
    "recursiveFileLookup": "true",
}


def landing_texts(reader, folder: str) -> DataFrame:
    """Whole-file texts with their URI, modification time and size.

    ``reader`` is ``spark.read`` or ``spark.readStream``; the same options
    serve a batch scan and a file stream.
    """
    for key, value in TEXT_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.format("text").load(folder).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value"),
    )


def split_landing_texts(texts: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """``(files, lines)`` from whole-file texts; paths relative to ``base``.

    Each file is one row, so line numbers are exact; landed files hold one
    ticker's history, so a file is a bounded unit of work.
    """
    rel = _relative_path(base.rstrip("/"))
    named = texts.select(
        rel(F.col("uri")).alias("path"),
        "modified_at",
        "size_bytes",
        "value",
    )
    files = named.select(
        "path",
        F.to_date(F.regexp_extract("path", r"_raw_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$", 1)).alias("run_date"),
        "modified_at",
        "size_bytes",
        F.substring_index("value", "\n", 1).alias("header"),
    )
    # Every line ends with a newline; drop the last one, then split.
    every = F.split(F.regexp_replace("value", "\n$", ""), "\n", -1)
    lines = named.select("path", every.alias("_all")).select(
        "path", F.posexplode(F.slice("_all", 2, F.size("_all"))).alias("pos", "line")
    ).select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    return files, lines


def scan_landing_folder(spark: SparkSession, base: str, subdir: str = "landing") -> tuple[DataFrame, DataFrame]:
    """Read the CSV files under ``<base>/<subdir>`` into ``(files, lines)``.

    Files are found recursively with the loader's name pattern; ``path`` is
    relative to ``base`` (``landing/...``).
    """
    base = base.rstrip("/")
    return split_landing_texts(landing_texts(spark.read, f"{base}/{subdir}"), base)


def _relative_path(base: str):
    """Map a file URI from a scan to its path relative to ``base``.

    Scans report percent-encoded URIs (``^`` becomes ``%5E``); ``+`` is
    protected before decoding since URL decoding turns it into a space.
    """
    marker = _uri_marker(base)

    def rel(uri):
        decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
        idx = F.instr(decoded, marker)
        return F.when(idx > 0, F.substring(decoded, idx + F.lit(len(marker)), 1 << 30)).otherwise(decoded)

    return rel


def _uri_marker(base: str) -> str:
    path = base
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
            break
    if "://" in path:
        path = path.split("://", 1)[1]
        path = path[path.index("/"):] if "/" in path else ""
    return path.rstrip("/") + "/"


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``landing_files``, used by the tests.
# ---------------------------------------------------------------------------

LIST_LANDING_FILES_SQL = r"""
SELECT path, modified_at, size_bytes FROM landing_files
WHERE size_bytes <> 0 AND regexp_matches(regexp_extract(path, '[^/]*$'), '^.*_raw_.*\.csv$')
ORDER BY path
"""

VALIDATE_LANDING_HEADERS_SQL = rf"""
SELECT path, missing FROM (
  SELECT path, list_filter(['date', 'ticker', 'company', 'open', 'high', 'low', 'close', 'volume'],
    lambda x: NOT list_contains(string_split(header, ','), x)) AS missing
  FROM ({LIST_LANDING_FILES_SQL.replace("SELECT path, modified_at, size_bytes", "SELECT *").replace("ORDER BY path", "")})
) WHERE len(missing) > 0
"""


def _sql_field(name: str) -> str:
    pos = f"list_position(n, '{name}')"
    raw = f"CASE WHEN coalesce({pos}, 0) > 0 THEN f[{pos}] END"
    unquoted = (
        f"CASE WHEN starts_with({raw}, '\"') "
        f"THEN replace(regexp_extract({raw}, '^\"((?:[^\"]|\"\")*)\"', 1), '\"\"', '\"') ELSE {raw} END"
    )
    return f"nullif({unquoted}, '') AS {name}"


REQUIRED_NAMES_SQL = "[" + ", ".join(f"'{c}'" for c in schemas.LANDING_COLUMNS) + "]"

# Every line of a listed file with its named fields, counts and whether the
# file's header names all eight columns.
PARSED_LINES_SQL = f"""
SELECT path, line_no, {", ".join(_sql_field(c) for c in schemas.LANDING_COLUMNS)},
  CAST(len(f) AS INTEGER) AS field_count, CAST(len(n) AS INTEGER) AS header_count,
  len(list_filter({REQUIRED_NAMES_SQL}, lambda x: NOT list_contains(n, x))) = 0 AS header_complete
FROM (
  SELECT l.path, l.line_no, string_split(h.header, ',') AS n,
    regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1) AS f
  FROM landing_lines l
  JOIN ({LIST_LANDING_FILES_SQL.replace("SELECT path, modified_at, size_bytes", "SELECT path, header").replace("ORDER BY path", "")}) h
  USING (path)
)
"""

READ_LANDING_CSV_SQL = f"""
SELECT path, line_no, {", ".join(f'"{c}"' for c in schemas.LANDING_COLUMNS)}, field_count, header_count
FROM ({PARSED_LINES_SQL})
"""
