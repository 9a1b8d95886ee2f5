"""Delimited text: the raw feed's tab-separated lines, season schedules, TSV and pipe files.

Writers and readers here are set up so that text survives a round trip
exactly: values are never trimmed, quotes are doubled (RFC 4180), nulls are
written as empty unquoted fields and empty strings as a quoted pair, and the
reader is told that only an unquoted empty field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schemas import FEED_COLUMNS

# Most rows in one delimited text file.
MAX_ROWS_PER_TEXT_FILE = 1_000_000
# Writer and reader options that keep delimited text exact.
_EXACT_TEXT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "encoding": "UTF-8",
}
# The reader's null marker.  It holds the delimiter, so no unquoted field can
# ever equal it: only an empty unquoted field (a written null) maps to null,
# while a quoted empty field stays an empty string.
_NULL_MARKER_SUFFIX = "\u0000"


def write_delimited(df: DataFrame, path: str, sep: str, mode: str = "error", max_records: int = MAX_ROWS_PER_TEXT_FILE) -> None:
    """Write headered delimited text; by default fail when `path` exists."""
    df.write.mode(mode).options(**_EXACT_TEXT).option("sep", sep).option("maxRecordsPerFile", max_records).csv(path)


def read_delimited(spark: SparkSession, path: str, sep: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read every part file under `path` written by `write_delimited`, with the given column types."""
    reader = (
        spark.read.options(**_EXACT_TEXT)
        .option("sep", sep)
        .option("multiLine", True)
        .option("nullValue", sep + _NULL_MARKER_SUFFIX)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_tsv(df: DataFrame, path: str, mode: str = "error", max_records: int = MAX_ROWS_PER_TEXT_FILE) -> None:
    """Headered tab-separated text, at most `max_records` rows per file; fails when `path` exists.

    Quoted values may hold line breaks, so a file is read by one task; the
    bound keeps that task small.
    """
    write_delimited(df, path, "\t", mode, max_records)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """All tab-separated part files under `path`."""
    return read_delimited(spark, path, "\t", schema)


def write_pipe_calendar(calendar: DataFrame, path: str, index_col: str = "row_index", mode: str = "error") -> None:
    """Pipe-delimited UTF-8 text whose first column is the index under an empty header name."""
    ordered = calendar.select(F.col(index_col).alias(""), *[c for c in calendar.columns if c != index_col])
    write_delimited(ordered, path, "|", mode)


def read_pipe_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Read a pipe-delimited calendar; the unnamed index column comes back as `_c0` (bigint)."""
    df = read_delimited(spark, path, "|")
    return df.withColumn("_c0", F.col("_c0").cast("bigint"))


def list_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths of the files in `folder` whose names match the glob `pattern` (metadata only)."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path")
    return sorted(r.path for r in listing.collect())


def read_csv_by_header(spark: SparkSession, folder: str, pattern: str, columns: list[str], file_col: str = "source_file") -> DataFrame:
    """Stack every CSV file matching `pattern`, aligning columns by each file's own header.

    Every column is read as text; quoted values may hold doubled quotes, commas
    and line breaks.  A file whose header lacks one of `columns`
    makes the read fail.  `file_col` holds the file name of each row.
    """
    frames = []
    for path in list_files(spark, folder, pattern):
        one = spark.read.options(header=True, enforceSchema=False, multiLine=True, escape='"').csv(path)
        missing = [c for c in columns if c not in one.columns]
        if missing:
            raise ValueError(f"{path}: header lacks {missing}")
        frames.append(one.select(F.col("_metadata.file_name").alias(file_col), *columns))
    if not frames:
        raise FileNotFoundError(f"no file matching {pattern} in {folder}")
    combined = frames[0]
    for other in frames[1:]:
        combined = combined.unionByName(other)
    return combined


# --- the raw feed as lines of text -------------------------------------------------------------

def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _canonical_names() -> Column:
    return F.array(*[F.lit(c) for c in FEED_COLUMNS])


def feed_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text, kind and the position of each feed column.

    kind is 'standard' (the 12 names in feed order), 'reordered' (the same
    names in another order) or 'invalid'.  Names are trimmed and lower-cased.
    """
    files = lines.select("file_name").distinct()
    first = lines.where(F.col("line_no") == 1).select("file_name", strip_one_cr(F.col("line")).alias("header_text"))
    names = F.transform(F.split(F.col("header_text"), "\t", -1), lambda x: F.lower(F.trim(x)))
    headed = files.join(first, "file_name", "left").withColumn("names", names)
    same_set = F.array_sort(F.col("names")) == F.array_sort(_canonical_names())
    kind = (
        F.when(F.col("header_text").isNull(), "invalid")
        .when(F.col("names") == _canonical_names(), "standard")
        .when(same_set, "reordered")
        .otherwise("invalid")
    )
    positions = [F.array_position(F.col("names"), c).cast("int").alias(f"_pos_{c}") for c in FEED_COLUMNS]
    return headed.select("file_name", "header_text", kind.alias("header"), *positions)


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file's header facts and a status.

    status: 'header_line' for line 1 of a readable file, 'empty', 'good', or a
    reject reason: 'bad_header' (the file's header is not the 12 feed
    columns), 'header' (a repeat of the header) or 'field_count'.
    """
    headers = feed_headers(lines)
    text = strip_one_cr(F.col("line"))
    fields = F.split(text, "\t", -1)
    with_header = lines.join(headers, "file_name", "left").withColumn("text", text).withColumn("fields", fields)
    status = (
        F.when(F.col("header") == "invalid", "bad_header")
        .when(F.col("line_no") == 1, "header_line")
        .when(F.col("text") == "", "empty")
        .when(F.col("text") == F.col("header_text"), "header")
        .when(F.size("fields") != len(FEED_COLUMNS), "field_count")
        .otherwise("good")
    )
    return with_header.withColumn("status", status)


REJECT_REASONS = ("bad_header", "header", "field_count", "unlisted")


def ingest_feed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read feed lines by their file's header into the 12 text columns.

    Returns (accepted, quarantine).  accepted: line_id and the 12 feed
    columns in feed order, taken by header name, empty fields as null.
    quarantine: line_id, file_name, line_no, line and reason for every
    rejected line.  Empty lines are skipped.
    """
    return split_classified(classify_feed_lines(lines))


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined lines) from the output of `classify_feed_lines`."""
    good = classified.where(F.col("status") == "good")
    values = [F.nullif(F.element_at("fields", F.col(f"_pos_{c}")), F.lit("")).alias(c) for c in FEED_COLUMNS]
    accepted = good.select("line_id", *values)
    quarantine = classified.where(F.col("status").isin(*REJECT_REASONS)).select(
        "line_id", "file_name", "line_no", "line", F.col("status").alias("reason")
    )
    return accepted, quarantine


def feed_header_check(lines: DataFrame) -> DataFrame:
    """Per file: header kind and counts of all, good, empty and malformed lines."""
    classified = classify_feed_lines(lines)
    per_file = classified.groupBy("file_name", "header").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == "good").alias("n_good"),
        F.count_if(F.col("status") == "empty").alias("n_empty"),
        F.count_if(F.col("status").isin("header", "field_count")).alias("n_bad"),
    )
    invalid = F.col("header") == "invalid"
    return per_file.select(
        "file_name",
        "header",
        "n_lines",
        F.when(invalid, 0).otherwise(F.col("n_good")).cast("bigint").alias("n_good"),
        F.when(invalid, 0).otherwise(F.col("n_empty")).cast("bigint").alias("n_empty"),
        F.when(invalid, F.col("n_lines") - 1).otherwise(F.col("n_bad")).cast("bigint").alias("n_bad"),
    )
