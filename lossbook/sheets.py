"""Parse hand-edited review sheets by their own headers, validate them, and deduplicate them into ticket cohorts.

Sheets are read from the `review_files` table, or from semicolon-delimited files under `sheets_dir` if it is set.
Both sources yield rows of cells, where row 0 is the header. A sheet's folder determines its kind.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_repeat,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    create_map,
    flatten,
    get,
    inline,
    isnull,
    lit,
    lower,
    min_by,
    nullif,
    nullifzero,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from lossbook.config import WHITE_SPACE, Company
from lossbook.publishing import only_written, publish, publish_partitions, replacing
from lossbook.session import run_concurrently
from lossbook.sheet_files import LOCK_FILE_PREFIX, read_sheet_folder
from lossbook.storage import scratch_path
from lossbook.tables import (
    DAY,
    ID,
    REVIEW_COHORT,
    REVIEW_FILES,
    TEXT,
    InputRejected,
    Source,
    read_table,
    schema_of,
)

__all__ = [
    "ingest_extracts",
    "validate_extracts",
    "build_cohort",
    "build_category_cohorts",
    "export_marks",
    "transfer_marks",
    "cohorts_with_marks",
    "cohort_csv_round_trip",
    "load_cohort_files",
    "ingest_profile",
    "duplicate_report",
    "extract_period_check",
    "orphan_marks",
    "header_contract_check",
]

DAILY = "daily"
MAIN = "main"
CLOSED = "closed"
ZERO_LOSSES = "zero_losses"
MARKS = "marks"
WEEKLY_KINDS = (MAIN, CLOSED, ZERO_LOSSES)
FILE_KEY = ["folder", "file_name"]
ROW_KEY = [*FILE_KEY, "row_no"]
MARK_KEY = ["file_name", "ticket_id"]

# Canonical sheet column names and their aliases.
COUNTER_COLUMN = "min_weekly_change_counter"
KNOWN_COLUMNS = (
    "ticket_id",
    "state_date",
    "ticket_link",
    "log",
    "com",
    "dop_check",
    COUNTER_COLUMN,
    "losses_sum_usd",
)
HEADER_ALIASES = {"comm": "com", "resolve_date": "state_date"}
DAILY_HEADER = ("ticket_id", "state_date", "ticket_link", "log", "com")
INGESTED_COLUMNS = [
    *ROW_KEY,
    "ticket_id",
    "state_date",
    "ticket_link",
    "db_type",
    "log",
    "com",
    "dop_check",
    COUNTER_COLUMN,
]

# Quotes are escaped by doubling, as in spreadsheets, so backslashes are literal. On read, a header or
# row that does not match the schema is an error, and empty strings become null.
CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Up to 18 digits always fit in a bigint.
_DIGITS_PATTERN = "([0-9]{1,18})"
_DATE_PATTERN = r"(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})"


def ingest_extracts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    sheets_dir: str | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Ingest all sheets into one typed table with row-level lineage. Fails if there are no sheets."""
    cells = read_sheets(spark, source, sheets_dir)
    if cells.isEmpty():
        raise InputRejected("there is no review file to read")
    rows = (
        parse_rows(cells, company).filter(col("has_content")).select(*INGESTED_COLUMNS)
    )
    return publish(
        rows, f"{out_dir or scratch_path(spark, 'output')}/ingested_extracts"
    )


def validate_extracts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    sheets_dir: str | None = None,
    strict: bool = False,
    company: Company = Company(),
) -> DataFrame:
    """Report all validation problems in the review sheets, so they can be fixed together before building a cohort.

    With `strict`, any problem raises after the report is written. On the command line, any problem results in
    exit status 1.
    """
    cells = read_sheets(spark, source, sheets_dir).filter(col("sheet_kind") != MARKS)
    if cells.isEmpty():
        raise InputRejected("there is no review file to read")
    problems = find_sheet_problems(
        cells, parse_rows(cells, company).filter(col("has_content"))
    )
    problems = publish(
        problems, f"{out_dir or scratch_path(spark, 'output')}/extract_problems"
    )
    if strict:
        _raise_on_problems(problems, "review files have problems")
    return problems


def build_cohort(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    sheets_dir: str | None = None,
    strict: bool = False,
    company: Company = Company(),
) -> DataFrame:
    """Build the daily cohort: one row per ticket, with its perimeter and highest-priority mark.

    Writes the `cohort` and a `report` to `<out_dir>/daily_cohort`. Recheck rows are excluded. A sheet that fails
    validation is written to `quarantine` in full; with `strict`, it fails the run instead.
    """
    output_path = f"{out_dir or scratch_path(spark, 'output')}/daily_cohort"
    cells = read_sheets(spark, source, sheets_dir).filter(col("sheet_kind") == DAILY)
    with replacing(spark, output_path) as staging_dir:
        rows = get_valid_rows(
            cells, company, f"{staging_dir}/quarantine", strict
        ).filter(~is_recheck())
        cohort = deduplicate_tickets(rows).select(
            "ticket_id", "state_date", "log", "com", "db_type", "file_name", "row_no"
        )
        run_concurrently(
            spark,
            lambda: cohort.write.options(**CSV_OPTIONS).csv(f"{staging_dir}/cohort"),
            lambda: _profile(rows, perimeter=col("db_type")).write.parquet(
                f"{staging_dir}/report"
            ),
        )
    return (
        spark.read.schema(cohort.schema)
        .options(**CSV_OPTIONS)
        .csv(f"{output_path}/cohort")
    )


def build_category_cohorts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    sheets_dir: str | None = None,
    marked_dir: str | None = None,
    strict: bool = False,
    company: Company = Company(),
) -> DataFrame:
    """Build the two weekly cohorts: 'all' from the three weekly extracts, and 'main' from the main extract only.

    If `marked_dir` is set to the `out_dir` of `transfer_marks`, its updated zero-loss sheets replace the input ones.
    Invalid sheets are quarantined. With `strict`, an invalid sheet or an empty main cohort fails the run.
    """
    cells = read_sheets(spark, source, sheets_dir)
    cohorts = _publish_weekly_cohorts(
        cells, out_dir or scratch_path(spark, "output"), marked_dir, strict, company
    )
    return cohorts.drop("file_name", "row_no")


def export_marks(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    sheets_dir: str | None = None,
    strict: bool = False,
    company: Company = Company(),
) -> DataFrame:
    """Export cleaned marks, one file per mark sheet name, deduplicated by the ticket ID parsed from the link.

    A sheet with a missing column or an unparseable link is quarantined; with `strict`, it fails the run.
    """
    cells = read_sheets(spark, source, sheets_dir)
    marks, problems = _validate_marks(cells, company)
    report = marks.groupBy("file_name").agg(
        F.sum("listed").alias("row_count"),
        F.count("*").alias("tickets"),
        F.sum(col("listed") - 1).alias("duplicates_removed"),
    )
    marks = marks.drop("listed")
    sorted_marks = marks.repartitionByRange("file_name", "row_no").sortWithinPartitions(
        "file_name", "row_no"
    )
    writer = sorted_marks.write.partitionBy("file_name").options(**CSV_OPTIONS)
    with replacing(
        spark, f"{out_dir or scratch_path(spark, 'output')}/marks"
    ) as staging_dir:
        _quarantine(cells, problems, f"{staging_dir}/quarantine", strict)
        run_concurrently(
            spark,
            lambda: writer.csv(f"{staging_dir}/files"),
            lambda: report.write.parquet(f"{staging_dir}/report"),
        )
    return marks


def transfer_marks(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    sheets_dir: str | None = None,
    marks: DataFrame | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Overwrite the marks in each zero-loss sheet with those from the mark sheet of the same name.

    Each row's `action` is 'matched' or 'cleared', or 'skipped' if there are no marks for its sheet. Writes a `report`
    and the updated `sheets`, preserving all other cells. The transfer is idempotent. `marks` accepts the output of
    `export_marks`.
    """
    cells = read_sheets(spark, source, sheets_dir)
    if marks is None:
        marks, _ = _validate_marks(cells, company)
    extracts = cells.filter(col("sheet_kind") == ZERO_LOSSES)

    files_with_marks = (
        marks.select("file_name", lit(True).alias("has_marks"))
        .distinct()
        .hint("rebalance")
    )
    has_marks = col("has_marks")
    mark = col("mark")
    new_marks = {
        name: when(has_marks, coalesce(mark[name], lit(""))).otherwise(col(name))
        for name in ("log", "com")
    }
    rows = (
        parse_rows(extracts, company)
        .join(files_with_marks, "file_name", "left")
        .join(
            marks.select(*MARK_KEY, struct("log", "com").alias("mark")),
            MARK_KEY,
            "left",
        )
        .withColumn(
            "action",
            when(mark.isNotNull(), "matched")
            .when(has_marks, "cleared")
            .otherwise("skipped"),
        )
        .withColumns(new_marks)
    )
    scratch_dir = scratch_path(spark, "marked-rows")
    rows.write.parquet(scratch_dir)
    rows = spark.read.schema(rows.schema).parquet(scratch_dir)

    # Append missing mark columns to the header. Notes entered beyond the last column shift right to make room.
    header_width = size("header")
    missing_columns = array_compact(
        array(*(when(col("at")[name].isNull(), name) for name in ("log", "com")))
    )
    new_header = concat("header", missing_columns)

    def build_cell(_: Column, index: Column) -> Column:
        return (
            when(index + 1 == coalesce("at.log", header_width + 1), col("log"))
            .when(index + 1 == coalesce("at.com", size(new_header)), col("com"))
            .otherwise(get("cells", index))
        )

    new_cells = concat(
        transform(new_header, build_cell),
        F.slice("cells", header_width + 1, size("cells")),
    )
    headers = _parse_headers(extracts).join(files_with_marks, "file_name", "left_semi")
    updated_sheets = (
        extracts.join(headers, FILE_KEY, "left_anti")
        .select(*ROW_KEY, "cells")
        .unionByName(
            headers.select(*FILE_KEY, lit(0).alias("row_no"), new_header.alias("cells"))
        )
        .unionByName(rows.filter(has_marks).select(*ROW_KEY, new_cells.alias("cells")))
    )

    rows = rows.filter(col("has_content"))
    report = (
        rows.groupBy(*FILE_KEY)
        .agg(
            (F.count("has_marks") > 0).alias("has_marks_file"),
            count_distinct("ticket_id").alias("tickets"),
            count_distinct(when(is_marked(), col("ticket_id"))).alias("marked_tickets"),
        )
        .join(
            _count_unmatched_marks(marks, rows).select("file_name", "orphans"),
            "file_name",
            "left",
        )
        .select(
            *FILE_KEY,
            "has_marks_file",
            "tickets",
            "marked_tickets",
            zeroifnull("orphans").alias("orphans"),
        )
    )
    with replacing(
        spark, f"{out_dir or scratch_path(spark, 'output')}/marked_zero_losses"
    ) as staging_dir:
        run_concurrently(
            spark,
            lambda: updated_sheets.write.parquet(f"{staging_dir}/sheets"),
            lambda: report.write.parquet(f"{staging_dir}/report"),
        )
    return rows.select(*ROW_KEY, "ticket_id", "state_date", "log", "com", "action")


def cohorts_with_marks(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    sheets_dir: str | None = None,
    strict: bool = False,
    company: Company = Company(),
) -> DataFrame:
    """Export a reviewer's marks, transfer them to the zero-loss sheets, and build the weekly cohorts.

    Zero-loss sheets are validated after the transfer, so a sheet that was missing only its mark columns is accepted.
    """
    out_dir = out_dir or scratch_path(spark, "output")
    marks = export_marks(
        spark, source, out_dir, sheets_dir=sheets_dir, strict=strict, company=company
    )
    transfer_marks(
        spark, source, out_dir, sheets_dir=sheets_dir, marks=marks, company=company
    )
    return _publish_weekly_cohorts(
        read_sheets(spark, source, sheets_dir), out_dir, out_dir, strict, company
    )


def cohort_csv_round_trip(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Export the cohorts as semicolon-delimited CSV and load them back into a table, overwriting each study present.

    Semicolons, quotes, line breaks and surrounding whitespace in free-text marks are preserved.
    """
    cohort = read_table(spark, source, "review_cohort")
    out_dir = out_dir or scratch_path(spark, "output")
    with replacing(spark, f"{out_dir}/cohort_files") as staging_dir:
        cohort.write.options(**CSV_OPTIONS).csv(staging_dir)
    return load_cohort_files(spark, f"{out_dir}/cohort_files", out_dir)


def load_cohort_files(
    spark: SparkSession, files_dir: str, out_dir: str, *, study: str | None = None
) -> DataFrame:
    """Load cohort files into `<out_dir>/cohorts`. A malformed row fails the load and leaves the table unchanged."""
    cohorts = read_cohort_files(spark, files_dir, study)
    publish_partitions(
        cohorts.hint("rebalance", "study"), f"{out_dir}/cohorts", study=only_written
    )
    published_cohorts = spark.read.schema(REVIEW_COHORT).parquet(f"{out_dir}/cohorts")
    return published_cohorts.fillna("", ["study"]).select(*REVIEW_COHORT.names)


def ingest_profile(
    spark: SparkSession,
    source: Source,
    *,
    sheets_dir: str | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Profile a batch of sheets by category and perimeter: row, ticket, duplicate and mark counts, and date range."""
    rows = parse_rows(read_sheets(spark, source, sheets_dir), company)
    return _profile(
        rows, category=col("sheet_kind"), perimeter=coalesce("db_type", lit("unknown"))
    )


def duplicate_report(
    spark: SparkSession,
    source: Source,
    *,
    sheets_dir: str | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Count duplicate tickets within and across extracts, without removing them."""
    return repeated_tickets(
        parse_rows(read_sheets(spark, source, sheets_dir), company), "sheet_kind"
    )


def extract_period_check(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    sheets_dir: str | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Count, per sheet, the rows dated outside the period in its file name and the zero-loss rows with a nonzero loss.

    File names have the form `<first date>_<last date>_...`. Rows inside the period are written to `within`; early,
    late and undated rows to `trimmed`. `nonzero_rows` is null except for zero-loss sheets.
    """
    cells = read_sheets(spark, source, sheets_dir).filter(col("sheet_kind") != MARKS)
    state_date, period_start, period_end = map(
        col, ("state_date", "period_start", "period_end")
    )
    is_zero_loss = (
        btrim("losses_sum_usd", lit(WHITE_SPACE))
        .rlike(r"\A0(\.0+)?\z")
        .eqNullSafe(True)
    )
    violations = {
        "early": (state_date < period_start).eqNullSafe(True),
        "late": (state_date > period_end).eqNullSafe(True),
        "undated": state_date.isNull(),
        "nonzero": when(col("sheet_kind") == ZERO_LOSSES, ~is_zero_loss),
    }
    rows = (
        parse_rows(cells, company)
        .filter(col("has_content"))
        .withColumns(parse_period_from_file_name())
        .withColumns(violations)
        .select(*INGESTED_COLUMNS, period_start, period_end, *violations)
    )
    scratch_dir = scratch_path(spark, "dated-rows")
    rows.write.parquet(scratch_dir)
    rows = spark.read.schema(rows.schema).parquet(scratch_dir)

    is_outside_period = col("early") | col("late") | col("undated")
    with replacing(
        spark, f"{out_dir or scratch_path(spark, 'output')}/period_check"
    ) as staging_dir:
        rows.filter(~is_outside_period).select(*INGESTED_COLUMNS).write.parquet(
            f"{staging_dir}/within"
        )
        rows.filter(is_outside_period).write.parquet(f"{staging_dir}/trimmed")
    return rows.groupBy(*FILE_KEY, period_start, period_end).agg(
        F.count("*").alias("row_count"),
        *(
            F.sum(col(violation).cast("int")).alias(f"{violation}_rows")
            for violation in violations
        ),
        (~bool_or(is_outside_period | col("nonzero").eqNullSafe(True))).alias("passed"),
    )


def orphan_marks(
    spark: SparkSession,
    source: Source,
    *,
    sheets_dir: str | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Report marks that a transfer would drop because their ticket is not in the zero-loss sheet of the same name."""
    cells = read_sheets(spark, source, sheets_dir)
    marks, _ = _validate_marks(cells, company)
    return _count_unmatched_marks(
        marks, parse_rows(cells.filter(col("sheet_kind") == ZERO_LOSSES), company)
    )


def header_contract_check(
    spark: SparkSession,
    source: Source,
    *,
    sheets_dir: str | None = None,
    expected: Sequence[str] = DAILY_HEADER,
    strict: bool = False,
) -> DataFrame:
    """Compare each daily sheet's header with the expected columns. With `strict`, any mismatch raises."""
    cells = read_sheets(spark, source, sheets_dir).filter(col("sheet_kind") == DAILY)
    expected_header = array(*map(lit, expected))
    header = transform(
        coalesce("header", array()), lambda name: coalesce(name, lit(""))
    )
    missing = array_except(expected_header, header)
    extra = F.filter(header, lambda name: ~array_contains(expected_header, name))
    names_match = size(missing) + size(extra) == 0
    report = _files_with_headers(cells).select(
        *FILE_KEY,
        array_join(missing, ",").alias("missing"),
        array_join(extra, ",").alias("extra"),
        when(header == expected_header, "ok")
        .when(names_match, "reordered")
        .otherwise("different")
        .alias("verdict"),
    )
    if strict:
        _raise_on_problems(
            report.filter(col("verdict") != "ok"),
            "headers differ from the agreed columns",
        )
    return report


def read_sheets(
    spark: SparkSession, source: Source, sheets_dir: str | None
) -> DataFrame:
    """Read all sheets, excluding lock files, and add the lowercased folder name as `sheet_kind`."""
    if sheets_dir is None:
        cells = read_table(spark, source, "review_files")
    else:
        cells = read_sheet_folder(spark, sheets_dir)
    return cells.filter(~col("file_name").startswith(LOCK_FILE_PREFIX)).withColumn(
        "sheet_kind", lower("folder")
    )


def read_handout_rows(
    spark: SparkSession,
    sheets_dir: str,
    kinds: Sequence[str],
    company: Company,
    more: Sequence[str],
) -> DataFrame:
    """The `typed_rows` with content of some kinds of sheets. Files that cannot be read are named in a warning."""
    cells = read_sheets(spark, "", sheets_dir).filter(col("sheet_kind").isin(*kinds))
    if (
        unreadable := cells.filter((col("row_no") == 0) & (size("cells") == 0))
        .select(*FILE_KEY)
        .take(20)
    ):
        logging.getLogger(__name__).warning(
            "sheets cannot be read, such as %s", ", ".join(map("/".join, unreadable))
        )
    return parse_rows(cells, company, more).filter(col("has_content"))


def read_cohort_files(
    spark: SparkSession, path: str, study: str | None = None
) -> DataFrame:
    """Read cohort files written by any of these jobs and conform them to the `review_cohort` schema.

    `study` is required if the files have no `study` column. If they have no `db_type` column, the perimeter is null.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(str(path)).columns
    defaults = {"db_type": None} | ({"study": study} if study else {})
    if missing := [
        name for name in REVIEW_COHORT.names if name not in (*header, *defaults)
    ]:
        raise InputRejected(
            f"the cohort in {path} lacks the columns {', '.join(missing)}"
        )
    schema = schema_of(
        **dict.fromkeys(header, TEXT) | {"ticket_id": ID, "state_date": DAY}
    )
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).csv(str(path))
    default_columns = {
        name: lit(value).cast("string")
        for name, value in defaults.items()
        if name not in header
    }
    return rows.withColumns(default_columns).select(*REVIEW_COHORT.names)


def normalize_header(header: Column | str) -> Column:
    """Trim header cells and map aliases to their canonical column names."""
    aliases = create_map(
        *(lit(name) for pair in HEADER_ALIASES.items() for name in pair)
    )

    def normalize_name(cell: Column) -> Column:
        name = btrim(cell, lit(WHITE_SPACE))
        return coalesce(try_element_at(aliases, name), name, lit(""))

    return transform(header, normalize_name)


def parse_bigint(cell: Column | str) -> Column:
    """Parse a cell as a bigint, or null if invalid. Accepts values like 12.0, as exported by spreadsheets."""
    return regexp_extract(
        btrim(cell, lit(WHITE_SPACE)), rf"\A{_DIGITS_PATTERN}(?:\.0)?\z", 1
    ).try_cast("long")


def parse_period_from_file_name() -> dict[str, Column]:
    """Parse `period_start` and `period_end` from a file name of the form `<first date>_<last date>_...`."""
    patterns = {
        "period_start": rf"\A{_DATE_PATTERN}",
        "period_end": rf"(?s)\A.{{11}}{_DATE_PATTERN}",
    }
    return {
        name: regexp_extract("file_name", pattern, 1).try_cast("date")
        for name, pattern in patterns.items()
    }


def _parse_headers(
    cells: DataFrame, columns: Iterable[str] = KNOWN_COLUMNS
) -> DataFrame:
    """Return each sheet's raw `header`, normalized `names`, and `at`: each column's 1-based position, or null.

    If a column name is duplicated, the first occurrence is used.
    """
    positions = [
        nullifzero(array_position("names", name)).cast("int").alias(name)
        for name in columns
    ]
    return (
        cells.filter(col("row_no") == 0)
        .withColumn("names", normalize_header("cells"))
        .select(
            *FILE_KEY,
            col("cells").alias("header"),
            "names",
            struct(*positions).alias("at"),
        )
    )


def _files_with_headers(cells: DataFrame) -> DataFrame:
    """Return one row per sheet with its `_parse_headers` columns, which are null if it has no header."""
    return (
        cells.select(*FILE_KEY, "sheet_kind")
        .distinct()
        .join(_parse_headers(cells), FILE_KEY, "left")
    )


def parse_rows(
    cells: DataFrame, company: Company, more: Sequence[str] = ()
) -> DataFrame:
    """Parse data rows into the typed known columns, the extra string columns in `more`, and a `has_content` flag.

    Missing, empty or unparseable cells become null. A row containing only a date has no content. `db_type` is derived
    from the link unless it is listed in `more`.
    """
    columns = dict.fromkeys([*KNOWN_COLUMNS, *more])
    populated_columns = F.filter(
        "names",
        lambda name, index: (name != "state_date") & (get("cells", index) != ""),
    )
    rows = (
        cells.filter(col("row_no") > 0)
        .join(_parse_headers(cells, columns), FILE_KEY)
        .withColumns(
            {
                name: nullif(try_element_at("cells", col("at")[name]), lit(""))
                for name in columns
            }
        )
        .withColumn(
            "has_content", col("ticket_id").isNotNull() | (size(populated_columns) > 0)
        )
    )

    # Spreadsheets export links as formulas.
    hyperlink_pattern = rf'(?i)\A=HYPERLINK\([{WHITE_SPACE}]*"([^"]+)"'
    date_str, link, recheck_flag = (
        nullif(btrim(name, lit(WHITE_SPACE)), lit(""))
        for name in ("state_date", "ticket_link", "dop_check")
    )
    rows = rows.withColumns(
        {
            "ticket_id": parse_bigint("ticket_id"),
            COUNTER_COLUMN: parse_bigint(COUNTER_COLUMN),
            "state_date": regexp_extract(date_str, rf"\A{_DATE_PATTERN}", 1).try_cast(
                "date"
            ),
            "ticket_link": coalesce(
                nullif(regexp_extract(link, hyperlink_pattern, 1), lit("")), link
            ),
            "dop_check": lower(recheck_flag),
        }
    )
    perimeter_cases = [
        when(col("ticket_link").startswith(company.site(name)), name)
        for name in company.perimeters
    ]
    return (
        rows
        if "db_type" in more
        else rows.withColumn("db_type", coalesce(*perimeter_cases))
    )


def _required_columns() -> dict[str, Column]:
    """Map each column that must be present and non-null to a predicate for the sheets that require it."""
    kind, always = col("sheet_kind"), lit(True)
    return {
        "ticket_id": always,
        "state_date": always,
        "ticket_link": kind == DAILY,
        COUNTER_COLUMN: kind.isin(MAIN, CLOSED),
    }


def row_validation_checks() -> dict[tuple[str, str], Column]:
    """Map each (column, problem) pair to a predicate that flags invalid rows in the output of `parse_rows`."""
    is_daily = col("sheet_kind") == DAILY
    positions = col("at")
    required = _required_columns()
    checks = {
        (name, "empty"): applies & positions[name].isNotNull() & isnull(name)
        for name, applies in required.items()
    }
    checks["ticket_link", "unknown_prefix"] = (
        is_daily & col("ticket_link").isNotNull() & col("db_type").isNull()
    )
    checks["dop_check", "not_true"] = is_daily & (col("dop_check") != "true")
    return checks


def find_sheet_problems(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """Return one row per sheet, column and problem, given the parsed `rows` with content. Valid sheets are omitted."""
    positions = col("at")
    row_checks = row_validation_checks()
    sheet_checks = {
        (name, "missing"): applies & positions[name].isNull()
        for name, applies in _required_columns().items()
    }
    sheet_checks |= {
        (name, "missing"): positions[name].isNull() for name in ("log", "com")
    }
    sheet_checks["folder", "unknown_category"] = ~col("sheet_kind").isin(
        DAILY, *WEEKLY_KINDS
    )

    def build_finding(name: str, problem: str, bad_rows: Column) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(problem).alias("problem"),
            bad_rows.alias("bad_rows"),
        )

    row_findings = [
        when(count_if(check) > 0, build_finding(*key, count_if(check)))
        for key, check in row_checks.items()
    ]
    sheet_findings = [
        when(check, build_finding(*key, lit(None).cast("long")))
        for key, check in sheet_checks.items()
    ]
    counts = rows.groupBy(*FILE_KEY).agg(
        F.count("*").alias("file_rows"), array(*row_findings).alias("findings")
    )
    findings = array_compact(
        concat(array(*sheet_findings), coalesce("findings", array()))
    )
    files = _files_with_headers(cells).join(counts, FILE_KEY, "left")
    return files.select(
        *FILE_KEY, inline(findings), zeroifnull("file_rows").alias("file_rows")
    )


def validate_sheets(
    cells: DataFrame, company: Company, quarantine_dir: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Quarantine invalid sheets and return the parsed rows of all sheets and their problems, both materialized."""
    spark = cells.sparkSession
    rows = (
        parse_rows(cells, company)
        .filter(col("has_content"))
        .drop("cells", "header", "names")
    )
    scratch_dir = scratch_path(spark, "sheet-rows")
    rows.write.parquet(scratch_dir)
    rows = spark.read.schema(rows.schema).parquet(scratch_dir)
    return rows, _quarantine(
        cells, find_sheet_problems(cells, rows), quarantine_dir, strict
    )


def get_valid_rows(
    cells: DataFrame, company: Company, quarantine_dir: str, strict: bool = False
) -> DataFrame:
    """Run `validate_sheets` and return only the rows of sheets that pass every check."""
    rows, problems = validate_sheets(cells, company, quarantine_dir, strict)
    return rows.join(problems, FILE_KEY, "left_anti")


def _quarantine(
    cells: DataFrame, problems: DataFrame, folder: str, strict: bool
) -> DataFrame:
    """Write the `problems` and the affected `files` to `folder`, and return the published problems.

    With `strict`, any problem raises before anything is written.
    """
    if strict:
        _raise_on_problems(problems, "review files have problems")
    problems = publish(problems, f"{folder}/problems")
    publish(
        cells.join(problems, FILE_KEY, "left_semi").select(*ROW_KEY, "cells"),
        f"{folder}/files",
    )
    return problems


def _raise_on_problems(report: DataFrame, message: str) -> None:
    """Raise `InputRejected` with a few example rows if the report is not empty."""
    examples = [", ".join(map(str, row)) for row in report.take(5)]
    if examples:
        raise InputRejected(f"{message}, such as: {'; '.join(examples)}")


def is_marked() -> Column:
    """Return whether `log` contains any non-whitespace characters. Never null."""
    return (btrim("log", lit(WHITE_SPACE)) != "").eqNullSafe(True)


def is_recheck() -> Column:
    """Return whether a row is only a recheck of a ticket rather than a cohort entry. Never null."""
    return col("dop_check").eqNullSafe("true")


def ticket_dedup_order() -> list[Column | str]:
    """Return the deduplication sort keys: marked rows first so no review is lost, then earliest date, then row key."""
    return [~is_marked(), "state_date", *ROW_KEY]


def deduplicate_tickets(rows: DataFrame) -> DataFrame:
    """Keep the first row per ticket, ordered by `ticket_dedup_order`."""
    row_number = F.row_number().over(
        Window.partitionBy("ticket_id").orderBy(*ticket_dedup_order())
    )
    return (
        rows.withColumn("choice", row_number).filter(col("choice") == 1).drop("choice")
    )


def _publish_weekly_cohorts(
    cells: DataFrame,
    out_dir: str,
    marked_dir: str | None,
    strict: bool,
    company: Company,
) -> DataFrame:
    """Validate the weekly sheets and write `all`, `main`, `report` and `quarantine` under `category_cohorts`.

    Main and closed sheets include a ticket in every week that its loss changes; only the first week is kept.
    """
    spark = cells.sparkSession
    kind = col("sheet_kind")
    output_path = f"{out_dir}/category_cohorts"
    cells = cells.filter(~kind.isin(DAILY, MARKS))
    if marked_dir is not None:
        marked_cells = spark.read.schema(REVIEW_FILES).parquet(
            f"{marked_dir}/marked_zero_losses/sheets"
        )
        cells = cells.filter(kind != ZERO_LOSSES).unionByName(
            marked_cells.withColumn("sheet_kind", lit(ZERO_LOSSES))
        )
    is_first_week = (kind == ZERO_LOSSES) | (col(COUNTER_COLUMN) == 1)
    if (
        strict
        and parse_rows(cells.filter(kind == MAIN), company)
        .filter(is_first_week)
        .isEmpty()
    ):
        raise InputRejected("the main cohort would be empty")
    columns = [
        "ticket_id",
        "state_date",
        "log",
        "com",
        kind.alias("category"),
        "file_name",
        "row_no",
    ]
    with replacing(spark, output_path) as staging_dir:
        rows = get_valid_rows(
            cells, company, f"{staging_dir}/quarantine", strict
        ).filter(is_first_week)
        all_cohort = deduplicate_tickets(rows).select(*columns)
        main_cohort = deduplicate_tickets(rows.filter(kind == MAIN)).select(*columns)
        run_concurrently(
            spark,
            lambda: all_cohort.write.options(**CSV_OPTIONS).csv(f"{staging_dir}/all"),
            lambda: main_cohort.write.options(**CSV_OPTIONS).csv(f"{staging_dir}/main"),
            lambda: _profile(rows, category=kind).write.parquet(
                f"{staging_dir}/report"
            ),
        )

    def read_published_cohort(name: str) -> DataFrame:
        cohort = (
            spark.read.schema(main_cohort.schema)
            .options(**CSV_OPTIONS)
            .csv(f"{output_path}/{name}")
        )
        return cohort.select(lit(name).alias("cohort"), "*")

    return read_published_cohort("all").unionByName(read_published_cohort("main"))


def _validate_marks(cells: DataFrame, company: Company) -> tuple[DataFrame, DataFrame]:
    """Return the materialized marks from valid mark sheets and the problems found in invalid ones.

    Mark sheets identify tickets by link. Marks are deduplicated by file name and ticket, preferring a non-empty `log`
    and then the first row. `listed` is the row count before deduplication.
    """
    spark = cells.sparkSession
    cells = cells.filter(col("sheet_kind") == MARKS)
    scratch_dir = scratch_path(spark, "marks")
    rows = parse_rows(cells, company).filter(col("has_content"))
    rows = rows.select(
        *ROW_KEY,
        "ticket_link",
        regexp_extract("ticket_link", rf"/tickets/{_DIGITS_PATTERN}/?\z", 1)
        .try_cast("long")
        .alias("ticket_id"),
        *(
            coalesce(btrim(name, lit(WHITE_SPACE)), lit("")).alias(name)
            for name in ("log", "com")
        ),
    )
    rows.write.parquet(f"{scratch_dir}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")

    missing = concat_ws(
        ",",
        *(
            when(col("at")[name].isNull(), name)
            for name in ("ticket_link", "log", "com")
        ),
    )
    header_report = _files_with_headers(cells).select(
        *FILE_KEY, lit("missing").alias("problem"), missing.alias("examples")
    )
    invalid_rows = rows.filter(col("ticket_id").isNull()).fillna(
        "(empty)", ["ticket_link"]
    )
    link_problems = _collect_examples(
        invalid_rows, FILE_KEY, ["row_no"], "ticket_link"
    ).withColumn("problem", lit("unreadable_link"))
    problems = header_report.filter(col("examples") != "").unionByName(link_problems)

    preferred_mark = min_by(
        struct("row_no", "log", "com"), struct(col("log") == "", "folder", "row_no")
    )
    marks = (
        rows.join(problems, FILE_KEY, "left_anti")
        .groupBy(*MARK_KEY)
        .agg(preferred_mark.alias("best"), F.count("*").alias("listed"))
        .select(*MARK_KEY, "best.*", "listed")
    )
    marks.write.parquet(f"{scratch_dir}/marks")
    return spark.read.schema(marks.schema).parquet(f"{scratch_dir}/marks"), problems


def _count_unmatched_marks(marks: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """Count each file's marks and orphans: non-empty marks whose ticket is not in the extract of the same name."""
    extract_keys = (
        extract_rows.select(*MARK_KEY).distinct().withColumn("in_extract", lit(True))
    )
    is_orphan = (col("log") != "") & col("in_extract").isNull()
    marks = marks.join(extract_keys, MARK_KEY, "left")
    examples = _collect_examples(
        marks.filter(is_orphan), ["file_name"], ["row_no", "ticket_id"], "ticket_id"
    )
    return (
        marks.groupBy("file_name")
        .agg(
            F.count("*").alias("marks"),
            count_if(col("log") != "").alias("filled_marks"),
            count_if(is_orphan).alias("orphans"),
        )
        .join(examples.withColumnRenamed("examples", "sample_ids"), "file_name", "left")
        .fillna("", ["sample_ids"])
    )


def _profile(rows: DataFrame, **grains: Column) -> DataFrame:
    """Compute row, ticket, duplicate and marked-ticket counts and the date range, by each grain and overall."""
    grains["total"] = lit("all")
    labels = [
        struct(lit(name).alias("grain"), label.alias("label"))
        for name, label in grains.items()
    ]
    return (
        rows.dropna(subset="ticket_id")
        .select("ticket_id", "state_date", "log", inline(array(*labels)))
        .groupBy("grain", "label", "ticket_id")
        .agg(
            F.count("*").alias("listed"),
            bool_or(is_marked()).alias("marked"),
            F.min("state_date").alias("first_date"),
            F.max("state_date").alias("last_date"),
        )
        .groupBy("grain", "label")
        .agg(
            F.sum("listed").alias("row_count"),
            F.count("*").alias("tickets"),
            F.sum(col("listed") - 1).alias("surplus"),
            count_if("marked").alias("marked_tickets"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def repeated_tickets(
    rows: DataFrame, source: str, within: Sequence[str] = ()
) -> DataFrame:
    """Count duplicate tickets by their combination of `source` values, with sample ticket IDs.

    Each combination is shuffled as one (name, count) entry per source, regardless of row count, and is expanded only
    in the final projection.
    """
    duplicates = (
        rows.dropna(subset="ticket_id")
        .groupBy(*within, "ticket_id", col(source).alias("name"))
        .agg(F.count("*").alias("copies"))
        .groupBy(*within, "ticket_id")
        .agg(
            sort_array(collect_list(struct("name", "copies"))).alias("seen"),
            F.sum("copies").alias("listed"),
        )
        .filter(col("listed") > 1)
    )
    keys = [*within, "seen"]
    source_names = flatten(
        transform(
            "seen",
            lambda entry: array_repeat(entry["name"], entry["copies"].cast("int")),
        )
    )
    return (
        duplicates.groupBy(*keys)
        .agg(F.count("*").alias("tickets"), F.sum("listed").alias("row_count"))
        .join(
            _collect_examples(
                duplicates, keys, ["ticket_id"], "ticket_id"
            ).withColumnRenamed("examples", "sample_ids"),
            keys,
        )
        .select(
            *within,
            array_join(source_names, " + ").alias("sources"),
            "tickets",
            "row_count",
            "sample_ids",
        )
    )


def _collect_examples(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    count: int = 10,
) -> DataFrame:
    """Collect the first `count` values per key into a comma-separated `examples` column for reporting."""
    sorted_examples = sort_array(
        collect_list(struct("place", col(value).cast("string").alias("text")))
    )
    return (
        rows.withColumn(
            "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(col("place") <= count)
        .groupBy(*keys)
        .agg(array_join(sorted_examples["text"], ",").alias("examples"))
    )
