"""Export tickets to review sheets, preserving any existing reviewer annotations.

An export is an upsert keyed on ticket ID, and the existing sheets are its only state. Exported columns are
overwritten. All other cells are annotations and move with the ticket: review marks, reviewer-added columns, and notes
entered beside the table. Existing rows missing from the export are preserved, as are the order and spelling of each
sheet's column headers.

Exported values are stored as an array in column order. Annotations are stored with a column key made up of the column
name and its occurrence index, because names may be duplicated or empty.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    inline,
    lag,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lossbook.sheet_files import read_sheet_folder, get_file_signatures, write_sheets
from lossbook.sheets import HEADER_ALIASES, normalize_header, parse_bigint
from lossbook.storage import scratch_path
from lossbook.tables import REVIEW_FILES, InputRejected

MARK_COLUMNS = ("log", "com")
# Merge actions, grouped by whether the row remains in the sheet or is removed (moved to another sheet or withdrawn).
STAYING = ("added", "renewed", "kept")
GONE = ("moved_out", "withdrawn")


def hand_out(
    tickets_df: DataFrame,
    folder: str,
    sheet_names: Collection[str],
    order_by: Sequence[Column],
    withdraw: Column | None = None,
) -> DataFrame:
    """Upsert `tickets_df` (one row per `ticket_id`) into the sheets given by `file_name`; return a per-sheet report.

    `sheet_names` lists the sheets for the interval; no others are read or written. Each is re-sorted by `order_by`,
    then by ticket. An existing row with no incoming match is deleted if it satisfies `withdraw` and has no
    annotations. Both `order_by` and `withdraw` are expressions over the columns of `tickets_df`.

    A ticket reassigned to another listed sheet moves there with its marks. Duplicate rows for a ticket are reduced to
    one per distinct set of annotations. A sheet that is unreadable or is missing `ticket_id`, `log` or `com` is
    skipped: the report gives its `problem` and the number of tickets `held_back` for a later run.

    Each sheet is replaced atomically, and a moved row is deleted from its old sheet only after it is written to the
    new one. A failed run therefore loses no rows or marks, and rerunning it completes the export.
    """
    spark = tickets_df.sparkSession
    export_schema = tickets_df.drop("file_name").schema
    action = col("action")
    scratch_dir = scratch_path(spark, "hand-out")

    def materialize(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{scratch_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}")

    # Materialize the incoming rows first to minimize the time between reading and replacing the sheets.
    export_values = array(*(col(name).cast("string") for name in export_schema.names))
    incoming_df = materialize(
        tickets_df.select("file_name", "ticket_id", export_values.alias("shown")),
        "fresh",
    )
    signatures = get_file_signatures(spark, folder, set(sheet_names))
    cells = (
        read_sheet_folder(spark, folder, signatures)
        if signatures
        else spark.createDataFrame([], REVIEW_FILES).limit(0)
    )
    layouts_df = materialize(_infer_sheet_layouts(cells), "layouts")
    invalid_layouts_df = layouts_df.dropna(subset="problem")
    valid_layouts_df = layouts_df.filter(col("problem").isNull())

    merged_df = _merged(
        incoming_df.join(invalid_layouts_df, "file_name", "left_anti"),
        _parse_existing_rows(cells, valid_layouts_df, export_schema.names),
    )
    typed_columns = {
        field.name: col("shown")[index].try_cast(field.dataType)
        for index, field in enumerate(export_schema)
    }
    del typed_columns["ticket_id"]
    if withdraw is not None:
        should_withdraw = (
            (action == "kept")
            & (size("written") == 0)
            & col("ticket_id").isNotNull()
            & withdraw
        )
        merged_df = merged_df.withColumns(typed_columns).withColumn(
            "action", when(should_withdraw, "withdrawn").otherwise(action)
        )
    # With no existing sheets there is nothing to join, and the incoming rows are already materialized.
    merged_df = (
        materialize(merged_df.drop(*typed_columns), "merged")
        if signatures
        else merged_df
    ).withColumns(typed_columns)

    def write(sheets_df: DataFrame, *actions: str) -> None:
        rows_df = merged_df.filter(action.isin(*actions))
        formatted_df = _format_sheets(
            rows_df,
            sheets_df.distinct().join(valid_layouts_df, "file_name", "left"),
            export_schema.names,
            order_by,
        )
        signatures.update(write_sheets(formatted_df, folder, signatures))

    write(merged_df.select("file_name"), *STAYING, "moved_out")
    moved_from_df = merged_df.filter(action == "moved_out").select("file_name")
    if not moved_from_df.isEmpty():
        write(moved_from_df, *STAYING)

    held_back_df = incoming_df.join(
        invalid_layouts_df, "file_name", "left_semi"
    ).select("file_name", lit("held_back").alias("action"))
    events_df = merged_df.select("file_name", "action").unionByName(held_back_df)
    action_counts = [
        count_if(action == name).alias(name) for name in (*STAYING, *GONE, "held_back")
    ]
    with_problems_df = events_df.unionByName(
        invalid_layouts_df.select("file_name", "problem"), allowMissingColumns=True
    )
    return with_problems_df.groupBy("file_name").agg(
        *action_counts, F.max("problem").alias("problem")
    )


def require_all_sheets_exported(report_df: DataFrame) -> None:
    """Raise `InputRejected` if the export skipped any sheet."""
    if (
        skipped_sheets := report_df.dropna(subset="problem")
        .orderBy("file_name")
        .take(5)
    ):
        details = "; ".join(
            f"{sheet.file_name} {sheet.problem} ({sheet.held_back} tickets)"
            for sheet in skipped_sheets
        )
        raise InputRejected(
            f"some sheets were left as they are and their tickets held back, such as: {details}"
        )


def _key(name: str) -> str:
    return f"0:{HEADER_ALIASES.get(name, name)}"


def _keys(names: Sequence[str]) -> Column:
    return lit([_key(name) for name in names])


def _infer_sheet_layouts(cells: DataFrame) -> DataFrame:
    """Return each existing sheet's `header` (padded to its widest row), column `keys` and any validation `problem`."""
    header, names = col("header"), col("names")

    def build_column_key(name: Column, index: Column) -> Column:
        return concat_ws(
            ":", index - size(array_remove(F.slice(names, 1, index), name)), name
        )

    missing_columns = array_except(lit(["ticket_id", *MARK_COLUMNS]), names)
    problem = when(size(header) == 0, "cannot be read").when(
        size(missing_columns) > 0,
        concat(lit("lacks "), array_join(missing_columns, ", ")),
    )
    padded_header = concat(header, array_repeat(lit(""), col("width") - size(header)))
    return (
        cells.groupBy("file_name")
        .agg(
            F.max(when(col("row_no") == 0, col("cells"))).alias("header"),
            F.max(size("cells")).alias("width"),
        )
        .withColumn("names", normalize_header(padded_header))
        .select(
            "file_name",
            padded_header.alias("header"),
            transform(names, build_column_key).alias("keys"),
            problem.alias("problem"),
        )
    )


def _parse_existing_rows(
    cells: DataFrame, layouts_df: DataFrame, export_columns: Sequence[str]
) -> DataFrame:
    """Split non-empty data rows into previously exported values (`was_shown`) and annotations (`written`)."""
    export_keys = _keys(export_columns)
    cells_by_key = map_from_arrays(
        "keys", transform("keys", lambda _, index: get("cells", index))
    )
    annotations = F.filter(
        map_entries("filled"), lambda entry: ~array_contains(export_keys, entry["key"])
    )
    return (
        cells.filter((col("row_no") > 0) & (size("cells") > 0))
        .join(layouts_df, "file_name")
        .withColumn("filled", map_filter(cells_by_key, lambda _, value: value != ""))
        .select(
            col("file_name").alias("stored_in"),
            "row_no",
            parse_bigint(col("filled")[_key("ticket_id")]).alias("ticket_id"),
            transform(export_keys, lambda key: col("filled")[key]).alias("was_shown"),
            sort_array(annotations).alias("written"),
        )
    )


def _merged(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Merge incoming and existing rows, emitting an `action` for each row's current and previous `file_name`."""
    is_incoming = col("file_name").isNotNull()
    is_existing = col("stored_in").isNotNull()
    annotations = col("written")
    previous_annotations = lag(annotations).over(
        Window.partitionBy("ticket_id").orderBy(
            annotations.desc(), "stored_in", "row_no"
        )
    )
    is_duplicate = previous_annotations.isNotNull() & (
        (size(annotations) == 0) | (annotations == previous_annotations)
    )

    def build_action(sheet_column: str, action: Column | str) -> Column:
        return struct(col(sheet_column).alias("file_name"), lit(action).alias("action"))

    actions = array(
        when(~is_incoming, build_action("stored_in", "kept"))
        .when(~is_existing, build_action("file_name", "added"))
        .when(~col("is_copy"), build_action("file_name", "renewed")),
        when(
            col("stored_in") != col("file_name"), build_action("stored_in", "moved_out")
        ),
    )
    return incoming_df.join(
        existing_df.withColumn("is_copy", is_duplicate), "ticket_id", "full"
    ).select(
        inline(array_compact(actions)),
        "ticket_id",
        "row_no",
        coalesce("shown", "was_shown").alias("shown"),
        coalesce(annotations, array()).alias("written"),
    )


def _format_sheets(
    rows_df: DataFrame,
    layouts_df: DataFrame,
    export_columns: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Build each sheet's header and numbered data rows, appending any missing columns that its rows need."""
    standard_columns = [*export_columns, *MARK_COLUMNS]
    labels_by_key = map_from_arrays(_keys(standard_columns), lit(standard_columns))
    annotation_keys_df = (
        rows_df.select("file_name", explode("written.key").alias("key"))
        .groupBy("file_name")
        .agg(sort_array(collect_set("key")).alias("carried"))
    )
    header, keys, annotation_keys = (
        coalesce(name, array()) for name in ("header", "keys", "carried")
    )
    new_keys = array_except(concat(_keys(standard_columns), annotation_keys), keys)
    new_labels = transform(
        new_keys,
        lambda key: coalesce(labels_by_key[key], regexp_replace(key, "^[0-9]+:", "")),
    )
    layouts_df = layouts_df.join(annotation_keys_df, "file_name", "left").select(
        "file_name",
        concat(keys, new_keys).alias("keys"),
        concat(header, new_labels).alias("header"),
    )
    # Resolve each column's position in the exported values once per sheet to avoid a name lookup in every row.
    export_positions = transform(
        "keys", lambda key: array_position(_keys(export_columns), key).cast("int")
    )

    def get_cell_value(export_position: Column, column_index: Column) -> Column:
        annotation = map_from_entries("written")[get("keys", column_index)]
        return when(export_position > 0, get("shown", export_position - 1)).when(
            size("written") > 0, annotation
        )

    sheet_window = Window.partitionBy("file_name").orderBy(
        *order_by, asc_nulls_last("ticket_id"), "row_no", "written"
    )
    body_df = (
        rows_df.select(
            "file_name",
            row_number().over(sheet_window).alias("row_no"),
            "shown",
            "written",
        )
        .join(layouts_df.withColumn("places", export_positions), "file_name")
        .select(
            "file_name", "row_no", transform("places", get_cell_value).alias("cells")
        )
    )
    return body_df.union(layouts_df.select("file_name", lit(0), "header"))
