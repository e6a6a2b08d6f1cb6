"""Corpus-wide line deduplication by winnowing over line hashes, using only built-in Spark functions.

Within each document, every sliding window of lines selects its minimum-hash k-gram as a fingerprint. Identical
windows select the same k-gram, so a duplicate run of lines always contains a duplicate fingerprint. Occurrences of
those fingerprints are extended in both directions and joined to the first occurrence with the same extension.
Remaining runs that are shorter than a window, such as single lines, are then looked up directly.
Each occurrence is joined only to the first one, so a passage present in every document costs one row per copy.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lossbook.llm.corpus import read_corpus
from lossbook.llm.hot_keys import salted_lookup
from lossbook.storage import releasing_shuffles, scratch_path

_DOCUMENT_KEYS = ["doc", "text_hash"]
_PADDING = " \t\v\f\r"


def dedup_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate lines from every document, except for duplicates that are both short and infrequent."""
    docs = read_corpus(spark, source, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_run: int = 3,
    gram: int = 2,
    min_words: int = 6,
    min_copies: int = 10,
) -> DataFrame:
    """Remove runs of one or more lines that also start earlier in the corpus, ignoring likely coincidental matches.

    A duplicate run is removed if it has at least `min_run` lines, has at least `min_words` whitespace-separated
    words, or occurs at least `min_copies` times in the corpus, including the first occurrence.

    Occurrences are ordered by `doc_id`, then by position in the document, and are matched against the original
    input. Lines are split on line feeds and trimmed before comparison. Blank lines neither count toward a run
    nor break it, and are removed only when they fall inside a removed run. `gram`, the number of lines per
    fingerprint, affects only performance.

    Every row is returned with its updated `text`, original `n_lines` and `n_removed_lines`. Null text stays
    null; null and empty texts have zero lines. Null ids sort last, different texts with the same id are ordered by
    hash, and rows with the same id and text are treated as one document and get the same result. Long texts are
    not truncated, empty input returns no rows, and other columns pass through regardless of their names.
    """
    n_lines = when(col("row.text") != "", size(split("row.text", "\n"))).otherwise(0)
    cleaned_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_lines", n_lines.cast("long"))
        .withField("n_removed_lines", zeroifnull(array_size("deleted")).cast("long"))
    )
    return (
        _deduplicate_document_lines(docs, min_run, gram, min_words, min_copies)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def without_repeated_lines(
    docs: DataFrame,
    *,
    word_floor: int = 1,
    min_run: int = 3,
    gram: int = 2,
    min_words: int = 6,
    min_copies: int = 10,
) -> DataFrame:
    """Deduplicate as in `remove_repeated_lines`, dropping documents that become empty or fall below `word_floor` words."""

    def has_min_words(col_name: str, min_count: int) -> Column:
        return col(col_name).rlike(rf"\A(?:\s*+\S++){{{min_count}}}")

    became_too_short = ~has_min_words("text", 1) | (
        has_min_words("row.text", word_floor) & ~has_min_words("text", word_floor)
    )
    return (
        _deduplicate_document_lines(docs, min_run, gram, min_words, min_copies)
        .filter(col("deleted").isNull() | ~became_too_short)
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _deduplicate_document_lines(
    docs: DataFrame, min_run: int, gram: int, min_words: int, min_copies: int
) -> DataFrame:
    """Return the new `text` and `deleted` line numbers, with input columns nested in `row` to avoid name collisions."""
    if not 1 <= gram <= min_run:
        raise ValueError("gram must be between 1 and min_run")
    spark = docs.sparkSession
    scratch_dir = scratch_path(spark, "repeated-lines")
    keyed_docs = docs.select(
        struct("*").alias("row"),
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc"),
        xxhash64("text").alias("text_hash"),
    )

    def materialize(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{scratch_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}")

    def explode_line_numbers(runs: DataFrame) -> DataFrame:
        return runs.select(
            *_DOCUMENT_KEYS, explode(sequence("start", "last")).alias("line")
        )

    def collect_deleted_lines(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*_DOCUMENT_KEYS).agg(collect_set("line").alias("deleted"))

    position = struct(*_DOCUMENT_KEYS, "start")
    copy_count = col("copies")
    occurrence_aggs = [F.min(position).alias("first"), count("*").alias("copies")]
    is_duplicate = position > col("first")
    with releasing_shuffles(spark):
        hashed_docs = materialize(
            keyed_docs.select(
                *_DOCUMENT_KEYS, _hash_lines(col("row.text"), min_words).alias("lines")
            ),
            "lines",
        )
        fingerprints = materialize(
            _select_fingerprints(hashed_docs, min_run, gram), "fingerprints"
        )

        # Here and below, rebalance between the aggregation and the join so Spark can split skewed partitions.
        duplicate_fingerprints = (
            fingerprints.groupBy("fingerprint").count().filter(col("count") > 1)
        )
        matches = fingerprints.join(
            duplicate_fingerprints.hint("rebalance"), "fingerprint", "left_semi"
        )
        runs = materialize(
            matches.select(
                *_DOCUMENT_KEYS,
                "fingerprint",
                inline(_fingerprint_extensions(min_run, gram)),
            ),
            "runs",
        )
        run_stats = (
            runs.groupBy("fingerprint", "run")
            .agg(*occurrence_aggs)
            .filter(copy_count > 1)
        )
        duplicate_runs = runs.join(
            run_stats.hint("rebalance"), ["fingerprint", "run"]
        ).filter(is_duplicate)
        deleted_lines = materialize(
            collect_deleted_lines(explode_line_numbers(duplicate_runs)), "winnowed"
        )

        if min_run > 1:
            # Deduplicate rows with the same id and text so they do not inflate line frequencies.
            hashed_docs = hashed_docs.dropDuplicates(_DOCUMENT_KEYS).join(
                deleted_lines.hint("merge"), _DOCUMENT_KEYS, "left"
            )
            hashed_docs = materialize(
                hashed_docs.select(
                    *_DOCUMENT_KEYS, _flag_retained_lines().alias("lines")
                ),
                "open-lines",
            )
            short_runs = hashed_docs.select(
                *_DOCUMENT_KEYS, inline(_short_runs(min_run, min_words))
            )
            # Count all occurrences, but look up only those that winnowing has not fully removed.
            run_stats = short_runs.groupBy("run").agg(
                *occurrence_aggs, count_if("is_open").alias("key_rows")
            )
            run_stats = materialize(
                run_stats.filter((copy_count > 1) & (col("key_rows") > 0)), "short-runs"
            )
            duplicate_runs = salted_lookup(
                short_runs.filter(col("is_open")), run_stats, "run", position
            )
            duplicate_runs = duplicate_runs.filter(
                is_duplicate & (col("is_long") | (copy_count >= min_copies))
            )
            winnowed_lines = deleted_lines.select(*_DOCUMENT_KEYS, explode("deleted"))
            deleted_lines = materialize(
                collect_deleted_lines(
                    explode_line_numbers(duplicate_runs).union(winnowed_lines)
                ),
                "deleted",
            )

    def concat_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(_window_starts(lines, 1), col("deleted"))
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per retained line.
    deduplicated_text = transform(
        array(split("row.text", "\n")), concat_retained_lines
    )[0]
    # Use a sort-merge join: deletions grow with the corpus, and their compressed Parquet size understates the broadcast size.
    joined_docs = keyed_docs.join(deleted_lines.hint("merge"), _DOCUMENT_KEYS, "left")
    return joined_docs.withColumn(
        "text",
        when(col("deleted").isNull(), col("row.text")).otherwise(deduplicated_text),
    )


def _hash_lines(text: Column, min_words: int) -> Column:
    """Return each non-blank line's `number`, `hash` and `words` count, which is only needed up to `min_words`."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        word_count = size(split(line, f"[{_PADDING}]+", min_words))
        line_struct = struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            word_count.alias("words"),
        )
        return when(line != "", line_struct)

    trimmed_lines = transform(
        split(text, "\n"), lambda line: btrim(line, lit(_PADDING))
    )
    return array_compact(transform(trimmed_lines, build_line_struct))


def _select_fingerprints(hashed_docs: DataFrame, min_run: int, gram: int) -> DataFrame:
    """Return each winnowed `fingerprint` and the context lines (`around`) needed to extend it to `min_run` lines."""
    max_offset = min_run - gram
    lines, grams = col("lines"), col("grams")

    def build_gram(start: Column) -> Column:
        gram_hash = xxhash64(*(lines[start + offset].hash for offset in range(gram)))
        return struct(gram_hash.alias("hash"), start.alias("at"))

    def find_min_hash_position(start: Column) -> Column:
        return array_min(
            array(*(grams[start + offset] for offset in range(max_offset + 1)))
        ).at

    def build_fingerprint_struct(position: Column) -> Column:
        context_lines = array(
            *(get(lines, position + offset) for offset in range(-max_offset, min_run))
        )
        return struct(
            grams[position].hash.alias("fingerprint"), context_lines.alias("around")
        )

    min_positions = array_distinct(
        transform(_window_starts(lines, min_run), find_min_hash_position)
    )
    docs_with_grams = hashed_docs.withColumn(
        "grams", transform(_window_starts(lines, gram), build_gram)
    )
    return docs_with_grams.select(
        *_DOCUMENT_KEYS, inline(transform(min_positions, build_fingerprint_struct))
    )


def _flag_retained_lines() -> Column:
    """Add an `is_open` flag to each element of `lines`, true if the line is not in `deleted`."""
    deleted_lines = coalesce("deleted", array())
    maps_by_line_number = map_from_arrays("lines.number", "lines"), map_from_arrays(
        deleted_lines, deleted_lines
    )
    flagged_lines = map_zip_with(
        *maps_by_line_number,
        lambda _, line, deletion: line.withField("is_open", deletion.isNull()),
    )
    return sort_array(array_compact(map_values(flagged_lines)))


def _short_runs(min_run: int, min_words: int) -> Column:
    """Return all runs under `min_run` lines, flagged `is_long` (meets `min_words`) and `is_open` (may have retained lines)."""

    def build_runs(width: int) -> Column:
        def build_run(start: Column) -> Column:
            lines = [col("lines")[start + offset] for offset in range(width)]
            # A blank line between two deleted lines may not have been deleted itself.
            has_blank = lines[-1].number - lines[0].number >= width
            return struct(
                xxhash64(*(line.hash for line in lines)).alias("run"),
                lines[0].number.alias("start"),
                lines[-1].number.alias("last"),
                (sum(line.words for line in lines) >= min_words).alias("is_long"),
                array_max(array(has_blank, *(line.is_open for line in lines))).alias(
                    "is_open"
                ),
            )

        return transform(_window_starts(col("lines"), width), build_run)

    return concat(*(build_runs(width) for width in range(1, min_run)))


def _window_starts(values: Column, width: int) -> Column:
    """Return the start index of every full sliding window of `width` elements."""
    return when(
        size(values) >= width, sequence(lit(0), size(values) - width)
    ).otherwise(array())


def _fingerprint_extensions(min_run: int, gram: int) -> Column:
    """Return every run of `min_run` lines formed by extending a fingerprint backward and forward.

    A longer match consists of overlapping runs of this length, so removing them all removes the entire match.
    """
    runs = []
    for start_index in range(min_run - gram + 1):
        lines = [col("around")[start_index + offset] for offset in range(min_run)]
        first_line = lines[0].number
        last_line = lines[-1].number
        run_hash = xxhash64(*(line.hash for line in lines))
        run = struct(
            run_hash.alias("run"), first_line.alias("start"), last_line.alias("last")
        )
        runs.append(when(first_line.isNotNull() & last_line.isNotNull(), run))
    return array_compact(array(*runs))
