"""Data skipping: filter a large table to a set of ids without scanning most of it.

A semi join drops non-matching rows, but only after reading them. Ids are assigned over time, so those of one day or
batch cluster in a few ranges. These ranges are computed first and pushed down to the scan, letting Parquet skip files,
row groups and pages. This helps on tables sorted by arrival time or by id, and never changes the result.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lossbook.storage import scratch_path

MAX_RANGES = 32

# The number of bins matches the size of Spark's bitmaps. Bin widths range from 1 to 2^54 ids.
_BINS, _WIDTH_BITS = 32_768, range(0, 55, 6)
# Gaps below this fraction of the total span are not worth an extra predicate per row.
_MIN_GAP = 1 / 256

Ranges = list[tuple[int, int]]


@dataclass(frozen=True)
class IdSet:
    """Materialized `rows`, with the `ranges` that cover all values of selected bigint columns."""

    rows: DataFrame
    ranges: dict[str, Ranges]

    @classmethod
    def of(cls, df: DataFrame, *id_cols: str) -> "IdSet":
        """Materialize `df` so Spark knows whether to broadcast it, and compute ranges for `id_cols` (default: all)."""
        path = scratch_path(df.sparkSession, "ids")
        df.write.parquet(path)
        materialized = df.sparkSession.read.schema(df.schema).parquet(path)
        return cls(materialized, covering_ranges(materialized, *id_cols or df.columns))

    def covers(self, id_col: str, column: str | None = None) -> Column:
        """Build a pushdown range predicate on `column` (default: `id_col`). It may also match nearby ids."""
        terms = [
            f"(`{column or id_col}` >= {lo}L AND `{column or id_col}` <= {hi}L)"
            for lo, hi in self.ranges[id_col]
        ]
        return expr(" OR ".join(terms) or "false")

    def restrict(self, df: DataFrame, id_col: str) -> DataFrame:
        """Return exactly the rows of `df` whose `id_col` is in this set."""
        return df.filter(self.covers(id_col)).join(
            self.rows.select(id_col), id_col, "left_semi"
        )


def get_full_histories(
    versions: DataFrame, ticket_ids: IdSet, entity_key: str
) -> DataFrame:
    """Return all versions of each entity that ever belonged to one of the tickets, as it may later move to another."""
    entity_ids = IdSet.of(
        ticket_ids.restrict(versions, "ticket_id").select(entity_key).distinct()
    )
    return entity_ids.restrict(versions, entity_key)


def covering_ranges(df: DataFrame, *id_cols: str) -> dict[str, Ranges]:
    """Return up to `MAX_RANGES` inclusive ranges per column that cover all its values and exclude the widest gaps.

    Runs a single fixed-size aggregation. Bin indices wrap around in a bitmap, so only the bitmap with the narrowest
    bins that span the values without wrapping is used.
    """

    def build_stats_expr(name: str) -> Column:
        bitmaps = (
            f"bitmap_construct_agg(shiftright(`{name}`, {bits}) & {_BINS - 1})"
            for bits in _WIDTH_BITS
        )
        return expr(
            f"struct(min(`{name}`), max(`{name}`), array({', '.join(bitmaps)}))"
        )

    [column_stats] = df.agg(*map(build_stats_expr, id_cols)).collect()
    return {
        name: _ranges_from_bitmaps(*stats) for name, stats in zip(id_cols, column_stats)
    }


def _ranges_from_bitmaps(
    min_id: int | None, max_id: int | None, bitmaps: list[bytes]
) -> Ranges:
    if min_id is None:
        return []
    bits = min(
        bits for bits in _WIDTH_BITS if (max_id >> bits) - (min_id >> bits) < _BINS
    )
    first_bin = min_id >> bits
    occupied = np.unpackbits(
        np.frombuffer(bitmaps[_WIDTH_BITS.index(bits)], np.uint8), bitorder="little"
    )
    bins = np.flatnonzero(np.roll(occupied, -(first_bin % _BINS)))
    gaps = np.diff(bins) - 1
    splits = np.argsort(-gaps, kind="stable")[: MAX_RANGES - 1]
    splits = np.sort(splits[gaps[splits] > bins[-1] * _MIN_GAP])
    starts = [min_id, *((first_bin + int(bins[split + 1])) << bits for split in splits)]
    ends = [
        *(((first_bin + int(bins[split]) + 1) << bits) - 1 for split in splits),
        max_id,
    ]
    return list(zip(starts, ends))
