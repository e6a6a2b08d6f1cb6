"""Staged writes that replace an output only once the new version is complete.

Results are written to a staging directory next to the target and then renamed into place, so a run that fails at any
stage leaves the existing output unchanged. The previous version is archived under `_replaced`, which readers ignore,
and can be reinstated with `restore`. Retention is up to the owner; this module never deletes an archived version.

A run may also overwrite a subset of a table's partitions. All are fully staged before the first is moved, all are
rolled back if any move fails, and they are archived and restored together.

A commit takes two renames per output or partition, which are instant on a file system but copies on an object store.
The renames are recorded in a write-ahead journal. If a run is killed mid-commit, the next run to write that output
finds the journal and rolls them back first. The protocol assumes a single writer.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lossbook.storage import exists, hadoop_path, names_in, list_partitions
from lossbook.tables import InputRejected

ARCHIVE_DIR = "_replaced"

# Marker file prefix for an archived version that holds only some partitions. The suffix is the partition column count.
_PARTITION_LEVELS_PREFIX = "_partition-levels-"
# Exists in an output's archive directory while a commit is in progress.
_JOURNAL_FILE = "unfinished-switch.json"

PartitionPredicate = Callable[[str], bool]
Move = tuple[str, str]


def every(value: str) -> bool:
    """Match every value of a partition column, so `publish_partitions` overwrites them all."""
    return True


def only_written(value: str) -> bool:
    """Match no values, so `publish_partitions` preserves partitions that receive no new rows."""
    return False


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, replacing any existing output, and return the table read back from storage."""
    spark = df.sparkSession
    with replacing(spark, path) as staged_path:
        df.write.parquet(staged_path)
    return spark.read.schema(df.schema).parquet(path)


def publish_partitions(df: DataFrame, table: str, **covers: PartitionPredicate) -> None:
    """Overwrite partitions of the Parquet `table` with `df`, leaving all other partitions untouched.

    `covers` maps each partition column, outermost first, to a predicate that takes a partition value as a string and
    returns whether it is in scope for this run. An in-scope partition that receives no rows is replaced with an empty
    one. Only in-scope partitions are listed, so the cost scales with the size of the run rather than the table.
    """
    spark = df.sparkSession
    recover(spark, table)
    parent, name = _split_path(spark, table)
    with staging_folder(spark, parent) as staging_dir:
        staged_path = f"{staging_dir}/{name}"
        df.write.partitionBy(*covers).parquet(staged_path)
        if not exists(spark, table):
            _move(spark, staged_path, table)
            return
        written_partitions = _list_matching_partitions(
            spark, staged_path, [every] * len(covers)
        )
        for stale_partition in (
            _list_matching_partitions(spark, table, list(covers.values()))
            - written_partitions
        ):
            df.drop(*covers).limit(0).write.parquet(f"{staged_path}{stale_partition}")
        _commit_partitions(spark, staged_path, table, len(covers))


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` if the block exits without an error.

    Everything written there is committed together, so a result is never paired with another run's report.
    """
    recover(spark, path)
    parent, name = _split_path(spark, path)
    with staging_folder(spark, parent) as staging_dir:
        yield f"{staging_dir}/{name}"
        _commit_table(spark, f"{staging_dir}/{name}", path)


@contextmanager
def staging_folder(
    spark: SparkSession, parent: str, prefix: str = "_next-"
) -> Iterator[str]:
    """Yield a temporary directory path under `parent` and delete it on exit. Use a `prefix` that readers ignore."""
    fs, staging_dir = hadoop_path(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
    try:
        yield staging_dir.toString()
    finally:
        fs.delete(staging_dir, True)


def list_archived_versions(spark: SparkSession, path: str) -> list[str]:
    """List the archived versions of `path`, oldest first. Each holds the full output or a subset of its partitions."""
    archive_dir = _archive_path(spark, path)
    return [
        f"{archive_dir}/{name}"
        for name in names_in(spark, archive_dir)
        if name.isdigit()
    ]


def restore(spark: SparkSession, path: str) -> None:
    """Restore the previous version of `path`. The current version is archived, so the restore can be undone.

    If a run was killed mid-commit, this restores the version that existed before that run.
    """
    if recover(spark, path):
        return
    versions = list_archived_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"{path} has no earlier version")
    markers = [
        name
        for name in names_in(spark, versions[-1])
        if name.startswith(_PARTITION_LEVELS_PREFIX)
    ]
    if markers:
        _commit_partitions(
            spark,
            versions[-1],
            path,
            int(markers[0].removeprefix(_PARTITION_LEVELS_PREFIX)),
        )
        _move(spark, versions[-1], f"{versions[-1]}-restored")
    else:
        _commit_table(spark, versions[-1], path)


def recover(spark: SparkSession, path: str) -> bool:
    """Roll back an interrupted commit to `path`, and return whether there was one.

    Publishing calls this automatically. An incremental job should call it before reading its own previous output. It is
    safe to retry if interrupted. The killed run's data returns to its staging directory, and its journal is archived.
    """
    journal_path = _journal_path(spark, path)
    parent = _split_path(spark, path)[0]
    fs, journal_file = hadoop_path(spark, journal_path)
    if not fs.exists(journal_file):
        return False
    with closing(fs.open(journal_file)) as stream:
        content = bytes(stream.readAllBytes())
    # A journal with no trailing newline was only partially written, so no moves have been applied.
    moves = json.loads(content) if content.endswith(b"\n") else []
    _roll_back_moves(
        spark, [(parent + source, parent + target) for source, target in moves]
    )
    _move(
        spark,
        journal_path,
        f"{_archive_path(spark, path)}/undone-{uuid.uuid4().hex}.json",
    )
    return True


def require_committed(spark: SparkSession, path: str) -> None:
    """Reject another job's output if it is partially committed. Only its writer can know that no run is active."""
    if exists(spark, _journal_path(spark, path)):
        raise InputRejected(
            f"{path} is half replaced; wait for the job that writes it, or run that job again"
        )


def _commit_table(spark: SparkSession, successor: str, path: str) -> None:
    archive_moves = (
        [(path, _next_version_path(spark, path))] if exists(spark, path) else []
    )
    _apply_moves(spark, path, [*archive_moves, (successor, path)])


def _commit_partitions(
    spark: SparkSession, successor: str, table: str, levels: int
) -> None:
    """Move the partitions of `successor` into the table, archiving the ones they replace as a new version."""
    parent, name = _split_path(spark, table)
    archived_version = _next_version_path(spark, table)
    with staging_folder(spark, parent) as staging_dir:
        staged_version = f"{staging_dir}/{name}"
        fs, marker_file = hadoop_path(
            spark, f"{staged_version}/{_PARTITION_LEVELS_PREFIX}{levels}"
        )
        fs.createNewFile(marker_file)
        moves = [(staged_version, archived_version)]
        for partition in sorted(
            _list_matching_partitions(spark, successor, [every] * levels)
        ):
            if exists(spark, f"{table}{partition}"):
                moves.append((f"{table}{partition}", f"{archived_version}{partition}"))
            else:
                # Archive an empty placeholder directory for a new partition, so that a restore removes its data.
                fs.mkdirs(hadoop_path(spark, f"{staged_version}{partition}")[1])
            moves.append((f"{successor}{partition}", f"{table}{partition}"))
        _apply_moves(spark, table, moves)


def _list_matching_partitions(
    spark: SparkSession, table: str, covers: Sequence[PartitionPredicate]
) -> set[str]:
    """Return the partitions that match the predicates, as path suffixes relative to `table`."""
    paths = [table]
    for matches in covers:
        paths = [
            path
            for parent in paths
            for value, path in list_partitions(spark, parent).items()
            if matches(value)
        ]
    return {path.removeprefix(table) for path in paths}


def _next_version_path(spark: SparkSession, path: str) -> str:
    last_version = max(
        (
            int(version.rpartition("/")[2])
            for version in list_archived_versions(spark, path)
        ),
        default=0,
    )
    return f"{_archive_path(spark, path)}/{last_version + 1:08}"


def _apply_moves(spark: SparkSession, path: str, moves: Sequence[Move]) -> None:
    """Apply the moves for `path` in order, rolling all back if one fails. Deleting the journal is the commit point."""
    fs, journal_file = hadoop_path(spark, _journal_path(spark, path))
    # Store paths relative to the output's parent, because the next run may access it through a different URI.
    parent = _split_path(spark, path)[0]
    relative_moves = [
        [hadoop_path(spark, uri)[1].toString().removeprefix(parent) for uri in move]
        for move in moves
    ]
    with closing(fs.create(journal_file, False)) as stream:
        stream.write(f"{json.dumps(relative_moves)}\n".encode())
    try:
        for move in moves:
            _move(spark, *move)
    except BaseException:
        _roll_back_moves(spark, moves)
        fs.delete(journal_file, False)
        raise
    if not fs.delete(journal_file, False):
        raise OSError(
            f"could not remove {journal_file.toString()}, so the next run will take this one back"
        )


def _roll_back_moves(spark: SparkSession, moves: Sequence[Move]) -> None:
    """Undo applied moves in reverse order. Detect them from the file system, as a failed move may have taken effect."""
    target_by_source = dict(moves)
    for source, target in reversed(moves):
        # A target that had to be archived first still holds the old output, unless its archive path exists.
        if exists(spark, target) and exists(
            spark, target_by_source.get(target, target)
        ):
            _move(spark, target, source)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    # Hadoop's rename would nest a directory inside an existing target, and reports most failures by returning false.
    if fs.exists(target_path) or not fs.rename(
        hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def _journal_path(spark: SparkSession, path: str) -> str:
    return f"{_archive_path(spark, path)}/{_JOURNAL_FILE}"


def _archive_path(spark: SparkSession, path: str) -> str:
    parent, name = _split_path(spark, path)
    return f"{parent}/{ARCHIVE_DIR}/{name}"


def _split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    parent, _, name = hadoop_path(spark, path)[1].toString().rpartition("/")
    return parent, name
