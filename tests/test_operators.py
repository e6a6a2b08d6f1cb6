"""Test the generic operators against brute-force reference implementations, with and without hot keys."""

import random
import statistics
from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit

from lossbook import Period, graphs, ledger, scans, study
from lossbook.labels import with_owner
from lossbook.tables import DAY, ID, TOTAL, schema_of
from lossbook.thresholds import bucket_review_value
from tests.building import collect_by_key, make_dataframe, collect_sorted_tuples
from tests.comparing import physical_plan


def make_bigint_df(spark, columns: str, rows) -> DataFrame:
    return make_dataframe(
        spark,
        schema_of(**dict.fromkeys(columns.split(), ID)),
        [dict(zip(columns.split(), row)) for row in rows],
    )


@pytest.mark.parametrize("slice_rows", [1, 7, 100_000])
def test_scan_matches_sequential_reference_for_any_slice_size(
    spark, configure, slice_rows
):
    configure({scans.SLICE_ROWS_SETTING: slice_rows})
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 0, 1, None, n]), n, rng.choice([None] * 8 + [n]))
        for n in range(300)
    ]
    expected = {}
    for key in {row[0] for row in rows}:
        key_rows = [row for row in rows if row[0] == key]
        running_totals = list(accumulate(row[1] for row in key_rows))
        for index, (_, step, _) in enumerate(key_rows):
            previous_values = [row[2] for row in key_rows[:index] if row[2] is not None]
            next_step = key_rows[index + 1][1] if index + 1 < len(key_rows) else None
            expected[step] = (
                previous_values[-1] if previous_values else None,
                next_step,
                running_totals[index],
            )

    sliced_df = scans.slice_hot_keys(
        make_bigint_df(spark, "key step value", rows), ["key"], ["step"]
    )
    step = col("step")
    scan_kwargs = dict(
        previous={"earlier": col("value")},
        following={"later": step},
        totals={"total": step},
    )
    scanned_df = scans.scan(sliced_df, ["key"], ["step"], **scan_kwargs)
    assert (scans.SLICE in sliced_df.columns) == (slice_rows < 100)
    assert collect_by_key(scanned_df, "step", "earlier", "later", "total") == expected


def test_hot_key_is_sliced_evenly_when_timestamps_tie(spark, configure):
    configure({scans.SLICE_ROWS_SETTING: 1600})
    skewed_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "0 AS instant", "id"
    )
    sliced_df = scans.slice_hot_keys(skewed_df, ["key"], ["instant", "id"])
    slice_sizes = collect_by_key(
        sliced_df.groupBy(scans.SLICE).count(), scans.SLICE, "count"
    )
    assert slice_sizes.pop(None) == 60_000
    assert sum(slice_sizes.values()) == 30_000 and max(slice_sizes.values()) < 2 * 1600


@pytest.mark.parametrize("how", ["inner", "left"])
def test_aqe_skew_join_between_aggregates_requires_rebalance(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    counts_df = spark.range(90_000).groupBy(expr("id % 90000").alias("key")).count()
    plans = []
    for joined_df in (
        skewed_df.join(counts_df.hint("rebalance"), "key", how),
        skewed_df.join(counts_df, "key", how),
    ):
        result_df = (
            joined_df.groupBy("key")
            .agg(F.sum("count").alias("rows"), F.sum(length("load")))
            .filter("rows > 1")
        )
        assert [row.rows for row in result_df.collect()] == [30_000]
        plans.append(physical_plan(result_df))
    assert ["skew=true" in plan for plan in plans] == [True, False]


def test_with_owner_joins_team_as_of_ticket_creation(spark):
    team_history = [
        dict(user_id=1, started_at="2025-01-10", team_name="A"),
        dict(user_id=1, started_at="2025-02-01"),
    ]
    timestamps = ["2025-01-09 23:59:59", "2025-01-10", "2025-01-31", "2030-01-01", None]
    tickets = [
        dict(ticket_id=n, owner_id=1, created_dt=timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    tickets.append(dict(ticket_id=9, created_dt=timestamps[2]))
    joined_df = with_owner(
        make_dataframe(spark, "tickets", tickets),
        make_dataframe(spark, "team_history", team_history),
    )
    assert collect_by_key(joined_df, "ticket_id", "team_name") == {
        0: None,
        1: "A",
        2: "A",
        3: None,
        4: None,
        9: None,
    }


def test_running_balances_match_brute_force_daily_totals(spark):
    rng = random.Random(5)
    period = Period(date(2025, 1, 5), date(2025, 1, 20))
    rows = [
        dict(
            valid_from=date(2025, 1, rng.randint(1, 28)),
            valid_to=date(2025, 1, rng.randint(1, 28)),
            amount=amount,
        )
        for amount in [*range(40), None]
    ]
    intervals_df = make_dataframe(
        spark, schema_of(valid_from=DAY, valid_to=DAY, amount=ID), rows
    )
    actual = collect_by_key(
        ledger.compute_running_balances(
            ledger.clip_validity_intervals(intervals_df, period),
            [],
            ["amount"],
            period.end,
        ),
        "state_date",
        "amount",
    )
    for day in (date(2025, 1, day_of_month) for day_of_month in range(5, 21)):
        expected = sum(
            row["amount"] or 0
            for row in rows
            if row["valid_from"] <= day < row["valid_to"]
        )
        assert (
            actual[max(change_date for change_date in actual if change_date <= day)]
            == expected
        )


def reference_cap_limits(values: list) -> tuple:
    sorted_values = sorted(
        (value for value in values if value and value > 0), reverse=True
    )
    gaps = [high >= 2 * low for high, low in zip(sorted_values, sorted_values[1:])] + [
        False
    ]
    top_run_length = gaps.index(False)
    groups = defaultdict(list)
    for value, group_id in zip(sorted_values, accumulate([0, *gaps])):
        groups[group_id].append(value)
    largest_group_id = max(
        groups, key=lambda group_id: (len(groups[group_id]), group_id), default=0
    )
    return sorted_values[top_run_length] if top_run_length else None, (
        groups[largest_group_id][0] if largest_group_id else None
    )


CAP_LIMIT_CASES = [
    ([1000, 400, 100, 90, 80], 100, 100),
    ([1000, 900, 100, 90, 80], None, 100),
    ([1000, 1000, 100, 90, 80], None, 100),
    ([100, 90, 10, 9], None, 10),
    ([200, 100], 100, 100),
    ([100, 90, 80, 1], None, None),
    ([0, 0, None, -5], None, None),
]


def test_binned_outlier_limits_match_full_sort(spark):
    assert [reference_cap_limits(case[0]) for case in CAP_LIMIT_CASES] == [
        case[1:] for case in CAP_LIMIT_CASES
    ]
    rng = random.Random(11)
    samples = [case[0] for case in CAP_LIMIT_CASES]
    for _ in range(400):
        cents = [
            rng.choice([2 ** rng.randrange(14), rng.randrange(1, 3000)])
            for _ in range(rng.randrange(1, 12))
        ]
        samples.append([Decimal(amount).scaleb(-2) for amount in cents])
    rows = [
        dict(study=key, measure=0, amount=amount)
        for key, values in enumerate(samples)
        for amount in values
    ]
    bins_df = study.gap_bins(
        make_dataframe(
            spark, schema_of(study=ID, measure=ID, amount=TOTAL), rows
        ).filter(col("amount") > 0)
    )
    for index, method in enumerate(("top_run", "body")):
        actual = collect_by_key(
            study.cap_limits(bins_df, method), "study", "cap_limit", "sum_after"
        )
        for key, values in enumerate(samples):
            limit = reference_cap_limits(values)[index]
            capped_sum = sum(
                min(value, limit or value) for value in values if value and value > 0
            )
            assert actual.get(key, (None, 0)) == (limit, capped_sum), values


def test_capping_preserves_signs_and_nulls(spark):
    amounts = [(1, 9, 1), (2, -9, 1), (3, None, 1), (4, 9, 2), (5, 0, 1)]
    amounts_df = make_bigint_df(
        spark, "n net study gross mail_sum dispute_sum", amounts
    )
    limits_df = make_bigint_df(
        spark, "study cap_limit", [(1, 5), (2, None)]
    ).withColumn("measure", lit("gross"))
    assert collect_by_key(study.with_caps(amounts_df, limits_df), "n", "net") == {
        1: 5,
        2: -5,
        3: None,
        4: 9,
        5: 0,
    }


def test_medians_are_exact_with_skewed_groups(spark, configure):
    configure({scans.SLICE_ROWS_SETTING: 10})
    rng = random.Random(2)
    groups = {
        key: [rng.randrange(1, 200) for _ in range(size)]
        for key, size in enumerate([1, 2, 3, 4, 500, 501])
    }
    groups[9] = [7, 7, 8, 8]
    rows = [
        (100 * key + 1, value)
        for key, values in groups.items()
        for value in [*values, 0]
    ]
    buckets_df = bucket_review_value(
        spark, "", dataset=make_bigint_df(spark, "losses gross", rows)
    )
    expected = {100 * key: statistics.median(values) for key, values in groups.items()}
    assert collect_by_key(buckets_df, "lower_edge", "median_impact") == expected


def test_bootstrap_is_independent_of_partitioning(spark):
    df = spark.range(300).selectExpr(
        "'a' AS study", "id AS ticket_id", "CAST(id % 7 AS decimal(30,2)) AS gross"
    )
    first_result, second_result = (
        collect_sorted_tuples(study.bootstrap_means(df.repartition(n), 50, seed=1))
        for n in (1, 5)
    )
    assert first_result == second_result
    assert first_result[0] == ("a", 0, 2.99, 300)
    assert statistics.mean(row[3] for row in first_result) == pytest.approx(
        300, rel=0.05
    )


def test_find_terminal_nodes_matches_sequential_traversal(spark):
    rng = random.Random(8)
    edges = (
        {n: n + 1 for n in range(100)}
        | {n: 50 for n in range(200, 300)}
        | {500: 500, 501: 502, 502: 501, 503: 501}
    )
    edges |= {n: rng.randrange(1000, 1110) for n in range(1000, 1100)}
    expected = {}
    for start in edges:
        node, depth = start, 0
        while node in edges and depth <= len(edges):
            node, depth = edges[node], depth + 1
        expected[start] = (None, None) if node in edges else (node, depth)
    terminal_nodes_df = graphs.find_terminal_nodes(
        make_bigint_df(spark, "node target", edges.items())
    )
    assert collect_by_key(terminal_nodes_df, "node", "target", "depth") == expected


def test_connected_components_match_brute_force(spark):
    rng = random.Random(4)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(-1, n) for n in range(100, 200)]
        + [(7, 7), (300, 301), (301, 300)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1200, 1300)) for _ in range(150)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    actual = defaultdict(set)
    for node, label in collect_by_key(
        graphs.connected_components(make_bigint_df(spark, "a b", edges)),
        "node",
        "component",
    ).items():
        actual[label].add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, component_by_node.values())
    )


def test_graph_operators_return_empty_results_without_edges(spark):
    assert graphs.connected_components(make_bigint_df(spark, "a b", [])).isEmpty()
    assert graphs.find_terminal_nodes(
        make_bigint_df(spark, "node target", [])
    ).isEmpty()
