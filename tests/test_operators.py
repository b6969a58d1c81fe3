"""Tests that skew-resistant operators match brute-force results and spread hot keys across partitions."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id

from martwright.operators.components import connected_components, group_by_shared_values
from martwright.operators.json_columns import with_json_array, with_json_object
from martwright.operators.percentiles import exact_percentiles
from martwright.operators.rows import repeat_rows, repartition_if_small
from martwright.operators.sessions import event_spans, merge_spans
from martwright.operators.skew import (
    HotKeys,
    salted_join,
    splittable_join,
    with_group_aggregates,
)
from martwright.operators.timeline import Timeline, as_of_join
from martwright.schemas import LONG, TEXT, schema
from martwright.session import settings
from tests.support import (
    NO_BROADCAST_CONFIG,
    LOW_SKEW_THRESHOLD_CONFIG,
    to_multiset,
    get_final_plan,
    table,
)

START = datetime(2024, 7, 1)
NO_COALESCE_CONFIG = NO_BROADCAST_CONFIG | {
    "spark.sql.adaptive.coalescePartitions.enabled": False
}


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_path(request):
    if request.param == "hot keys":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 600,000 rows, two thirds of which have key 0."""
    return spark.range(0, 600_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "id"
    )


def largest_partition_fraction(df) -> float:
    partition_stats = df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats.collect()]
    return max(sizes) / sum(sizes)


def skewed_key(rng: Random) -> str | None:
    return rng.choice(["hot", "hot", None, f"key-{rng.randrange(30)}"])


def test_detects_only_hot_keys(lopsided):
    hot_keys = HotKeys.find(lopsided, ["key"])
    assert to_multiset(
        lopsided.where(hot_keys.hold_row()).select("key").distinct()
    ) == to_multiset([(0,)])
    assert not HotKeys.find(lopsided, ["id"])


def test_timeline_matches_brute_force(spark, either_path):
    rng = Random(1)
    rows = [
        (skewed_key(rng), at, rng.choice([None, None, None, at])) for at in range(300)
    ]
    input_df = table(spark, "key string, at int, value int", rows)
    value = col("value")
    result = Timeline(input_df, ["key"], ["at"]).annotate(
        input_df,
        previous={"before": value},
        following={"after": value},
        running={"total": value},
    )

    def compute_expected_row(key, at, value):
        key_values = [v for k, _, v in rows if k == key and v is not None]
        before = [v for v in key_values if v < at]
        after = [v for v in key_values if v > at]
        running_values = [v for v in key_values if v <= at]
        total = sum(running_values) if running_values else None
        return (
            key,
            at,
            value,
            max(before, default=None),
            min(after, default=None),
            total,
        )

    assert to_multiset(result) == to_multiset(
        compute_expected_row(*row) for row in rows
    )


def test_timeline_is_correct_when_window_buffers_spill(spark):
    df = spark.range(30_000).selectExpr(
        "0 AS key", "id", "if(id % 3 = 0, string(id), NULL) text"
    )
    spill_config = {
        f"spark.sql.windowExec.buffer.{s}.threshold": 500
        for s in ("in.memory", "spill")
    }
    with settings(spark, spill_config):
        result = Timeline(df, ["key"], ["id"]).annotate(
            df, previous={"before": col("text")}, following={"after": col("text")}
        )
        is_correct = (
            "before = string((id - 1) div 3 * 3) AND after = string(id div 3 * 3 + 3)"
        )
        assert result.where(is_correct).count() == 30_000 - 4


def test_timeline_distributes_hot_key(spark, lopsided):
    with settings(spark, NO_COALESCE_CONFIG):
        ranked = Timeline(lopsided, ["key"], ["id"]).annotate(
            lopsided, running={"rank": lit(1)}
        )
        assert largest_partition_fraction(ranked) < 0.4
        assert ranked.agg(F.max("rank")).first()[0] == 400_001


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force(spark, either_path, forward):
    rng = Random(2)

    def make_random_row():
        timestamp = START + timedelta(minutes=rng.randrange(40))
        return skewed_key(rng), timestamp if rng.random() < 0.9 else None

    rows = [make_random_row() for _ in range(300)]
    events = {make_random_row() for _ in range(40)}
    result = as_of_join(
        table(spark, "key string, at timestamp_ntz", rows),
        table(spark, "key string, since timestamp_ntz", events),
        *(["key"], "at", "since", forward),
    )

    def compute_expected_row(key, at):
        times = [since for k, since in events if key and at and since and k == key]
        if forward:
            return key, at, min((since for since in times if since >= at), default=None)
        return key, at, max((since for since in times if since <= at), default=None)

    assert to_multiset(result) == to_multiset(
        compute_expected_row(*row) for row in rows
    )


def test_as_of_join_distributes_duplicate_rows(spark, lopsided):
    duplicates_df = lopsided.selectExpr("key", f"TIMESTAMP_NTZ '{START}' AS at")
    events = table(spark, "key long, since timestamp_ntz", [(0, START)])
    with settings(spark, NO_COALESCE_CONFIG):
        joined = as_of_join(duplicates_df, events, ["key"], "at", "since")
        assert largest_partition_fraction(joined) < 0.4
        assert joined.where("since = at").count() == 400_001


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_plain_join(spark, tiny_tasks, how):
    rng = Random(3)
    input_df = table(
        spark, "key string, n int", [(skewed_key(rng), n % 50) for n in range(300)]
    )
    lookup_df = table(
        spark, "key string, m int", [(skewed_key(rng), m) for m in range(12)]
    )
    expected = to_multiset(input_df.join(lookup_df, "key", how))
    assert to_multiset(salted_join(input_df, lookup_df, ["key"], how)) == expected
    assert to_multiset(splittable_join(input_df, lookup_df, ["key"], how)) == expected


def test_salted_join_distributes_hot_key_and_rejects_full_outer_join(spark, lopsided):
    key_counts = lopsided.groupBy("key").count()
    with settings(spark, NO_COALESCE_CONFIG):
        assert largest_partition_fraction(lopsided.join(key_counts, "key")) > 0.66
        assert (
            largest_partition_fraction(salted_join(lopsided, key_counts, ["key"])) < 0.4
        )
    with pytest.raises(ValueError, match="full"):
        salted_join(lopsided, key_counts, ["key"], "full")


def test_aqe_handles_skew_in_splittable_join_but_not_plain_join(spark, lopsided):
    key_counts = lopsided.groupBy("key").count()
    with settings(spark, LOW_SKEW_THRESHOLD_CONFIG):
        assert "skew=true" not in get_final_plan(
            lopsided.join(key_counts, "key").agg(F.sum("id"))
        )
        assert "skew=true" in get_final_plan(
            splittable_join(lopsided, key_counts, ["key"]).agg(F.sum("id"))
        )


def test_group_aggregates_match_window_functions(spark, either_path):
    rng = Random(4)
    rows = [(skewed_key(rng), rng.choice(["a", "b", None]), n) for n in range(200)]
    input_df = table(spark, "key string, part string, n int", rows)
    key_aggs = {"low": F.min("n")}
    subgroup_aggs = {"total": F.sum("n")}
    result = with_group_aggregates(input_df, ["key"], key_aggs, {"part": subgroup_aggs})
    window_exprs = (
        "min(n) OVER (PARTITION BY key)",
        "sum(n) OVER (PARTITION BY key, part)",
    )
    assert to_multiset(result) == to_multiset(input_df.selectExpr("*", *window_exprs))


def test_group_aggregates_do_not_shuffle_hot_key_to_one_partition(spark, lopsided):
    with settings(spark, NO_COALESCE_CONFIG):
        annotated = with_group_aggregates(lopsided, ["key"], {"first": F.min("id")})
        assert largest_partition_fraction(annotated) < 0.2


def test_exact_percentiles_use_nearest_rank(spark, either_path):
    rng = Random(5)
    rows = [(skewed_key(rng), rng.choice([None, *range(-9, 40)])) for _ in range(300)]
    input_df = table(spark, "key string, value int", rows)
    values_by_key = defaultdict(list)
    for key, value in sorted(
        (row for row in rows if row[1] is not None), key=lambda row: row[1]
    ):
        values_by_key[key].append(value)
    expected = [
        (key, len(v), v[-(-len(v) * 90 // 100) - 1], v[-1])
        for key, v in values_by_key.items()
    ]
    assert to_multiset(
        exact_percentiles(input_df, ["key"], "value", {"p90": 90, "top": 100})
    ) == to_multiset(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark, either_path):
    nodes = Random(6).sample(range(10_000), 300)
    chain = nodes[:150]
    star = nodes[150:290]
    cycle = nodes[290:]
    edges = [
        *pairwise(chain),
        *((star[0], n) for n in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges_df = table(spark, "a int, b int", [*edges, *edges[:9], (-1, -1), (-2, None)])
    components = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, cycle))
    )
    assert all(component in members for component, members in components.items())


def test_grouping_ignores_values_shared_by_too_many_users(spark):
    pairs = [
        *((n, "gateway") for n in range(4)),
        *((n, "home") for n in range(3)),
        (9, "own"),
    ]
    input_df = table(spark, "user int, address string", pairs)
    assert to_multiset(
        group_by_shared_values(input_df, "user", "address", 3), "user"
    ) == to_multiset([(0,), (1,), (2,)])


def test_session_spans_merge_across_batches(spark):
    gap = timedelta(minutes=30)
    minutes = [0, 0, 30, 60, 91, 100, 125, 200, 229.5, 259.5, 400]
    events = table(
        spark, "key int, at timestamp_ntz", [(1, START + m * gap / 30) for m in minutes]
    )
    batches = [events.where(f"minute(at) % 20 {op} 0") for op in ("=", "!=")]
    first, second = (
        merge_spans(event_spans(batch, ["key"], "at", gap), ["key"], gap)
        for batch in batches
    )
    merged = merge_spans(first.union(second), ["key"], gap).orderBy("session_start")
    assert [row.event_count for row in merged.collect()] == [4, 3, 3, 1]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    input_df = table(
        spark, "key string, copies long", [("many", 400_001), ("one", 1), ("none", 0)]
    )
    repeated = repeat_rows(input_df, "copies")
    aggs = F.count("*"), count_distinct("copy_no"), F.max("copy_no")
    summary = repeated.groupBy("key").agg(*aggs)
    assert to_multiset(summary) == to_multiset(
        [("many", 400_001, 400_001, 400_000), ("one", 1, 1, 0)]
    )
    assert largest_partition_fraction(repeated) < 0.7


def test_json_parsing_requires_exactly_one_valid_value(spark):
    # Synthetic JSON, deliberately malformed for this test.
    malformed = [
        '{"a":1} x',
        '{"a":1},{"a":2}',
        '{"a":1}] ',
        '{"a":1,}',
        '{"a":NaN}',
        "{'a':1}",
        "",
    ]
    adversarial = ['{"a":1},{"_seal":0}]', '{"a":1', '{"a":"', "null", None]
    input_df = table(
        spark,
        "text string",
        [(text,) for text in [' {"a":1}\n', *malformed, *adversarial]],
    )
    objects_df = with_json_object(input_df, "text", "value", schema(a=LONG))
    assert to_multiset(objects_df.dropna(), "text", "value.a") == to_multiset(
        [(' {"a":1}\n', 1)]
    )

    invalid_arrays = [
        "[1] x",
        "[1],[2]",
        '[1], "x": 2',
        "[1,]",
        "[1",
        "[1]]",
        "{}",
        '"[1]"',
        None,
    ]
    input_df = table(spark, "text string", zip([" [1, {}]\n", *invalid_arrays]))
    arrays_df = with_json_array(input_df, "text", "value", TEXT, origin=col("text"))
    assert arrays_df.dropna().collect() == [(" [1, {}]\n", ["1", "{}"])]


def test_repartition_if_small_respects_min_task_size_and_skips_large_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    small, large = (spark.range(count, numPartitions=1) for count in (1_000, 10**12))
    assert repartition_if_small(small).rdd.getNumPartitions() == cores
    assert to_multiset(repartition_if_small(small)) == to_multiset(small)
    assert repartition_if_small(
        small, least_task_bytes=4_000
    ).rdd.getNumPartitions() == min(cores, 2)
    assert repartition_if_small(small, least_task_bytes=8_000) is small
    assert repartition_if_small(large) is large
