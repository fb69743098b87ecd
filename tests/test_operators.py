"""Test the generic operators against built-in or brute-force equivalents on skewed and edge-case input."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, fetch_sql_records
from wellspark.operators.cleaning import MissingColumnsError, fill_null_zero
from wellspark.operators.graph import find_chain_ends, connected_components
from wellspark.operators.joins import (
    salted_outer_join,
    find_hot_keys,
    prepare_for_skew_join,
)
from wellspark.operators.nearest import find_nearest_in_other_group
from wellspark.operators.proximity import with_proximity_cluster
from wellspark.operators.years import union_years
from wellspark.queries.definitions import read_sql_definition
from wellspark.queries.wells import well_pad_clusters


def collect_groups(labelled_rows):
    groups = defaultdict(set)
    for member, label in labelled_rows:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def brute_force_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def to_unit_vector(lat, long):
    lat, long = math.radians(lat), math.radians(long)
    return math.cos(lat) * math.cos(long), math.cos(lat) * math.sin(long), math.sin(lat)


def brute_force_clusters(points, radius_metres):
    vectors = {point_id: to_unit_vector(lat, long) for point_id, lat, long in points}
    max_chord = 2 * math.sin(radius_metres / 6_371_000 / 2)
    edges = [
        (a, b)
        for a, b in combinations(vectors, 2)
        if math.dist(vectors[a], vectors[b]) <= max_chord
    ]
    return brute_force_components(vectors, edges)


def test_fill_null_zero_uses_typed_defaults_and_preserves_nan(spark):
    schema = "s string, i tinyint, d decimal(5,2), b boolean, f double, day date"
    df = spark.createDataFrame([(None, None, None, None, math.nan, None)], schema)
    filled_df = fill_null_zero(df, ["s", "i", "d", "b", "f"])
    assert filled_df.dtypes == df.dtypes
    assert_same_rows(filled_df, [("", 0, Decimal("0.00"), False, math.nan, None)])
    with pytest.raises(TypeError, match="day"):
        fill_null_zero(df, ["day"])


def test_union_years_matches_columns_by_name_and_validates_each_year(spark):
    dfs_by_year = {
        2020: spark.sql("SELECT 1 a, 'x' b"),
        2021: spark.sql("SELECT true c, 2.5d a"),
    }
    assert_same_rows(
        union_years(dfs_by_year, ["a"]),
        [(2020, 1.0, "x", None), (2021, 2.5, None, True)],
    )
    with pytest.raises(MissingColumnsError, match="2021 has no column b"):
        union_years(dfs_by_year, ["a", "b"])
    with pytest.raises(ValueError, match="year_column"):
        union_years(dfs_by_year, year_column="C")


@pytest.mark.parametrize("how", ["left", "full"])
@pytest.mark.parametrize("rows_per_task", [1, 20])
def test_salted_join_matches_unsalted_join(spark, how, rows_per_task):
    left = spark.createDataFrame(
        [(key, n) for key in ("hot", "two", "none", None) for n in (1, 2)],
        "k string, a int",
    )
    skewed_rows = [("hot", n % 150) for n in range(200)] + [
        (None, n) for n in range(30)
    ]
    right = spark.createDataFrame(
        [*skewed_rows, ("two", 1), ("two", 1), ("spare", None)], "k string, b int"
    )
    hot_keys = find_hot_keys(right, ["k"], rows_per_task)
    assert_same_rows(
        salted_outer_join(left, right, ["k"], how, hot_keys), left.join(right, "k", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    right = session.range(10_000).withColumn("k", F.lit(0))
    joined_df = salted_outer_join(
        session.range(3).toDF("k"),
        right,
        ["k"],
        "left",
        find_hot_keys(right, ["k"], 100),
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 3_000
    )


def test_hot_keys_are_materialized_to_avoid_recomputation(spark, capsys):
    right = spark.range(100).withColumn("k", F.lit(0))
    find_hot_keys(right, ["k"], 10).explain()
    assert capsys.readouterr().out.splitlines()[1].startswith("LocalTableScan")


def test_skew_join_splits_hot_key_in_aggregate_self_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 20_000, 1, 8).withColumn(
        "k", F.expr("if(id % 10 > 0, 0, id)")
    )
    joined_df = df.join(prepare_for_skew_join(df.groupBy("k").count()), "k").select(
        "*", F.spark_partition_id().alias("task")
    )
    assert max(Counter(row.task for row in joined_df.collect()).values()) < 5_000


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = [(str(a), str(b)) for a, b in edges]
    labelled_rows = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(labelled_rows) == len(nodes)
    assert collect_groups(labelled_rows) == brute_force_components(nodes, edges)


def test_find_chain_ends_returns_terminal_node_and_hop_count(spark):
    edges = [*pairwise(range(21)), (20, None), (30, 10), (40, None)]
    expected = [(node, 20, 20 - node) for node in range(21)] + [
        (30, 20, 11),
        (40, 40, 0),
    ]
    assert_same_rows(
        find_chain_ends(spark.createDataFrame(edges, "node long, next long")), expected
    )


def test_proximity_clusters_match_brute_force(spark):
    rng = random.Random(5)
    deg_per_metre = math.degrees(1 / 6_371_000)

    def sample_points(n, lat, long, span_metres):
        return [
            (
                lat + rng.random() * span_metres * deg_per_metre,
                long + rng.random() * span_metres * deg_per_metre,
            )
            for _ in range(n)
        ]

    sparse = sample_points(300, 36.0, -110.0, 1000) + sample_points(
        300, 41.99, -101.01, 1000
    )
    dense = [
        point
        for offset in (0, 54.7, 110)
        for point in sample_points(150, 39 + offset * deg_per_metre, -105, 5)
    ]
    boundary = [
        (40.0, -104.0),
        (40.0, -104.0),
        (40 + 49.999 * deg_per_metre, -104.0),
        (40 + 100 * deg_per_metre, -104.0),
    ]
    points = [
        (point_id, *point) for point_id, point in enumerate(sparse + dense + boundary)
    ]
    clustered_df = with_proximity_cluster(
        spark.createDataFrame(points, "name int, lat double, long double"), 50
    )
    assert collect_groups(
        clustered_df.select("name", "cluster").collect()
    ) == brute_force_clusters(points, 50)


def test_well_pad_clusters_match_brute_force(spark, odd_dir):
    wells = [
        (w["api_num"], w["lat"], w["long"])
        for w in fetch_sql_records(read_sql_definition("well_directory"), odd_dir)
    ]
    valid_wells = [
        well
        for well in wells
        if None not in well and 36 <= well[1] <= 42 and -110 <= well[2] <= -101
    ]
    pads = {
        well: (min(pad), len(pad))
        for pad in brute_force_clusters(valid_wells, 50)
        for well in pad
    }
    expected = [(well, *pads.get(well, (None, None))) for well, *_ in wells]
    assert_same_rows(well_pad_clusters(spark, odd_dir), expected)


def test_nearest_neighbours_match_brute_force(spark):
    rng = random.Random(6)
    dense = [
        (39 + rng.random() / 2000, -105 + (group + rng.random()) / 1000, group)
        for group in (0, 2)
        for _ in range(200)
    ]
    sparse = [
        (rng.uniform(36, 42), rng.uniform(-110, -101), rng.randrange(5))
        for _ in range(200)
    ]
    points = [
        (point_id, *point) for point_id, point in enumerate(dense + sparse + sparse[:5])
    ]
    vectors = [to_unit_vector(lat, long) for _, lat, long, _ in points]

    def distance_metres(a, b):
        return 2 * 6_371_000 * math.asin(math.dist(vectors[a], vectors[b]) / 2)

    points_df = spark.createDataFrame(
        points, "id int, lat double, long double, group int"
    )
    actual = find_nearest_in_other_group(points_df).collect()
    assert sorted(row.id for row in actual) == list(range(len(points)))
    for point_id, nearest_id, distance in actual:
        min_distance = min(
            distance_metres(point_id, other_id)
            for other_id, *_, group in points
            if group != points[point_id][3]
        )
        assert (distance, distance_metres(point_id, nearest_id)) == pytest.approx(
            (min_distance, min_distance)
        )
        assert points[nearest_id][3] != points[point_id][3]
