import itertools
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rentatlas.operators.components import (
    connected_components,
    link_by_shared_key,
    with_components,
)
from rentatlas.operators.constraints import ConstraintCheckResult, ForeignKey, TableSpec
from rentatlas.operators.fuzzy import edit_distance_join
from rentatlas.operators.joins import SideTable, null_safe_join
from rentatlas.operators.medians import compute_exact_medians
from rentatlas.operators.nearest import find_nearest_site
from rentatlas.operators.sampling import hash_uniform
from rentatlas.operators.winners import min_row_per_key, max_row_per_key, nulls_last
from rentatlas.schemas import INT, TEXT, record
from tests import brute_force
from tests.builders import frame, settings
from tests.compare import assert_same_rows, collect_sorted_rows


class TestJoins:
    @pytest.fixture
    def large(self, spark):
        """Return a skewed DataFrame in which a third of the rows share one join key and some keys are null."""
        key = F.when(F.col("id") % 3 == 0, 0).when(
            F.col("id") % 10 != 1, F.col("id") % 500
        )
        return spark.range(6000, numPartitions=12).select(key.alias("key"))

    @pytest.fixture
    def side(self, spark):
        return frame(
            spark,
            "key long, name string",
            [(None, "none"), (0, "twin"), *((k, str(k)) for k in range(400))],
        )

    def test_null_safe_join_matches_nulls_and_fans_out_duplicate_keys(
        self, spark, side
    ):
        left_df = frame(spark, "key long", [(None,), (0,), (999,)])
        assert collect_sorted_rows(null_safe_join(left_df, side, ["key"])) == [
            (None, "none"),
            (0, "0"),
            (0, "twin"),
        ]

    def test_side_table_is_broadcast_only_within_size_threshold(self, spark, side):
        assert SideTable(side).is_broadcast
        oversized_df = spark.range(70).withColumn("text", F.repeat(F.lit("x"), 2**20))
        assert not SideTable(oversized_df, is_stored=True).is_broadcast

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, large, side, no_broadcasts, how):
        assert_same_rows(
            SideTable(side).join_to(large, ["key"], how),
            null_safe_join(large, side, ["key"], how),
        )

    def test_salted_join_matches_int_and_long_keys(self, large, side, no_broadcasts):
        int_key_df = large.withColumn("key", F.col("key").cast("int"))
        assert_same_rows(
            SideTable(side).join_to(int_key_df, ["key"]),
            null_safe_join(int_key_df, side, ["key"]),
        )

    def test_salted_join_spreads_hot_key_across_partitions(
        self, spark, large, side, no_broadcasts
    ):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            joined_df = (
                SideTable(side)
                .join_to(large, ["key"])
                .select("key", F.spark_partition_id().alias("task"))
            )
            assert len({row.task for row in joined_df.collect() if row.key == 0}) > 1


@pytest.mark.parametrize(
    "values_per_task", [1_000_000, 40], ids=["whole groups", "sliced groups"]
)
def test_medians_are_exact(spark, values_per_task):
    rng = random.Random(1)
    rows = [("hot", rng.gauss(0, 1e3), float(rng.randrange(4))) for _ in range(600)]
    rows += [
        (
            rng.choice([None, *map(str, range(40))]),
            rng.choice([None, rng.random()]),
            None,
        )
        for _ in range(200)
    ]
    rows += [("two", 1.0, 5.0), ("two", 2.0, 5.0), ("empty", None, None)]
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)

    def median(values):
        non_null_values = [value for value in values if value is not None]
        return statistics.median(non_null_values) if non_null_values else None

    expected = {key: tuple(map(median, zip(*values))) for key, values in groups.items()}
    expected = {
        key: medians for key, medians in expected.items() if medians != (None, None)
    }
    df = frame(spark, "key string, a double, b double", rows)
    result = compute_exact_medians(
        df, ["key"], {"of_a": "a", "of_b": "b"}, values_per_task=values_per_task
    )
    assert {row.key: (row.of_a, row.of_b) for row in result.collect()} == expected


def test_median_is_exact_for_group_spanning_partitions(spark):
    value = F.pmod(F.xxhash64("id"), F.lit(10**7)).cast("double")
    key = F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 50)
    df = spark.range(400_000, numPartitions=8).select(
        key.alias("key"), value.alias("value")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = compute_exact_medians(df, ["key"], {"median": "value"})
    assert_same_rows(result, df.groupBy("key").agg(F.median("value").alias("median")))


def test_weighted_median_treats_weights_as_frequencies(spark):
    rows = [(1, 1.0, 3), (1, 5.0, 2), (1, 9.0, 1), (2, 1.0, 1), (2, 7.0, 10**12)]
    counts_df = frame(spark, "key int, value double, n long", rows)
    assert collect_sorted_rows(
        compute_exact_medians(counts_df, ["key"], {"median": "value"}, weight="n")
    ) == [(1, 3.0), (2, 7.0)]


def test_min_and_max_row_per_key_return_whole_rows(spark):
    df = frame(
        spark,
        "key int, a string, b int",
        [(1, None, 0), (1, "y", 1), (1, "x", None), (None, None, None)],
    )
    sort_key = nulls_last(F.col("a"))
    assert collect_sorted_rows(min_row_per_key(df, ["key"], sort_key)) == [
        (None, None, None),
        (1, "x", None),
    ]
    max_rows_df = max_row_per_key(df, ["key"], sort_key, F.count("*").alias("n"))
    assert collect_sorted_rows(max_rows_df) == [(None, None, None, 1), (1, None, 0, 3)]


def test_rows_are_accepted_or_rejected_with_first_constraint_violation(spark):
    parent = TableSpec("parent", record(link=INT), primary_key=("link",))
    foreign_key = ForeignKey("link", parent, "orphan")
    spec = TableSpec(
        "child",
        record(key=TEXT, name=TEXT, link=INT),
        ("key",),
        (foreign_key,),
        {"name": 2},
    )
    accepted = [("a", "b", 1), ("c", "\U0001f3e0\U0001f3e0", None)]
    rejected = [
        (None, "x", 1, "null_key"),
        ("a", None, 1, "duplicate_key"),
        ("a", "aaa", 9, "too_long"),
        ("a", "b", 1, "duplicate_key"),
        ("d", "x", 9, "orphan"),
    ]
    input_df = frame(spark, spec.schema, accepted + [row[:-1] for row in rejected])
    result = ConstraintCheckResult(
        input_df, spec, lambda _: frame(spark, parent.schema, [(1,)])
    )
    assert collect_sorted_rows(result.accepted) == accepted
    assert collect_sorted_rows(result.rejected) == rejected


class TestComponents:
    def assert_exact(self, spark, edges):
        expected = sorted(
            (node, min(component), len(component))
            for node, component in brute_force.components(edges).items()
        )
        assert (
            collect_sorted_rows(
                connected_components(frame(spark, "a long, b long", edges))
            )
            == expected
        )

    def test_matches_brute_force_on_chain_star_and_random_graphs(self, spark):
        rng = random.Random(2)
        chain_edges = [(node, node + 1) for node in range(300)]
        star_edges = [(1500, node) for node in range(1000, 1400)]
        random_edges = [
            (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
        ]
        self.assert_exact(
            spark, [*chain_edges, *star_edges, *random_edges, (-1, -1), (7, 8), (8, 7)]
        )

    def test_matches_brute_force_without_broadcasts(self, spark, no_broadcasts):
        self.assert_exact(
            spark, [*((0, node) for node in range(1, 60)), (70, 71), (71, 72)]
        )

    def test_isolated_nodes_form_singleton_components(self, spark):
        result = with_components(
            frame(spark, "node string", [("x",)]),
            frame(spark, "a string, b string", []),
        )
        assert collect_sorted_rows(result) == [("x", "x", 1)]

    def test_shared_key_edge_count_is_linear_in_group_size(self, spark):
        nodes = spark.range(5000).select(
            F.col("id").alias("node"), F.lit("same").alias("key")
        )
        assert link_by_shared_key(nodes).where("a != b").count() == 4999


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(3)
    short_texts = [
        "".join(letters)
        for length in range(4)
        for letters in itertools.product("ab", repeat=length)
    ]
    texts = {
        *short_texts,
        *(
            "".join(rng.choices("aé\U0001f3e0", k=rng.randrange(4, 9)))
            for _ in range(120)
        ),
    }
    texts |= {"x" * 80, "y" + "x" * 78 + "y"}
    probes, targets = (
        frame(spark, f"{name} string", [(text,) for text in texts])
        for name in ("probe", "target")
    )
    actual = set(
        map(
            tuple,
            edit_distance_join(probes, "probe", targets, "target", max_edits).collect(),
        )
    )
    all_pairs = ((a, b, brute_force.edit_distance(a, b)) for a in texts for b in texts)
    assert actual == {(a, b, edits) for a, b, edits in all_pairs if edits <= max_edits}


def test_finds_nearest_site_including_near_pole_and_antimeridian(spark):
    rng = random.Random(4)
    regions = [
        (36.4, -41.7, 0.05),
        (0.0, 0.0, 0.05),
        (-20.0, 180.0, 0.05),
        (89.96, 0.0, 180.0),
    ]

    def generate_coordinates(count_per_region):
        return [
            (
                lat + rng.uniform(-0.04, 0.04),
                (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
            )
            for lat, lon, spread in regions
            for _ in range(count_per_region)
        ]

    def great_circle_metres(a, b):
        def to_unit_vector(lat, lon):
            lat, lon = math.radians(lat), math.radians(lon)
            return (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )

        return (
            2
            * 6_371_000
            * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
        )

    positions = generate_coordinates(4)
    sites = [
        (f"site{i:02}", *position)
        for i, position in enumerate(positions + positions[:1])
    ]
    result = find_nearest_site(
        frame(spark, "latitude double, longitude double", generate_coordinates(60)),
        frame(spark, "site string, latitude double, longitude double", sites),
        "site",
        2000,
    ).collect()
    assert len(result) == 240 and 0 < sum(row.site is None for row in result) < 240
    for row in result:
        distance, site = min(
            (great_circle_metres(row[:2], position), site) for site, *position in sites
        )
        assert (row.site, row.metres) == (
            (site, pytest.approx(distance)) if distance <= 2000 else (None, None)
        )


def test_hash_uniform_is_uniform_and_independent_across_salts(spark):
    samples = spark.range(40_000).select(
        *(hash_uniform(["id"], 1, salt).alias(salt) for salt in "ab")
    )
    quadrants = samples.groupBy(F.col("a") < 0.5, F.col("b") < 0.5).count().collect()
    assert [row["count"] for row in quadrants] == pytest.approx([10_000] * 4, abs=400)
