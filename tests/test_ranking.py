"""The distributed rank equals a global window; sampled tiles stay near it."""

import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailscope.operators import ranking

SCHEMA = "name string, metric bigint, amount decimal(18,2)"

ORDERINGS = {
    "by_metric": ranking.Ordering((("metric", True, False), ("name", False, True))),
    "by_amount": ranking.Ordering((("amount", False, True), ("name", False, True))),
}


def reference(df, ordering, tiles):
    w = Window.orderBy(*ordering.sort_columns())
    return {r["name"]: r["t"] for r in df.select("name", F.ntile(tiles).over(w).alias("t")).collect()}


def random_rows(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        metric = rng.choice([None, 1, 1, 2, 3, 3, 3, 7])
        amount = None if rng.random() < 0.1 else Decimal(rng.randint(0, 500)) / 10
        name = None if i == 0 else f"c{i:05d}"
        rows.append((name, metric, amount))
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), n=st.integers(1, 120), tiles=st.sampled_from([1, 3, 5, 7]))
def test_exact_tiles_equal_ntile_with_many_ranges(spark, seed, n, tiles):
    df = spark.createDataFrame(random_rows(seed, n), SCHEMA)
    got = ranking.exact_tiles(df, ORDERINGS, tiles, bucket_rows=7).collect()
    for name, ordering in ORDERINGS.items():
        want = reference(df, ordering, tiles)
        assert {r["name"]: r[name] for r in got} == want


def test_positions_are_a_permutation(spark):
    df = spark.createDataFrame(random_rows(3, 500), SCHEMA).repartition(5)
    ranked, n = ranking.with_global_positions(df, ORDERINGS, bucket_rows=50)
    for name in ORDERINGS:
        assert sorted(r[name] for r in ranked.collect()) == list(range(1, n + 1))


def test_repartitioning_changes_nothing(spark):
    rows = random_rows(11, 300)
    a = ranking.exact_tiles(spark.createDataFrame(rows, SCHEMA).repartition(1), ORDERINGS, 5, 40)
    b = ranking.exact_tiles(spark.createDataFrame(rows, SCHEMA).repartition(9), ORDERINGS, 5, 40)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_tile_of_matches_ntile(spark):
    for n in list(range(1, 13)) + [37, 60]:
        df = spark.range(1, n + 1).withColumnRenamed("id", "pos")
        want = F.ntile(5).over(Window.orderBy("pos"))
        rows = df.select(ranking.tile_of(F.col("pos"), n, 5).alias("got"), want.alias("want"))
        assert all(r["got"] == r["want"] for r in rows.collect()), n


def test_approx_tiles_near_boundaries_only(spark):
    rows = random_rows(5, 3000)
    df = spark.createDataFrame(rows, SCHEMA)
    exact = ranking.exact_tiles(df, ORDERINGS, 5, 400).collect()
    approx = {r["name"]: r for r in ranking.approx_tiles(df, ORDERINGS, 5, sample_rows=1200).collect()}
    n = len(rows)
    ranked, _ = ranking.with_global_positions(df, ORDERINGS, 400)
    position = {r["name"]: r for r in ranked.collect()}
    base, extra = divmod(n, 5)
    bounds, closed = [], 0
    for t in range(4):
        closed += base + (1 if t < extra else 0)
        bounds.append(closed)
    for r in exact:
        for name in ORDERINGS:
            if approx[r["name"]][name] != r[name]:
                pos = position[r["name"]][name]
                assert min(abs(pos - b) for b in bounds) <= 0.03 * n


def test_approx_tiles_exact_when_sample_is_whole(spark):
    df = spark.createDataFrame(random_rows(8, 200), SCHEMA)
    exact = {r["name"]: (r["by_metric"], r["by_amount"])
             for r in ranking.exact_tiles(df, ORDERINGS, 5).collect()}
    approx = {r["name"]: (r["by_metric"], r["by_amount"])
              for r in ranking.approx_tiles(df, ORDERINGS, 5).collect()}
    assert exact == approx


def test_plan_does_not_grow_with_the_number_of_ranges(spark):
    df = spark.createDataFrame(random_rows(4, 400), SCHEMA)

    def plan_size(bucket_rows):
        ranked, _ = ranking.with_global_positions(df, ORDERINGS, bucket_rows)
        return len(ranked._jdf.queryExecution().optimizedPlan().toString())

    assert plan_size(10) < 1.2 * plan_size(200)


def test_sampled_tiles_stay_within_a_hundredth_of_the_rows(spark):
    """Twice as many rows as the default sample holds, so boundaries are really sampled."""
    n = 2 * ranking.APPROX_SAMPLE_ROWS
    df = spark.range(1, n + 1).select(
        F.format_string("c%07d", "id").alias("name"), F.col("id").alias("metric"))
    by_metric = {"tile": ranking.Ordering((("metric", False, True), ("name", False, True)))}
    tiles = ranking.approx_tiles(df, by_metric).groupBy("tile").agg(
        F.min("metric").alias("first"), F.max("metric").alias("last")).orderBy("tile").collect()
    assert [t["tile"] for t in tiles] == [1, 2, 3, 4, 5]
    for t in tiles:
        assert abs(t["last"] - t["tile"] * n / 5) <= 0.01 * n
        assert abs(t["first"] - 1 - (t["tile"] - 1) * n / 5) <= 0.01 * n
