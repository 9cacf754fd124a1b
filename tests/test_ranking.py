"""Global ranking without a single-partition window equals Spark's plain windows, for any range count."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesops.operators.ranking import global_dense_rank, global_ntile, global_row_number, top_n_per_group


@pytest.fixture(scope="module")
def tied(spark):
    rnd = random.Random(7)
    # Made-up rows: a third share one hot value, some values are NULL.
    rows = [(i, None if i % 17 == 0 else (5 if i % 3 == 0 else rnd.randint(0, 40))) for i in range(3000)]
    return spark.createDataFrame(rows, "id bigint, v int")


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_row_number_equals_plain_window(spark, tied, ranges):
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    ours = global_row_number(tied, order, "rn", ranges)
    plain = tied.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    assert sorted(ours.collect()) == sorted(plain.collect())


def test_ntile_sizes_and_order(spark, tied):
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    ours = global_ntile(tied, order, 3, "tier")
    plain = tied.withColumn("tier", F.ntile(3).over(Window.orderBy(*order)))
    assert sorted(ours.collect()) == sorted(plain.collect())


@pytest.mark.parametrize("n", list(range(1, 8)))
def test_ntile_small_counts(spark, n):
    df = spark.createDataFrame([(i,) for i in range(n)], "id bigint")
    ours = {r.id: r.tier for r in global_ntile(df, [F.col("id").asc()], 3, "tier").collect()}
    plain = {r.id: r.tier for r in df.withColumn("tier", F.ntile(3).over(Window.orderBy("id"))).collect()}
    assert ours == plain


def test_dense_rank_equals_plain_window(spark, tied):
    ours = global_dense_rank(tied, "v", True, "r").select("id", "r")
    plain = tied.withColumn("r", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).select("id", "r")
    assert sorted(ours.collect()) == sorted(plain.collect())


def test_no_single_partition_window(spark, tied):
    plan = global_row_number(tied, [F.col("v").asc(), F.col("id").asc()], "rn")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "SinglePartition" not in plan and "Window" not in plan


def test_top_n_limits_before_the_shuffle(spark, tied):
    top = top_n_per_group(tied, ["v"], [F.col("id").desc()], 3)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert top.groupBy("v").count().agg(F.max("count")).collect()[0][0] == 3


def test_with_next_equals_lead(spark, tied):
    from salesops.operators.ranking import with_next
    grouped = tied.withColumn("g", F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 11))
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    ours = with_next(grouped, ["g"], order, ["id", "v"], ranges=5).select("id", "next_id", "next_v")
    w = Window.partitionBy("g").orderBy(*order)
    plain = grouped.select("id", F.lead("id").over(w).alias("next_id"), F.lead("v").over(w).alias("next_v"))
    assert sorted(ours.collect()) == sorted(plain.collect())


def test_empty_and_all_null_inputs(spark):
    from salesops.operators.ranking import numbered_with_total
    empty = spark.createDataFrame([], "id bigint, v int")
    numbered, total = numbered_with_total(empty, [F.col("id").asc()], "rn")
    assert total == 0 and numbered.count() == 0
    nulls = spark.createDataFrame([(i, None) for i in range(50)], "id bigint, v int")
    got = global_ntile(nulls, [F.col("v").asc_nulls_first(), F.col("id").asc()], 3, "tier", ranges=4)
    assert sorted((r.id, r.tier) for r in got.collect()) == [(i, 1 if i < 17 else 2 if i < 34 else 3) for i in range(50)]
