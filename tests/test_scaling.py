"""Tests for query plan scalability and for skew handling when one key holds a third of the rows."""

import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, spark_partition_id

from tastegrid.kernels.half_step import ModelSlice
from tastegrid.model import ITEMS, SIDES, USERS, FactorModel, Hyperparameters
from tastegrid.operators.clustering import cluster_vectors, refine_centroids
from tastegrid.operators.indexing import encode
from tastegrid.operators.scoring import predict
from tastegrid.operators.training import fit
from tastegrid.plans import sizing
from tastegrid.plans.blocks import RatingBlocks
from tastegrid.plans.lineage import make_unique_path, get_checkpoint_dir
from tastegrid.plans.neighbourhoods import Neighbourhoods
from tastegrid.plans.ordering import add_group_row_numbers
from tastegrid.plans.salting import salted_join, with_group_min_max
from tastegrid.plans.skew import estimate_group_sizes, join_lookup
from tastegrid.queries import matrix, model, ratings
from tastegrid.session import scoped_settings, union_all
from tests.traffic import measured

N_ROWS = 90_000
HOT_KEY_EXPRESSIONS = {
    "item": ("id", "if(id % 3 = 0, -7, id % 2000)"),
    "user": ("if(id % 3 = 0, -7, id % 2000)", "id"),
    "pair": ("if(id % 3 = 0, -7, id)", "if(id % 3 = 0, -7, id % 2000)"),
}


@pytest.fixture(params=HOT_KEY_EXPRESSIONS)
def skewed(spark, request):
    """Yield ratings in which one item, user or duplicated pair accounts for a third of the rows."""
    user_expr, item_expr = HOT_KEY_EXPRESSIONS[request.param]
    ratings_df = spark.range(0, N_ROWS, 1, 8).selectExpr(
        f"{user_expr} AS user_id", f"{item_expr} AS item_id", "3d AS rating"
    )
    sizes = {
        sizing.BLOCK_RATINGS: "6000",
        sizing.HEAVY_RATINGS: "2000",
        sizing.WINDOW_ROWS: "2000",
    }
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with scoped_settings(
        spark,
        {size.setting: value for size, value in sizes.items()} | no_coalesce_settings,
    ):
        yield ratings_df


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_detects_heavy_keys_from_sample(spark):
    sizes = estimate_group_sizes(
        spark.range(N_ROWS), HOT_KEY_EXPRESSIONS["item"][1], heavy_above=2000
    )
    assert sizes.n_rows == pytest.approx(N_ROWS, rel=0.1)
    assert dict(sizes.heavy.collect()) == {-7: pytest.approx(N_ROWS / 3, rel=0.1)}


@pytest.mark.parametrize("hot", ["item", "user"])
def test_scoring_and_encoding_split_hot_key_without_aqe(spark, hot):
    pairs_df = (
        spark.range(0, N_ROWS, 1, 8)
        .selectExpr(*HOT_KEY_EXPRESSIONS[hot])
        .toDF("user_id", "item_id")
    )
    ids_df = spark.range(-7, N_ROWS - 500)
    vectors_df = ids_df.selectExpr("id", "array(double(id), 1d) AS features")
    factor_model = FactorModel(
        *(vectors_df.toDF(side.key, "features") for side in SIDES), 2
    )
    dictionaries_df = union_all(
        ids_df.selectExpr(f"'{side.name}' AS side", "id", "id + 7 AS idx")
        for side in SIDES
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(
        spark, settings | {sizing.UNSPLIT_BYTES.setting: "1"}
    ), measured(spark) as metrics:
        scored = predict(pairs_df, factor_model).toPandas()
        encoded = encode(pairs_df, dictionaries_df).toPandas()

    # Each task also reads 1/8 of the table, so a task with all hot-key rows would read over half of N_ROWS.
    assert (
        len(scored) == len(encoded) == N_ROWS
        and metrics.largest_task_rows < 0.4 * N_ROWS
    )
    is_known = scored[["user_id", "item_id"]].max(axis=1) < N_ROWS - 500
    np.testing.assert_array_equal(
        scored.prediction, (scored.user_id * scored.item_id + 1).where(is_known)
    )
    for side in SIDES:
        side_ids = encoded[side.key]
        np.testing.assert_array_equal(
            encoded[side.index], (side_ids + 7).where(side_ids < N_ROWS - 500)
        )


def test_training_block_and_message_sizes_are_bounded_under_skew(spark, skewed):
    blocks = RatingBlocks.build(skewed, width=2)
    max_fraction_df = union_all(blocks.blocks.values()).selectExpr(
        "max(length(own_ratings) + length(routes)) / sum(length(own_ratings) + length(routes))"
    )
    assert max_fraction_df.first()[0] < 0.1
    for side in (USERS, ITEMS):
        messages_df = blocks.send(
            side,
            blocks.adopt(
                side, blocks.ids(side).withColumn("features", lit([1.0, 2.0]))
            ),
        )
        received_bytes_df = messages_df.groupBy("block").agg(
            F.sum(length(coalesce("vectors", "digest"))).alias("size")
        )
        assert received_bytes_df.agg(F.max("size")).first()[0] < 0.1 * N_ROWS * 2 * 8


def test_half_step_shuffles_vectors_but_not_ratings(spark):
    blocks = RatingBlocks.build(
        spark.range(N_ROWS).selectExpr(
            "id AS user_id", "id % 50 AS item_id", "3d AS rating"
        ),
        1,
    )
    items_df = blocks.adopt(
        ITEMS, blocks.ids(ITEMS).withColumn("features", lit([1.0]))
    ).checkpoint()
    plan = get_executed_plan(
        blocks.solve_and_send(
            USERS, blocks.send(ITEMS, items_df), [ModelSlice(slice(0, 1), 1.0, None)]
        )
    )
    assert (
        blocks.n_blocks > 1
        and plan.count("Exchange") == 1
        and "routes" not in items_df.columns
    )


def test_tasks_process_multiple_blocks_without_changing_session_config(
    spark, monkeypatch
):
    ratings_df = spark.range(6000).selectExpr(
        "id % 701 AS user_id", "id % 97 AS item_id", "double(id % 5) AS rating"
    )
    expected = (
        fit(ratings_df, Hyperparameters(rank=2), max_iterations=2).history[-1].cost
    )
    with scoped_settings(
        spark,
        {
            sizing.BLOCK_RATINGS.setting: str(
                1000 // spark.sparkContext.defaultParallelism
            )
        },
    ):
        with monkeypatch.context() as patch:
            patch.setattr(
                spark.conf, "set", lambda *setting: pytest.fail(f"changed {setting}")
            )
            blocks = RatingBlocks.build(ratings_df, width=2)
            cost = (
                fit(ratings_df, Hyperparameters(rank=2), max_iterations=2)
                .history[-1]
                .cost
            )
    assert blocks.n_tasks < blocks.n_blocks and cost == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("broadcast_rows", [10, 10_000])
def test_group_sizes_are_bounded_with_thousands_of_heavy_keys(spark, broadcast_rows):
    def get_group_size(rows: pa.Table, _: pa.Table) -> pa.Table:
        return pa.table({"size": [rows.num_rows]})

    ratings_df = spark.range(0, 80_000, 1, 8).selectExpr(
        "id AS user_id", "id % 2000 AS item_id", "3d AS rating"
    )
    settings = {
        sizing.HEAVY_RATINGS.setting: "20",
        sizing.BROADCAST_ROWS.setting: str(broadcast_rows),
    }
    with scoped_settings(spark, settings):
        groups = Neighbourhoods.of(
            ratings_df,
            ITEMS,
            ratings_df.select("user_id", lit([1.0]).alias("features")),
            rank=1,
        )
        sizes_df = groups.per_block(get_group_size, "size bigint").union(
            groups.per_part(groups.parts(), get_group_size, "size bigint")
        )
        max_size, total_rows = sizes_df.agg(F.max("size"), F.sum("size")).first()
    assert groups.sizes.n_heavy == 2000 and max_size < 36 and total_rows == 80_000


def test_half_step_group_sizes_are_bounded_under_skew(spark, skewed):
    def get_group_size(rows: pa.Table, vectors: pa.Table) -> pa.Table:
        return pa.table({"size": [max(rows.num_rows, vectors.num_rows)]})

    user_vectors_df = (
        skewed.select("user_id").distinct().withColumn("features", lit([1.0]))
    )
    groups = Neighbourhoods.of(skewed, ITEMS, user_vectors_df, rank=1)
    sizes_df = groups.per_block(get_group_size, "size bigint").union(
        groups.per_part(groups.parts(), get_group_size, "size bigint")
    )
    assert sizes_df.agg(F.max("size")).first()[0] < 0.1 * N_ROWS


def test_row_numbering_splits_hot_key_across_tasks(skewed):
    numbered_df = add_group_row_numbers(skewed, ["item_id"], ["user_id"], "place")
    rows = (
        numbered_df.withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .sort_values(["item_id", "place"])
    )
    groups = rows.groupby("item_id")
    assert (rows.place == groups.cumcount()).all() and (
        rows.group_rows == groups.place.transform("size")
    ).all()
    assert (groups.user_id.diff().dropna() >= 0).all()
    assert rows.task.value_counts().max() < 0.2 * N_ROWS


def max_partition_rows(df: DataFrame) -> int:
    return (
        df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_salted_join_and_group_min_max_split_hot_key_without_aqe(spark):
    df = spark.range(0, N_ROWS, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, -7, id % 3000) AS key"
    )
    with scoped_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        min_max_df = df.groupBy("key").agg(
            F.min("id").alias("lowest"), F.max("id").alias("highest")
        )
        expected_df = df.join(min_max_df, "key")
        for actual_df in (
            salted_join(df, min_max_df, ["key"], "id"),
            with_group_min_max(df, "key", "id"),
        ):
            assert (
                actual_df.count() == N_ROWS
                and expected_df.exceptAll(
                    actual_df.select(*expected_df.columns)
                ).isEmpty()
            )
            assert max_partition_rows(actual_df.where("lowest >= 0")) < 0.25 * N_ROWS


def test_lookup_between_aggregations_uses_skew_join(spark):
    df = spark.range(0, N_ROWS, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with scoped_settings(spark, settings):
        joined_df = join_lookup(df, df.groupBy("key").count(), "key")
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max("text"), F.sum("count"))
        )


def test_cap_users_pushes_down_filter_and_prunes_columns(spark, sample_dir):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(ratings.cap_users(spark, sample_dir, max_user_id=77))
    assert "LessThanOrEqual(user_id,77)" in plan and "rated_on" not in plan


def test_rare_vectors_form_separate_clusters_among_duplicates(spark):
    vectors_df = spark.range(40_000).selectExpr(
        "id AS user_id", "array(double(least(id, 3)), 1d) AS features"
    )
    sizes_df = (
        cluster_vectors(vectors_df, USERS, n_clusters=4, rank=2)
        .groupBy("cluster")
        .count()
    )
    assert sorted(row["count"] for row in sizes_df.collect()) == [1, 1, 1, 39_997]


def test_refine_centroids_reseeds_empty_clusters_and_raises_if_not_converged(spark):
    vectors_df = spark.range(30).selectExpr(
        "array(double(id div 10 * 100 + id % 10)) AS features"
    )
    initial_centroids = np.array([[0.0], [150.0], [9000.0]])
    assert sorted(
        refine_centroids(vectors_df, initial_centroids, max_moves=0, max_passes=10)[
            1
        ].ravel()
    ) == [4.5, 104.5, 204.5]
    with pytest.raises(ArithmeticError, match="did not settle"):
        refine_centroids(vectors_df, initial_centroids, max_moves=0, max_passes=2)


def test_intermediate_paths_are_under_checkpoint_dir(spark):
    assert make_unique_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
