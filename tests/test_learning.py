"""Tests for ML models, evaluated on held-out data or against a simple baseline."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql.functions import col, expr, lit

from cartwise.learning import segments
from cartwise.learning.classifier import Classifier
from cartwise.learning.propensity import predict_purchase_propensity
from cartwise.learning.recommender import Recommender
from cartwise.operators.baskets import Baskets
from cartwise.plans.inputs import Shop
from tests.comparison import assert_rows, group_by_key

SALES_QUERY = """
    WITH $family_events
    SELECT DISTINCT user_id, family_no FROM family_events
    WHERE event_type = 'SALE' AND user_id <> '' AND day_no {}
"""


def collect_ranked_lists(result) -> dict[str, list]:
    rows_by_user = defaultdict(list)
    for row in result.orderBy("user_id", "slot").collect():
        rows_by_user[row.user_id].append(row)
    for rows in rows_by_user.values():
        assert [row.slot for row in rows] == list(range(1, len(rows) + 1))
        assert all(np.isfinite(row.score) for row in rows)
        assert all(prev.score >= curr.score for prev, curr in zip(rows, rows[1:]))
    return {
        user: [row.family_no for row in rows] for user, rows in rows_by_user.items()
    }


def test_saved_recommender_returns_all_unpurchased_families_when_below_limit(
    spark, tmp_path
):
    purchases = {"a": [1, 2], "b": [1, 2], "c": [1], "d": [3], "e": [1, 2, 3]}
    rows = [
        (user, family) for user, families in purchases.items() for family in families
    ]
    histories = Baskets.of(
        spark.createDataFrame(rows, "user_id string, family_no long"), "user_id"
    )
    Recommender.learn(histories, str(tmp_path))

    recommendations = collect_ranked_lists(
        Recommender.load(spark, str(tmp_path)).recommend(histories, 10)
    )

    assert recommendations == {"a": [3], "b": [3], "c": [2, 3], "d": [1, 2]}


def check_segments(result, counts) -> float:
    """Validate centroid distances and return the within-cluster to total sum of squares ratio."""
    users = sorted({user for user, _, _ in counts})
    categories = sorted({category for _, category, _ in counts})
    user_index = {user: index for index, user in enumerate(users)}
    profiles = np.zeros((len(users), len(categories)))
    for user, category, product_count in counts:
        profiles[user_index[user], categories.index(category)] = product_count
    profiles /= profiles.sum(axis=1, keepdims=True)

    rows = sorted(result.collect())
    assert [row.user_id for row in rows] == users
    labels = np.array([row.segment for row in rows])
    assert all(
        len(segment_ids) == 1
        for segment_ids in group_by_key(zip(map(tuple, profiles), labels)).values()
    )
    centroids = {
        segment: profiles[labels == segment].mean(axis=0) for segment in set(labels)
    }
    expected = (
        (profiles - np.array([centroids[segment] for segment in labels])) ** 2
    ).sum(axis=1)
    assert [row.distance for row in rows] == pytest.approx(expected, abs=1e-9)
    return expected.sum() / ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_segmentation_uses_one_feature_per_category(spark, tmp_path):
    num_categories = 96
    rows = [
        (f"u-{n % 9}", f"p-{n}", f"category {n % num_categories}")
        for n in range(2 * num_categories)
    ]
    events = spark.createDataFrame(
        rows, "user_id string, product_id string, category string"
    )

    result = segments.segment_users(events, 12, str(tmp_path))

    counts = Counter((user, category) for user, _, category in rows)
    check_segments(
        result, [(*key, product_count) for key, product_count in counts.items()]
    )
    assert (
        len(KMeansModel.load(f"{tmp_path}/kmeans").clusterCenters()[0])
        == num_categories
    )
    totals = (
        spark.read.parquet(f"{tmp_path}/mean_profiles").groupBy("segment").sum("mean")
    )
    assert all(total == pytest.approx(1) for _, total in totals.collect())


def test_segmentation_overwrites_saved_model_but_not_unrelated_files(spark, tmp_path):
    rows = [("u-1", "p-1", "boots"), ("u-2", "p-2", "hats")]
    events = spark.createDataFrame(
        rows, "user_id string, product_id string, category string"
    )
    for _ in range(2):
        assert segments.segment_users(events, 2, str(tmp_path)).count() == 2

    unrelated_file = tmp_path / "kmeans/notes.txt"
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        segments.segment_users(events, 2, str(tmp_path))
    assert unrelated_file.read_text() == "keep me"


def test_rules_are_mined_independently_per_segment(spark):
    sessions = (
        [("a", [1, 2])] * 7
        + [("a", [1])] * 7
        + [("b", [1, 2])] * 8
        + [("c", [1, 3])] * 5
    )
    rows = [
        (user, n, family)
        for n, (user, families) in enumerate(sessions)
        for family in families
    ]
    events = spark.createDataFrame(
        [*rows, (None, 0, 3)], ["user_id", "session_id", "family_no"]
    )
    users = spark.createDataFrame(
        [("a", 0), ("b", 1), ("c", 2)], ["user_id", "segment"]
    )

    rules = segments.mine_rules_per_segment(events, users).select(
        "segment", "antecedent", "confidence"
    )

    assert_rows(
        rules, [(0, [1], 50.0), (0, [2], 100.0), (1, [1], 100.0), (1, [2], 100.0)]
    )


def test_propensity_has_no_target_leakage(spark, tiny_data, tmp_path):
    shop = Shop(spark, tiny_data)
    before = predict_purchase_propensity(shop.log(), shop.catalog(), 56, str(tmp_path))
    predictions = before.drop("bought").collect()
    is_scored = col("session_id").isin({row.session_id for row in predictions})
    added_sales = shop.log().filter(is_scored).withColumn("event_type", lit("SALE"))

    after = predict_purchase_propensity(
        shop.log().union(added_sales), shop.catalog(), 56, str(tmp_path)
    )

    assert after.filter("NOT bought").isEmpty()
    assert_rows(after.drop("bought"), predictions)


@pytest.mark.parametrize("label", ["int(id % 10 < 2 + 6 * signal)", "0"])
def test_saved_classifier_scores_unseen_families(spark, tmp_path, label):
    columns = ["id", "id DIV 200 AS family_no", "id DIV 10 % 2 AS signal"]
    train_df = spark.range(4_000).selectExpr(*columns)
    Classifier.learn(
        train_df.withColumn("label", expr(label)), ["signal"], str(tmp_path)
    )

    unseen_df = spark.createDataFrame([(-1, 0), (-1, 1)], ["family_no", "signal"])
    predictions = (
        Classifier.load(spark, str(tmp_path)).predict(unseen_df).orderBy("signal")
    )

    expected = [0, 0] if label == "0" else [0.2, 0.8]
    assert [row.probability for row in predictions.collect()] == pytest.approx(
        expected, abs=0.03
    )
