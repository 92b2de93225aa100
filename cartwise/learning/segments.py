"""Clustering users by the mix of categories they browse and buy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from cartwise.operators.baskets import Baskets
from cartwise.operators.groups import sorted_list, with_global_position
from cartwise.operators.joins import lookup_join
from cartwise.operators.mining import frequent_itemsets
from cartwise.operators.rules import association_rules
from cartwise.session import run_concurrently
from cartwise.sources.folders import require_replaceable
from cartwise.sources.scratch import materialize, scratch_path
from cartwise.sources.tables import empty_table, save


def segment_users(events: DataFrame, n_segments: int, model_path: str) -> DataFrame:
    """Return each user's ``segment`` and squared ``distance`` to the segment centroid.

    A user's profile is the fraction of their distinct products in each ``category``. The k-means
    model, category index and centroids are saved under ``model_path``.
    """
    k_means_path = f"{model_path}/kmeans"
    require_replaceable(
        events.sparkSession, k_means_path, own_names=("data", "metadata")
    )
    products = events.select("user_id", "product_id", "category").distinct()
    counts = products.groupBy("user_id", "category").agg(count("*").alias("products"))
    counts = materialize(counts)
    category_index = with_global_position(
        counts.select("category").distinct(), ["category"]
    )
    category_index = save(
        category_index.selectExpr("category", "int(position - 1) AS axis"),
        f"{model_path}/axes",
    )
    if category_index.isEmpty():
        return empty_table(
            events.sparkSession, "user_id string, segment int, distance double"
        )

    profiles = _build_profile_vectors(counts, category_index)
    # The block solver fails when there are fewer distinct profiles than segments.
    k_means = KMeans(k=n_segments, seed=7, maxIter=15, tol=1e-2, solver="row")
    model = k_means.setPredictionCol("segment").fit(profiles)
    user_segments, _ = run_concurrently(
        events.sparkSession,
        lambda: materialize(model.transform(profiles).drop("features")),
        lambda: model.write().overwrite().save(k_means_path),
    )
    return _with_distances(user_segments, counts, f"{model_path}/mean_profiles")


def mine_rules_per_segment(
    events: DataFrame, user_segments: DataFrame, skew_reference: DataFrame | None = None
) -> DataFrame:
    """Mine rules separately from each segment's sessions, sharing the same passes over the data.

    ``skew_reference`` (e.g. the log) is used to detect hot user keys without recomputing ``events``.
    """
    session_events = events.select("user_id", "session_id", "family_no")
    segmented_events = lookup_join(
        session_events,
        user_segments.select("user_id", "segment"),
        ["user_id"],
        typical=skew_reference,
    )
    baskets = Baskets.of(segmented_events, "session_id", scope="segment")
    return association_rules(frequent_itemsets(baskets), baskets.scope)


def _build_profile_vectors(counts: DataFrame, category_index: DataFrame) -> DataFrame:
    """Build sparse category vectors by writing structs and reading them back as ``VectorUDT``."""
    users = (
        lookup_join(counts, category_index, ["category"])
        .groupBy("user_id")
        .agg(
            F.sum("products").alias("total"),
            sorted_list(struct("axis", "products")).alias("used"),
        )
    )
    vector_expr = f"""struct(0Y AS type, {category_index.count()} AS size, used.axis AS indices,
                        transform(used.products, n -> n / total) AS values) AS features"""
    path = scratch_path(counts.sparkSession, "profiles")
    users.selectExpr("user_id", "total", vector_expr).write.parquet(path)
    schema = users.drop("used").schema.add("features", VectorUDT())
    return counts.sparkSession.read.schema(schema).parquet(path)


def _with_distances(
    user_segments: DataFrame, counts: DataFrame, centroids_path: str
) -> DataFrame:
    """Compute squared centroid distances in category space from the non-zero profile entries."""
    shares = lookup_join(counts, user_segments, ["user_id"]).withColumn(
        "share", expr("products / total")
    )
    segment_sizes = user_segments.groupBy("segment").agg(count("*").alias("users"))
    share_sums = shares.groupBy("segment", "category").agg(
        F.sum("share").alias("shares")
    )
    centroids = lookup_join(share_sums, segment_sizes, ["segment"])
    centroids = save(
        centroids.selectExpr("segment", "category", "shares / users AS mean"),
        centroids_path,
    )

    squared_norms = centroids.groupBy("segment").agg(expr("sum(mean * mean) AS length"))
    grouped = lookup_join(shares, centroids, ["segment", "category"]).groupBy(
        "user_id", "segment"
    )
    offsets = grouped.agg(expr("sum(share * (share - 2 * mean)) AS offset"))
    return lookup_join(offsets, squared_norms, ["segment"]).selectExpr(
        "user_id", "segment", "greatest(0D, length + offset) AS distance"
    )
