"""Item-based collaborative filtering (Deshpande and Karypis, 2004).

Unlike all-or-nothing rule matching, every family a user owns adds a similarity weight to its
neighbours' scores. Scoring joins on neighbours, avoiding a cross join of users and the catalog.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, lit

from cartwise.operators.baskets import Baskets
from cartwise.operators.groups import (
    aggregate_high_cardinality,
    top_per_group,
    union_all,
)
from cartwise.operators.joins import lookup_join, materialize_unless_small
from cartwise.operators.partners import top_partners
from cartwise.operators.recommendation import popular_unowned, popularity_ranking
from cartwise.session import run_concurrently
from cartwise.sources.tables import save

NEIGHBOURS = 20
MIN_SHARED_BUYERS = 2
# Pseudo-count added to each family's support so a few chance co-purchases cannot inflate a weight.
SHRINKAGE = 20


@dataclass(frozen=True)
class Recommender:
    """Item-based model with similarity weights in ``neighbours`` and a global ``popularity`` prior."""

    neighbours: DataFrame
    popularity: DataFrame

    @classmethod
    def learn(
        cls,
        histories: Baskets,
        model_path: str,
        n_neighbours: int = NEIGHBOURS,
        min_shared_buyers: int = MIN_SHARED_BUYERS,
    ) -> "Recommender":
        """Train on all purchase histories, regardless of length, and save the model.

        Each family's neighbours are the ``n_neighbours`` families that share the most buyers with
        it, excluding those with fewer than ``min_shared_buyers``.
        """

        def build_neighbours() -> DataFrame:
            candidates = top_partners(histories, n_neighbours)
            neighbours = candidates.filter(col("shared_baskets") >= min_shared_buyers)
            weight_expr = f"shared_baskets / (support + {SHRINKAGE}) AS weight"
            weighted_df = neighbours.selectExpr(
                "item", "partner AS family_no", weight_expr
            )
            return save(weighted_df, f"{model_path}/neighbours")

        def build_popularity() -> DataFrame:
            relative_support = col("support") / max(1, histories.count)
            ranking = popularity_ranking(histories).withColumn(
                "prior", relative_support
            )
            return save(ranking, f"{model_path}/popularity")

        return cls(
            *run_concurrently(
                histories.items.sparkSession, build_neighbours, build_popularity
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> "Recommender":
        table_names = ("neighbours", "popularity")
        return cls(
            *(spark.read.parquet(f"{model_path}/{name}") for name in table_names)
        )

    def recommend(self, histories: Baskets, limit: int) -> DataFrame:
        """Return each user's top ``limit`` families by ``score``, excluding those already owned."""
        key_cols = ["user_id", "family_no"]
        priors = self.popularity.selectExpr("item AS family_no", "prior")
        neighbours = materialize_unless_small(
            lookup_join(self.neighbours, priors, ["family_no"])
        )
        contributions = lookup_join(histories.items, neighbours, ["item"]).select(
            *key_cols, "weight", "prior"
        )
        fallback_items = materialize_unless_small(
            popular_unowned(histories, self.popularity, limit).select(*key_cols)
        )
        owned_items = histories.items.toDF(*key_cols).withColumn("owned", lit(True))
        candidates = aggregate_high_cardinality(
            union_all(
                [
                    contributions,
                    lookup_join(fallback_items, priors, ["family_no"]),
                    owned_items,
                ]
            ),
            ["user_id"],
            expr("nvl(sum(weight), 0) + max(prior) AS score"),
            count("owned").alias("owned"),
            within=["family_no"],
            typical=histories.items,
            growth=NEIGHBOURS,
        )
        unowned_df = candidates.filter("owned = 0").drop("owned")
        ranked_df = top_per_group(
            unowned_df, ["user_id"], [desc("score"), "family_no"], limit
        )
        return ranked_df.select("user_id", "slot", "family_no", "score")
