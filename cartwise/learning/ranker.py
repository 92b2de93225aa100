"""Re-ranking of rule-based offers with a model trained on actual purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit, log, log1p, size

from cartwise.learning.classifier import Classifier
from cartwise.operators.baskets import Baskets
from cartwise.operators.containment import match_rules
from cartwise.operators.groups import top_per_group
from cartwise.operators.joins import lookup_join
from cartwise.operators.recommendation import offers
from cartwise.sources.scratch import materialize


def rank_offers(
    histories: Baskets,
    rules: DataFrame,
    purchases: DataFrame,
    limit: int,
    model_path: str,
) -> DataFrame:
    """Return each user's top ``limit`` offers by ``score``, excluding those in ``purchases``.

    The model trains on all offers, labelled by whether they were purchased. Its features are rule
    strength, family popularity and the family's conversion rate among other users.
    """
    key_cols = ["user_id", "family_no"]
    candidates = (
        offers(match_rules(histories, rules))
        .groupBy(*key_cols)
        .agg(
            F.max("confidence").alias("confidence"),
            count("*").alias("rule_count"),
            F.max(size("antecedent")).alias("longest_antecedent"),
        )
    )
    positives = purchases.select(*key_cols).distinct().withColumn("label", lit(1))
    labelled_df = candidates.join(positives, key_cols, "left").fillna(0, ["label"])
    owner_counts = histories.supports.toDF("family_no", "owners")
    labelled_df = materialize(
        lookup_join(labelled_df, owner_counts, ["family_no"], "left").fillna(
            0, ["owners"]
        )
    )

    features = {
        "strength": least("confidence", lit(100.0)) / 100,
        "log_rules": log("rule_count"),
        "specificity": col("longest_antecedent").cast("double"),
        "log_owners": log1p("owners"),
    }
    examples = labelled_df.withColumns(features)
    model = Classifier.learn(examples, list(features), model_path)
    scored_df = model.predict(examples.filter("label = 0"))
    order_by = [desc("probability"), desc("confidence"), "family_no"]
    ranked_df = top_per_group(
        scored_df.select(*key_cols, "probability", "confidence"),
        key_cols[:1],
        order_by,
        limit,
    )
    return ranked_df.selectExpr(
        "user_id", "slot", "family_no", "probability AS score", "confidence"
    )
