"""Purchase propensity: the probability that a viewed family is purchased in the same session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull

from cartwise.functions.ids import is_sale, is_view
from cartwise.learning.classifier import Classifier
from cartwise.operators.catalog import family_numbers
from cartwise.operators.groups import aggregate_high_cardinality
from cartwise.operators.joins import lookup_join
from cartwise.operators.preparation import with_valid_day, session_rows, product_events
from cartwise.sources.scratch import materialize


def predict_purchase_propensity(
    log: DataFrame, catalog: DataFrame, training_days: int, model_path: str
) -> DataFrame:
    """Train on sessions that started before day ``training_days`` and score the remaining ones.

    Features use views only; purchases in scored sessions only populate the ``bought`` column.
    """
    log_events = product_events(with_valid_day(session_rows(log)), keep_empty=True)
    events = lookup_join(log_events, family_numbers(catalog), ["product_id"], "left")
    event_flags = is_view().alias("is_view"), is_sale().alias("is_sale")
    interactions = materialize(
        aggregate_high_cardinality(
            events.select("session_id", "family_no", "day_no", *event_flags),
            ["session_id"],
            count_if("is_view").alias("views"),
            bool_or("is_sale").alias("bought"),
            F.min("day_no").alias("day_no"),
            within=["family_no"],
        )
    )
    is_viewed_family = isnotnull("family_no") & (col("views") > 0)
    sessions = interactions.groupBy("session_id").agg(
        F.min("day_no").alias("first_day"),
        count_if(is_viewed_family).alias("families_viewed"),
    )
    examples = lookup_join(
        interactions.filter(is_viewed_family), materialize(sessions), ["session_id"]
    )
    features = {
        "log_views": F.log("views"),
        "viewed_again": (col("views") > 1).cast("double"),
        "log_breadth": F.log("families_viewed"),
        "focus": 1 / col("families_viewed"),
    }
    examples = materialize(examples).withColumns(features)

    is_training = col("first_day") < training_days
    train_df = examples.filter(is_training).withColumn(
        "label", col("bought").cast("int")
    )
    model = Classifier.learn(train_df, list(features), model_path)
    predictions = model.predict(examples.filter(~is_training))
    return predictions.select("session_id", "family_no", "bought", "probability")
