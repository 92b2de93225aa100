"""Jobs that measure the confidence deviation between two rule sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cartwise.operators.baskets import Baskets
from cartwise.operators.evaluation import holdout_deviation
from cartwise.operators.mining import DEFAULT_SUPPORT, MinSupport, frequent_itemsets
from cartwise.operators.preparation import with_valid_day, family_events, session_rows
from cartwise.operators.rule_sets import confidence_deviation, is_scored
from cartwise.operators.rules import association_rules
from cartwise.sources.delimited import RULES, is_well_formed
from cartwise.sources.folders import require_no_overlap
from cartwise.sources.records import rule_records
from cartwise.sources.screening import Screen
from cartwise.sources.tables import save

FOLDS = 5


def compare_rule_sets(
    spark: SparkSession,
    first_path: str,
    second_path: str,
    output_path: str,
    strict: bool = False,
) -> dict[str, int]:
    """Sum the confidence deviation over the rules common to two directories of rule files.

    Returns skipped rule counts; ``strict`` fails on any invalid rule. Reruns overwrite the output.
    """
    require_no_overlap(spark, output_path, first_path, second_path)
    validator = Screen(strict)
    first_rules, second_rules = (
        validator.keep(
            label,
            rule_records(RULES.read_lines(spark, path)),
            is_well_formed() & is_scored(),
        )
        for label, path in (("first rules", first_path), ("second rules", second_path))
    )
    save(confidence_deviation(first_rules, second_rules), output_path)
    return validator.counts()


def validate_on_holdout(
    log: DataFrame,
    catalog: DataFrame,
    output_path: str,
    min_support: MinSupport = DEFAULT_SUPPORT,
) -> DataFrame:
    """Hold out every fifth day, mine pair rules on each split, and sum their confidence deviation.

    Writes both rule sets to ``rules`` and the result to ``total``. Reruns overwrite both outputs.
    """
    split = when(col("day_no") % FOLDS == FOLDS - 1, "holdout").otherwise("training")
    events = family_events(
        with_valid_day(session_rows(log)).withColumn("split", split), catalog
    )
    baskets = Baskets.of(events, "session_id", scope="split")
    mined_rules = association_rules(
        frequent_itemsets(baskets, min_support, max_k=2), baskets.scope
    )
    rules = save(mined_rules, f"{output_path}/rules", ["split"])
    deviation = holdout_deviation(
        rules.filter("split = 'training'"), rules.filter("split = 'holdout'")
    )
    return save(deviation, f"{output_path}/total")
