"""Jobs that generate recommendations from association rules and purchase histories."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, isnotnull

from cartwise.functions.ids import FAMILY_PREFIX, parse_id_list
from cartwise.functions.text import is_non_empty
from cartwise.jobs.ingest import ingest_rules
from cartwise.jobs.mining import (
    RULE_SCHEMA,
    read_log_products,
    mine_rules,
    stage_baskets,
)
from cartwise.operators.baskets import Baskets
from cartwise.operators.containment import anchor_rules, match_rules
from cartwise.operators.groups import collect_sorted_sets
from cartwise.operators.mining import (
    DEFAULT_SUPPORT,
    MAX_K,
    USER_SUPPORT,
    MinSupport,
    frequent_itemsets,
)
from cartwise.operators.preparation import bought_items, sales, session_items
from cartwise.operators.recommendation import (
    consolidate_fired_rules,
    match_raw_rules,
    recommendation_lists,
)
from cartwise.operators.rule_sets import RULE_KEY
from cartwise.operators.rules import association_rules
from cartwise.session import run_concurrently
from cartwise.sources import delimited
from cartwise.sources.delimited import FIRED_RULES, HISTORIES, RULES, is_well_formed
from cartwise.sources.folders import require_no_overlap
from cartwise.sources.records import fired_rule_records, has_itemsets
from cartwise.sources.screening import Screen
from cartwise.sources.stages import Stages
from cartwise.sources.tables import read_checked, save

# Id prefix used in history files for each item type.
ITEM_PREFIXES = {"family": FAMILY_PREFIX, "product": ""}

MATCHED_RULE_SCHEMA = (
    "user_id string, antecedent array<bigint>, superset array<bigint>, confidence double, "
    "missing array<bigint>"
)
RECOMMENDATION_SCHEMA = (
    "user_id string, recommended array<bigint>, unowned array<bigint>"
)


def _read_histories(spark: SparkSession, path: str, validator: Screen) -> DataFrame:
    return validator.keep(
        "histories", HISTORIES.read_lines(spark, path), is_well_formed()
    )


def fire_rules(
    spark: SparkSession,
    rule_path: str,
    history_path: str,
    output_path: str,
    strict: bool = False,
    items: str = "family",
    bracketed: bool = False,
) -> dict[str, int]:
    """Write a ``user,antecedent,superset`` line for each rule that matches a purchase history.

    ``items`` selects family-level or product-level rules. ``bracketed`` writes the campaign format
    instead, which does not support user ids containing commas or brackets.
    Returns skipped line counts; ``strict`` fails on any invalid line. Reruns overwrite the output.
    """
    require_no_overlap(spark, output_path, rule_path, history_path)
    validator = Screen(strict)
    rules = validator.keep(
        "rules", RULES.read_lines(spark, rule_path), is_well_formed() & has_itemsets()
    )
    histories = _read_histories(spark, history_path, validator)
    write = delimited.write_for_campaigns if bracketed else FIRED_RULES.write
    write(match_raw_rules(rules, histories, ITEM_PREFIXES[items]), output_path)
    return validator.counts()


def consolidate_recommendations(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    strict: bool = False,
    owned_path: str | None = None,
    bracketed: bool = False,
) -> dict[str, int]:
    """Aggregate fired-rule files into one ``(user,items)`` line per user.

    Items in the histories at ``owned_path`` are excluded. ``bracketed`` reads the campaign format.
    Returns skipped line counts; ``strict`` fails on any invalid line. Reruns overwrite the output.
    """
    require_no_overlap(spark, output_path, input_path, owned_path or input_path)
    validator = Screen(strict)
    is_valid = is_non_empty("user_id") & isnotnull("superset")
    if bracketed:
        records = fired_rule_records(delimited.read_lines(spark, input_path))
    else:
        records = FIRED_RULES.read_lines(spark, input_path)
        is_valid = is_valid & is_well_formed()
    fired_rules = validator.keep("fired rules", records, is_valid)
    owned_items = _read_histories(spark, owned_path, validator) if owned_path else None
    recommendations = consolidate_fired_rules(fired_rules, owned_items).withColumn(
        "items", array_join("items", " ")
    )
    delimited.write_bracketed(recommendations, output_path)
    return validator.counts()


def recommend_products(
    spark: SparkSession,
    log_path: str,
    output_path: str,
    strict: bool = False,
    min_support: MinSupport = USER_SUPPORT,
) -> dict[str, int]:
    """Recommend products from raw log files, without a catalog.

    Writes ``rules`` (text), ``rule_table`` (validated rules), ``histories`` and ``recommendations``
    (with and without owned products) under ``output_path``. Returns malformed log line counts;
    ``strict`` fails on any malformed line. Reruns overwrite all outputs.
    """
    require_no_overlap(spark, output_path, log_path)
    rule_path = f"{output_path}/rules"
    history_path = f"{output_path}/histories"
    malformed_counts = mine_rules(
        spark,
        log_path,
        rule_path,
        MAX_K + 1,
        min_support,
        "product",
        strict,
        plain_folders=True,
    )

    def build_rules() -> DataFrame:
        validated_rules = ingest_rules(
            spark, rule_path, f"{output_path}/rule_table", "products"
        )
        return anchor_rules(validated_rules.select(*RULE_KEY))

    def build_histories() -> Baskets:
        purchases = sales(read_log_products(spark, log_path, Screen()))
        user_items = collect_sorted_sets(purchases, ["user_id"], "item", "items")
        item_list = concat_ws(" ", col("items").cast("array<string>"))
        HISTORIES.write(user_items.withColumn("item_list", item_list), history_path)
        histories = HISTORIES.read(spark, history_path)
        return Baskets.of_rows(
            histories, parse_id_list("item_list", "", " "), carry=["user_id"]
        )

    fired_rules = match_rules(*run_concurrently(spark, build_histories, build_rules))
    save(recommendation_lists(fired_rules), f"{output_path}/recommendations")
    return malformed_counts


def recommend_from_log(
    spark: SparkSession,
    log_path: str,
    catalog_path: str,
    output_path: str,
    min_support: MinSupport = DEFAULT_SUPPORT,
    max_k: int = MAX_K,
) -> DataFrame:
    """Run the full pipeline from the log and catalog tables to per-user recommendations.

    The stages ``baskets``, ``rules``, ``histories``, ``fired_rules`` and ``recommendations`` are
    saved as tables under ``output_path``. Reruns skip completed stages. The job fails if existing
    output was built from different input files or parameters.
    """
    log_columns = ["user_id", "session_id", "products", "event_type"]
    log = read_checked(spark, log_path, "shop_log", log_columns)
    catalog = read_checked(
        spark, catalog_path, "product_catalog", ["product_id", "family_id"]
    )
    input_paths = [log_path, catalog_path]
    stages = Stages(
        spark, output_path, input_paths, min_support=min_support, max_k=max_k
    )

    def mine_session_rules() -> DataFrame:
        build_items = partial(session_items, log, catalog)
        baskets = stage_baskets(stages, "baskets", "session_id", build_items)
        return association_rules(frequent_itemsets(baskets, min_support, max_k))

    def build_rules() -> DataFrame:
        return anchor_rules(
            stages.table("rules", f"{RULE_SCHEMA}, k int", mine_session_rules, ["k"])
        )

    def build_histories() -> Baskets:
        return stage_baskets(
            stages, "histories", "user_id", partial(bought_items, log, catalog)
        )

    def build_fired_rules() -> DataFrame:
        return match_rules(*run_concurrently(spark, build_histories, build_rules))

    def build_recommendations() -> DataFrame:
        return recommendation_lists(
            stages.table("fired_rules", MATCHED_RULE_SCHEMA, build_fired_rules)
        )

    return stages.table("recommendations", RECOMMENDATION_SCHEMA, build_recommendations)
