"""Jobs that mine association rules and write them partitioned by itemset size."""

from collections.abc import Callable, Sequence
from functools import cache, partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, explode, lit

from cartwise.functions.ids import FAMILY_PREFIX, PRODUCT_PREFIX, parse_id_list
from cartwise.functions.itemsets import format_itemset
from cartwise.functions.text import tokens
from cartwise.operators.baskets import Baskets, group_into_blocks
from cartwise.operators.groups import union_all
from cartwise.operators.mining import (
    DEFAULT_SUPPORT,
    Level,
    MinSupport,
    frequent_itemsets,
    level_threshold,
)
from cartwise.operators.preparation import session_items
from cartwise.operators.rules import association_rules, filter_by_confidence
from cartwise.sources import folders
from cartwise.sources.delimited import RULES, TRANSACTIONS, is_well_formed, read_lines
from cartwise.sources.records import log_records
from cartwise.sources.screening import Screen
from cartwise.sources.stages import Stages
from cartwise.sources.tables import read_checked

BLOCK_SCHEMA = "block bigint, items array<bigint>"
ITEMSET_SCHEMA = "itemset array<bigint>, support bigint, threshold bigint"
RULE_SCHEMA = "antecedent array<bigint>, superset array<bigint>, support bigint, confidence double"


def _parse_and_validate_ids(
    id_list: str, prefix: str, separators: str
) -> tuple[Column, Column]:
    """Return the parsed ids and whether every token is valid. Valid ids are kept either way."""
    numbers = parse_id_list(id_list, prefix, separators)
    return numbers, array_size(numbers) == array_size(
        tokens(id_list, f"[{separators}]")
    )


def _read_family_baskets(
    spark: SparkSession, path: str, screen: Screen, wanted: Column
) -> Baskets:
    """Read prepared transactions as baskets, one per well-formed (five-field) row."""
    items, all_ids_valid = _parse_and_validate_ids("families", FAMILY_PREFIX, "; ")
    lines = TRANSACTIONS.read_lines(spark, path)
    rows = screen.watch("transactions", lines, is_well_formed() & all_ids_valid)
    return Baskets.of_rows(rows.filter(is_well_formed() & wanted), items)


def read_log_products(spark: SparkSession, path: str, screen: Screen) -> DataFrame:
    """Read a whitespace-delimited raw log and explode its product numbers into ``item``."""
    items, all_ids_valid = _parse_and_validate_ids("products", PRODUCT_PREFIX, ",")
    rows = log_records(read_lines(spark, path), separator=r"\s+")
    return screen.watch("log lines", rows, all_ids_valid).withColumn(
        "item", explode(items)
    )


def _read_product_baskets(
    spark: SparkSession, path: str, screen: Screen, wanted: Column, key: str
) -> Baskets:
    """Read a raw log and group its products into one basket per ``key``."""
    return Baskets.of(
        read_log_products(spark, path, screen).filter(wanted), key, "item"
    )


MODES = {
    "family": _read_family_baskets,
    "product": partial(_read_product_baskets, key="user_id"),
    "session-product": partial(_read_product_baskets, key="session_id"),
}


def write_rules(
    rules: DataFrame, path: str, partition_by: Sequence[str] = ("k",)
) -> None:
    formatted = rules.select(
        format_itemset("antecedent"),
        format_itemset("superset"),
        "confidence",
        *partition_by,
    )
    RULES.write(formatted, path, partition_by)


def mine_rules(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    iterations: int,
    min_support: MinSupport,
    mode: str,
    strict: bool = False,
    event_types: Sequence[str] | None = None,
    min_confidence: float | None = None,
    plain_folders: bool = False,
) -> dict[str, int]:
    """Mine association rules from files, level by level with a decreasing support threshold.

    ``mode`` is ``family`` for prepared transactions; for raw logs it is ``product`` (one basket
    per user) or ``session-product``. ``iterations`` is an exclusive upper bound on itemset size.
    Rules are written to directories like ``k=2``, or ``2`` with ``plain_folders``. Returns the
    malformed record counts; ``strict`` mode fails on any malformed record. A rerun overwrites the
    output.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}")
    folders.require_no_overlap(spark, output_path, input_path)
    screen = Screen(strict)
    event_filter = col("event_type").isin(*event_types) if event_types else lit(True)
    baskets = MODES[mode](spark, input_path, screen, event_filter)
    rules = association_rules(
        frequent_itemsets(baskets, min_support, max(1, iterations - 1))
    )
    write_rules(
        filter_by_confidence(rules, min_confidence) if min_confidence else rules,
        output_path,
    )
    if plain_folders:
        for level_dir in folders.list_names(spark, output_path, "k=*"):
            folders.move(
                spark,
                f"{output_path}/{level_dir}",
                f"{output_path}/{level_dir.removeprefix('k=')}",
            )
    return screen.counts()


def mine_to_convergence(
    spark: SparkSession,
    log_path: str,
    catalog_path: str,
    output_path: str,
    min_support: MinSupport = DEFAULT_SUPPORT,
) -> DataFrame:
    """Mine session baskets with a decreasing support threshold until a level is empty.

    Each level is written to ``itemsets/k=<k>`` and ``rules/k=<k>`` as soon as it is computed. A
    rerun on the same output resumes without recounting completed levels. Returns all itemsets.
    """
    log = read_checked(spark, log_path, "shop_log", ["session_id", "products"])
    catalog = read_checked(
        spark, catalog_path, "product_catalog", ["product_id", "family_id"]
    )
    stages = Stages(
        spark, output_path, [log_path, catalog_path], min_support=min_support
    )
    baskets = stage_baskets(
        stages, "baskets", "session_id", partial(session_items, log, catalog)
    )
    baskets, base_threshold = min_support.applied_to(baskets)
    levels: dict[int, Level] = {}

    def count_level(k: int) -> DataFrame:
        threshold = level_threshold(base_threshold, k)
        if k == 1:
            levels[k] = Level.first(baskets, threshold)
        else:
            previous_level = levels.get(k - 1) or Level.resume(
                baskets, k - 1, get_itemsets(k - 1)
            )
            levels[k] = previous_level.extend(get_itemsets(k - 1), threshold)
        return levels[k].candidates.withColumn("threshold", threshold.cast("bigint"))

    @cache
    def get_itemsets(k: int) -> DataFrame:
        itemsets = stages.table(
            f"itemsets/k={k}", ITEMSET_SCHEMA, partial(count_level, k)
        )
        return itemsets.withColumn("k", lit(k))

    def build_rules(k: int) -> DataFrame:
        return association_rules(get_itemsets(k - 1).union(get_itemsets(k))).filter(
            col("k") == k
        )

    for k in count(1):
        if get_itemsets(k).isEmpty():
            return union_all(map(get_itemsets, range(1, k + 1)))
        if k > 1:
            stages.table(f"rules/k={k}", RULE_SCHEMA, partial(build_rules, k))


def stage_baskets(
    stages: Stages, name: str, key: str, build_items: Callable[[], DataFrame]
) -> Baskets:
    """Build or load a stage of numeric baskets in the block format used for mining and matching."""
    blocks = stages.table(
        name,
        f"{key} string, {BLOCK_SCHEMA}",
        lambda: group_into_blocks(build_items(), [key]),
    )
    return Baskets.of_blocks(blocks, [key])
