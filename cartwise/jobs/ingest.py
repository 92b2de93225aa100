"""Jobs that ingest raw files into typed tables.

Each job writes ``table`` and ``quarantine`` under its output path; a rerun overwrites both.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    sha1,
    size,
    struct,
    unhex,
    when,
)

from cartwise.functions import ids
from cartwise.functions.text import is_non_empty, matches, tokens, remove_substring
from cartwise.operators.groups import union_all
from cartwise.operators.joins import selective_semi_join, lookup_join
from cartwise.session import run_concurrently
from cartwise.sources.delimited import (
    RULES,
    partition_value,
    is_well_formed,
    read_lines,
)
from cartwise.sources.folders import require_no_overlap
from cartwise.sources.records import (
    LOG_FIELDS,
    catalog_records,
    log_records,
    rule_records,
)
from cartwise.sources.scratch import materialize
from cartwise.sources.screening import first_failure, require_well_formed
from cartwise.sources.tables import save

_PRODUCT_ID_PATTERN = ids.PRODUCT_PREFIX + ids.NUMBER_PATTERN
PRODUCT_LIST_PATTERN = f",*+{_PRODUCT_ID_PATTERN}(?:,++{_PRODUCT_ID_PATTERN})*+,*+"
LEVEL_FOLDER_PATTERN = r"/(?:k=)?(-?[0-9]+)/[^/]*$"


def _publish(
    table: DataFrame,
    quarantine: DataFrame,
    output_path: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    published, _ = run_concurrently(
        table.sparkSession,
        lambda: save(table, f"{output_path}/table", partition_by),
        lambda: save(quarantine, f"{output_path}/quarantine"),
    )
    return published


def ingest_log_lines(
    lines: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Load numbered log lines into a table partitioned by day, and return each line's ``status``.

    Malformed lines and duplicates of an earlier line are quarantined. In ``strict`` mode, a
    malformed line fails the job before any output is written.
    """
    checks = {
        "short": isnotnull("event_type"),
        "bad_day": isnotnull(ids.parse_day_number("day_id")),
        "no_id": is_non_empty("user_id") & is_non_empty("session_id"),
        "bad_type": ids.is_sale() | ids.is_view(),
        "bad_products": matches("products", PRODUCT_LIST_PATTERN),
    }
    records = log_records(lines).withColumn("problem", first_failure(checks))
    # Parse the log only once. Store the raw line only if it cannot be rebuilt from its fields.
    rebuilt_line = concat_ws("\t", *LOG_FIELDS)
    staging_columns = {
        "line_text": nullif("line_text", rebuilt_line),
        "digest": unhex(sha1(rebuilt_line)),
    }
    records = materialize(records.withColumns(staging_columns))
    records = records.withColumn("line_text", coalesce("line_text", rebuilt_line))
    if strict:
        require_well_formed("log lines", records, isnull("problem"))

    valid = records.filter(isnull("problem"))
    aggregations = [F.min("line_id").alias("line_id"), count("*").alias("copies")]
    deduplicated = (
        valid.groupBy("digest", *LOG_FIELDS)
        .agg(*aggregations)
        .select(
            "line_id",
            ids.parse_day_number("day_id").alias("day_no"),
            "user_id",
            "session_id",
            tokens("products", ",").alias("products"),
            "event_type",
            when(col("copies") > 1, col("digest")).alias("repeat_digest"),
        )
    )
    table = save(
        deduplicated.hint("rebalance", "day_no"), f"{output_path}/table", ["day_no"]
    )

    duplicate_keys = table.selectExpr(
        "repeat_digest AS digest", "line_id AS first_id"
    ).dropna()
    duplicate_keys = materialize(duplicate_keys)
    duplicates = lookup_join(
        selective_semi_join(valid, duplicate_keys, ["digest"]),
        duplicate_keys,
        ["digest"],
    )
    rejected = union_all(
        [records.filter(isnotnull("problem")), duplicates.filter("line_id > first_id")]
    )
    status = coalesce("problem", lit("repeat")).alias("status")
    rejected = rejected.select("line_id", "file_name", "line_text", status)
    quarantine = save(rejected, f"{output_path}/quarantine")
    loaded = table.drop("repeat_digest").withColumn("status", lit("ok"))
    return union_all([quarantine.select("line_id", "status"), loaded])


def ingest_log(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Load raw log files into a typed table, quarantining malformed and duplicate lines."""
    require_no_overlap(spark, output_path, input_path)
    lines = read_lines(spark, input_path).withColumn(
        "line_id", monotonically_increasing_id()
    )
    return ingest_log_lines(lines, output_path, strict)


def ingest_catalog(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load raw catalog files into a table of product and family numbers."""
    require_no_overlap(spark, output_path, input_path)
    records = catalog_records(read_lines(spark, input_path)).withColumns(
        {
            "product_no": ids.parse_product_number("product_id"),
            "family_no": ids.parse_family_number(remove_substring("family_id", " ")),
        }
    )
    checks = {
        "short": isnotnull("family_id"),
        "bad_product": isnotnull("product_no"),
        "bad_family": isnotnull("family_no"),
    }
    records = records.withColumn("reason", first_failure(checks))

    product_families = records.filter(isnull("reason")).groupBy(
        "product_no", "family_no"
    )
    product_families = materialize(product_families.agg(count("*").alias("line_count")))
    family_counts = product_families.groupBy("product_no").agg(
        count("*").alias("family_count")
    )
    invalid = records.filter(isnotnull("reason")).select(
        "file_name", "line_text", "reason"
    )
    return _publish(
        lookup_join(product_families, family_counts, ["product_no"]),
        invalid,
        output_path,
    )


def ingest_rules(
    spark: SparkSession, input_path: str, output_path: str, rule_set: str = "rules"
) -> DataFrame:
    """Load rule files from directories named ``<k>`` or ``k=<k>`` into one validated table.

    The rule set name comes from a parent ``rule_set=<name>`` directory, defaulting to ``rule_set``.
    """
    require_no_overlap(spark, output_path, input_path)
    rule_set_name = when(partition_value("rule_set") == "", rule_set).otherwise(
        partition_value("rule_set")
    )
    level = regexp_extract("file_path", LEVEL_FOLDER_PATTERN, 1)
    lines = RULES.read_lines(spark, input_path)
    raw_rules = lines.withColumns(
        {"rule_set": rule_set_name, "k": level.try_cast("int")}
    )
    raw_fields = struct(*RULES.fields, "rule_set", "k", "file_path")
    records = materialize(rule_records(raw_rules.withColumn("written", raw_fields)))
    consequent_items = array_except("superset", "antecedent")
    checks = {
        "bad_fields": is_well_formed(),
        "bad_list": col("has_itemsets"),
        "wrong_level": size("superset") == col("k"),
        "not_one_step": (size("antecedent") + 1 == col("k"))
        & (size(consequent_items) == 1),
        "bad_confidence": (col("confidence") > 0) & (col("confidence") <= 100),
    }
    records = records.withColumn("reason", first_failure(checks))

    valid = records.filter(isnull("reason")).withColumn(
        "consequent", get(consequent_items, 0)
    )
    rules = valid.groupBy("rule_set", "k", "antecedent", "superset", "consequent").agg(
        F.max("confidence").alias("confidence"), count("*").alias("source_rows")
    )
    invalid = records.filter(isnotnull("reason")).select("written.*", "reason")
    # Partition values cannot be empty, so an empty rule set name is read back as null.
    return _publish(rules, invalid, output_path, ["rule_set", "k"]).fillna(
        "", ["rule_set"]
    )
