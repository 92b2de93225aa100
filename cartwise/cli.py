"""Command-line interface: one subcommand per job, plus ``run`` for the built-in analyses."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cartwise.jobs import ingest, mining, preparation, recommendation, validation
from cartwise.operators.mining import DEFAULT_SUPPORT, MAX_K, USER_SUPPORT, MinSupport
from cartwise.plans.registry import analyses
from cartwise.session import build_session
from cartwise.sources.folders import require_no_overlap
from cartwise.sources.scratch import scratch_scope
from cartwise.sources.tables import SCHEMAS, save, table_path


def min_support(text: str) -> MinSupport:
    return MinSupport(*map(int, text.split(":")))


def run_analysis(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None
) -> None:
    """Run a built-in analysis on a directory of tables, and show or save its result.

    Under the output path, result rows are written to ``result`` and other outputs to ``published``.
    """
    analysis = analyses()[name]
    if not output_path:
        analysis(spark, data_dir).show(truncate=60)
        return
    require_no_overlap(
        spark, output_path, *(table_path(data_dir, table) for table in SCHEMAS)
    )
    if "output" in inspect.signature(analysis).parameters:
        analysis = partial(analysis, output=f"{output_path}/published")
    save(analysis(spark, data_dir), f"{output_path}/result")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cartwise", description="Market-basket analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    support_kwargs = {
        "type": min_support,
        "help": "baskets, like 7; or 7:5000 for also one in 5000",
    }

    def add_command(
        name: str, job: Callable, *path_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for path_name in path_names:
            subparser.add_argument(f"{path_name}_path")
        if "strict" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--strict", action="store_true", help="fail on malformed input"
            )
        return subparser

    prepare_parser = add_command(
        "prepare", preparation.prepare_baskets, "catalog", "log", "output"
    )
    prepare_parser.add_argument(
        "--sales", dest="sales_path", help="also write the sales, for `histories`"
    )
    for name, job in (
        ("merge-sessions", preparation.merge_sessions),
        ("histories", preparation.build_histories),
    ):
        add_command(name, job, "input", "output").add_argument(
            "--no-quotes",
            dest="quoted",
            action="store_false",
            help="read quotes as plain text",
        )

    mine_parser = add_command("mine", mining.mine_rules, "input", "output")
    mine_parser.add_argument(
        "iterations", type=int, help="itemset sizes stay below this"
    )
    mine_parser.add_argument("min_support", **support_kwargs)
    mine_parser.add_argument("mode", choices=sorted(mining.MODES))
    mine_parser.add_argument(
        "--event-types", nargs="+", help="mine only these, like SALE"
    )
    mine_parser.add_argument("--min-confidence", type=float, help="in percent")
    mine_parser.add_argument(
        "--plain-folders", action="store_true", help="name folders 2, not k=2"
    )

    bracketed_kwargs = {
        "action": "store_true",
        "help": "fired rules as (user,antecedent,superset)",
    }
    fire_parser = add_command(
        "fire", recommendation.fire_rules, "rule", "history", "output"
    )
    fire_parser.add_argument(
        "--items", choices=sorted(recommendation.ITEM_PREFIXES), default="family"
    )
    fire_parser.add_argument("--bracketed", **bracketed_kwargs)
    consolidate_parser = add_command(
        "consolidate", recommendation.consolidate_recommendations, "input", "output"
    )
    consolidate_parser.add_argument(
        "--owned", dest="owned_path", help="histories whose items to leave out"
    )
    consolidate_parser.add_argument("--bracketed", **bracketed_kwargs)
    add_command("compare", validation.compare_rule_sets, "first", "second", "output")

    converge_parser = add_command(
        "converge", mining.mine_to_convergence, "log", "catalog", "output"
    )
    converge_parser.add_argument(
        "--min-support", default=DEFAULT_SUPPORT, **support_kwargs
    )
    recommend_parser = add_command(
        "recommend", recommendation.recommend_from_log, "log", "catalog", "output"
    )
    recommend_parser.add_argument(
        "--min-support", default=DEFAULT_SUPPORT, **support_kwargs
    )
    recommend_parser.add_argument(
        "--max-k", type=int, default=MAX_K, help="the largest itemset size"
    )
    products_parser = add_command(
        "recommend-products", recommendation.recommend_products, "log", "output"
    )
    products_parser.add_argument(
        "--min-support", default=USER_SUPPORT, **support_kwargs
    )

    add_command("ingest-log", ingest.ingest_log, "input", "output")
    add_command("ingest-catalog", ingest.ingest_catalog, "input", "output")
    ingest_rules_parser = add_command(
        "ingest-rules", ingest.ingest_rules, "input", "output"
    )
    ingest_rules_parser.add_argument(
        "--rule-set", default="rules", help="the name, where no folder gives one"
    )

    run_parser = add_command("run", run_analysis)
    run_parser.add_argument(
        "name", choices=sorted(analyses()), metavar="name", help="see `list`"
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument("output_path", nargs="?")
    subparsers.add_parser("list", help="List the ready-made analyses.").set_defaults(
        job=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(_build_parser().parse_args(argv))
    job = arguments.pop("job")
    if job is None:
        for name, analysis in analyses().items():
            print(f"{name}: {_get_docstring_summary(analysis)}")
        return 0

    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            result = job(spark, **arguments)
    except (AnalysisException, ValueError) as error:
        print(f"cartwise: {error}", file=sys.stderr)
        return 1
    if isinstance(result, preparation.Outcome):
        result = result.malformed
    if isinstance(result, dict):
        print(json.dumps({"malformed": result}))
    return 0
