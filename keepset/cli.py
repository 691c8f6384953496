"""Command-line interface. Run with ``python -m keepset COMMAND`` or through ``spark-submit``."""

import argparse
import dataclasses
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from keepset.jobs.evaluation import evaluate_results
from keepset.jobs.experiments import scale_sweep
from keepset.jobs.runtimes import write_runtime_series
from keepset.jobs.selection import SelectionRequest, run_selection
from keepset.operators.sampling import DEFAULT_SEED
from keepset.queries import discover_queries
from keepset.schema import METRICS
from keepset.sources import synthetic
from keepset.sources.folders import validate_no_path_overlap
from keepset.sources.sinks import write_csv, write_ordered_csv, write_table
from keepset.sources.tables import read_feature_names, read_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except ValueError as exc:
        parser.exit(2, f"{parser.prog} {args.command}: {exc}\n")


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName(f"keepset {args.command}")
    return builder.config("spark.ui.enabled", args.spark_ui).getOrCreate()


def _select(args: argparse.Namespace) -> None:
    fields = dataclasses.fields(SelectionRequest)
    request = SelectionRequest(
        **{field.name: getattr(args, field.name) for field in fields}
    )
    request.check()
    run_selection(_get_spark_session(args), request)


def _evaluate(args: argparse.Namespace) -> None:
    validate_no_path_overlap(args.output, args.dataset)
    spark = _get_spark_session(args)
    features = read_feature_names(spark, args.dataset, args.encoding)
    options = args.metric, args.baseline, args.encoding, args.text_ids
    summary_df = evaluate_results(
        spark, args.results_dir, args.output, features, *options
    )
    summary_df.orderBy("file").show(truncate=False)


def _generate_table(args: argparse.Namespace) -> None:
    write_csv(
        synthetic.uniform_table(
            _get_spark_session(args), args.rows, args.cols, args.seed
        ),
        args.output,
    )


def _generate_workload(args: argparse.Namespace) -> None:
    spark = _get_spark_session(args)
    if args.input is None:
        workload_df = synthetic.uniform_workload(
            spark, args.num_queries, args.cols, args.seed
        )
    else:
        validate_no_path_overlap(args.output, args.input)
        table_df = read_table(spark, args.input, args.encoding)
        workload_df = synthetic.workload_from_table(
            table_df, args.num_queries, args.tightness, args.seed
        )
    write_csv(workload_df.select("q_id", "conds"), args.output)


def _runtime_series(args: argparse.Namespace) -> None:
    write_runtime_series(_get_spark_session(args), args.run_log, args.output)


def _scale_sweep(args: argparse.Namespace) -> None:
    size_args = args.base_rows, args.scales, args.cols, args.num_queries
    report_df = scale_sweep(
        _get_spark_session(args), *size_args, args.threshold, args.seed
    )
    write_ordered_csv(report_df, args.output, ["method", "scale"])


def _run_named_query(args: argparse.Namespace) -> None:
    query_fn = discover_queries()[args.name]
    options = (
        {"output": args.output}
        if "output" in inspect.signature(query_fn).parameters
        else {}
    )
    write_table(
        query_fn(_get_spark_session(args), args.data_dir, **options),
        f"{args.output}/{args.name}.result",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keepset", description="Workload-aware row selection."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, description, subparsers=commands):
        subparser = subparsers.add_parser(
            name, help=description.replace("%", "%%"), description=description
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output", required=True, help="folder to write; replaces earlier output"
        )
        subparser.add_argument(
            "--spark-ui", action="store_true", help="serve Spark's web page"
        )
        return subparser.add_argument

    seed_kwargs = {"type": int, "default": DEFAULT_SEED}
    encoding_kwargs = {"default": "UTF-8", "help": "text encoding of CSV input"}

    add_arg = add_command(
        "select", _select, "Keep the rows of a table that matter most to a workload."
    )
    add_arg(
        "--method", type=int, required=True, help="1: by popularity; 2: by importance"
    )
    add_arg("--input", required=True, help="the table, as headered CSV or Parquet")
    add_arg(
        "--queries",
        required=True,
        help="the workload, with q_id,conds or query_id,conditions",
    )
    add_arg("--threshold", type=int, required=True, help="how many rows to keep")
    add_arg("--distance", default="euclidean", help="method 2: euclidean or cosine")
    add_arg(
        "--standardize",
        action="store_true",
        help="method 2: measure distances in z-scores",
    )
    add_arg(
        "--keep-original",
        action="store_true",
        help="write raw values instead of z-scores",
    )
    add_arg(
        "--sample-rate",
        "--sample_rate",
        type=float,
        default=1.0,
        help="method 2: share of rows",
    )
    add_arg(
        "--greedy",
        action="store_true",
        help="method 2: distance to the centroid of the picks",
    )
    add_arg("--text-ids", action="store_true", help="keep row_id as text")
    repeated_ids_help = (
        "say whether row ids repeat, which spares the pass that finds out"
    )
    add_arg(
        "--repeated-ids", action=argparse.BooleanOptionalAction, help=repeated_ids_help
    )
    add_arg(
        "--output-files", type=int, default=1, help="CSV files for a huge selection"
    )
    add_arg("--strict", action="store_true", help="stop at a faulty workload line")
    add_arg("--quarantine", help="folder for invalid workload lines")
    add_arg("--run-log", help="folder that collects the timings")
    add_arg("--seed", **seed_kwargs)
    add_arg("--encoding", **encoding_kwargs)

    add_arg = add_command(
        "evaluate", _evaluate, "Grade every selection in a results folder."
    )
    add_arg("--results-dir", "--results_dir", required=True)
    add_arg(
        "--dataset", required=True, help="the table whose header names the features"
    )
    add_arg("--metric", choices=METRICS, default="euclidean")
    add_arg("--baseline", help="file name or path of the selection to compare with")
    add_arg("--text-ids", action="store_true", help="compare row_id as text")
    add_arg("--encoding", **encoding_kwargs)

    add_arg = add_command(
        "generate-table", _generate_table, "Generate a table of uniform integers."
    )
    add_arg("--rows", type=int, default=10_000)
    add_arg("--cols", type=int, default=6)
    add_arg("--seed", **seed_kwargs)

    add_arg = add_command(
        "generate-workload", _generate_workload, "Generate equality queries."
    )
    add_arg("--num-queries", "--num_queries", type=int, default=1000)
    add_arg("--cols", type=int, default=6)
    add_arg(
        "--input",
        help="draw the values from this table, so that every query has an answer",
    )
    add_arg("--tightness", type=int, default=2, help="with --input: clauses per query")
    add_arg("--seed", **seed_kwargs)
    add_arg("--encoding", **encoding_kwargs)

    add_arg = add_command(
        "runtime-series", _runtime_series, "Total time by dataset size for each method."
    )
    add_arg("--run-log", required=True)

    add_arg = add_command(
        "scale-sweep", _scale_sweep, "Time and grade both methods on growing tables."
    )
    add_arg("--base-rows", "--base_rows", type=int, default=20_000)
    add_arg(
        "--scales",
        type=lambda text: [int(n) for n in text.split(",")],
        default=[1, 2, 4],
    )
    add_arg("--cols", type=int, default=6)
    add_arg("--num-queries", "--num_queries", type=int, default=500)
    add_arg("--threshold", type=int, default=500)
    add_arg("--seed", **seed_kwargs)

    run_help = "Run a ready-made job on a data folder. Its rows go to OUTPUT/NAME.result as Parquet."
    run_parser = commands.add_parser("run", help=run_help, description=run_help)
    run_commands = run_parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query_fn in discover_queries().items():
        add_arg = add_command(
            name,
            _run_named_query,
            inspect.getdoc(query_fn).splitlines()[0],
            subparsers=run_commands,
        )
        add_arg(
            "--data-dir",
            required=True,
            help="the folder with the standard Parquet tables",
        )
    return parser
