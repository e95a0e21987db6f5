"""Run the library's jobs and analyses from the command line."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs import loading
from patronage.jobs.baskets import mine_baskets
from patronage.jobs.campaign_response import train_response_model
from patronage.jobs.country_report import DEFAULT_TABLE, report_countries
from patronage.jobs.intake import IngestionLedger, ingest_invoice_files
from patronage.jobs.outcome_profile import profile_outcomes
from patronage.jobs.promotion import Safeguards, retrain_and_promote
from patronage.jobs.return_risk import train_return_risk_model
from patronage.jobs.returns import net_out_returns
from patronage.jobs.segmentation import segment_invoice_files
from patronage.operators import baskets
from patronage.operators.invoices import DATE_ORDERS, InvoiceRules
from patronage.operators.sampling import DEFAULT_SEED
from patronage.operators.segments import DEFAULT_NUM_SEGMENTS
from patronage.session import build_session
from patronage.sources import exports
from patronage.sources.tables import read_table, stream_table
from patronage.sources.text_files import read_lines_and_file_names, read_text_lines
from patronage.sources.versions import VersionedFolder
from patronage.streaming.invoices import start_file_tracking, read_country_totals
from patronage.streaming.online_response import OnlineResponseModel
from patronage.streaming.online_segments import OnlineSegmentModel

PLAN_MODULES = (
    "files",
    "invoices",
    "customers",
    "segments",
    "articles",
    "contacts",
    "features",
    "response",
    "upkeep",
    "streams",
    "estimates",
)


def discover_analyses(
    module_names: Sequence[str] = PLAN_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in analyses in ``patronage.plans``, keyed by name."""
    modules = [
        importlib.import_module(f"patronage.plans.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }


def _segment(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Segment the customers in a folder of invoice files."""
    rules = InvoiceRules(date_order=options.date_order)
    settings = (options.segments, options.seed, rules, options.elbow)
    return segment_invoice_files(
        spark, options.input, options.output, *settings
    ).summary


def _countries(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count invoice lines by country in a folder of invoice files, or query them with SQL."""
    report = report_countries(spark, options.input)
    return spark.sql(options.sql) if options.sql else report


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run data quality checks on each invoice file in a folder."""
    return loading.audit_invoice_files(
        spark, options.input, InvoiceRules(date_order=options.date_order)
    )


def _infer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read a folder of delimited files, taking column names from the header and inferring their types."""
    if options.output:
        records = loading.load_with_inferred_schema(
            spark, options.input, options.output, options.separator
        ).accepted
    else:
        records = exports.parse_with_inferred_schema(
            read_text_lines(spark, options.input), options.separator
        )
    records.printSchema()
    return records


def _intake(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest a folder of invoice files, skipping duplicates resent under a new name."""
    return ingest_invoice_files(spark, options.input, options.output).files


def _ledger(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally ingest invoice files, skipping those whose content was loaded by any earlier run."""
    ledger = IngestionLedger(spark, options.output)
    if options.delivery:
        lines, file_names = read_lines_and_file_names(spark, options.input)
        return ledger.take_in(lines, options.delivery, file_names)
    ledger.follow(options.input, options.every).awaitTermination()
    return ledger.files()


def _baskets(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Mine association rules for products bought together from a data folder's invoices."""
    thresholds = (options.min_baskets, options.min_share, options.min_confidence)
    rules = mine_baskets(
        read_table(spark, options.data, "invoice_lines"), options.output, *thresholds
    ).rules
    return rules.orderBy("lift", ascending=False)


def _returns(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Net a data folder's returns against earlier sales, and compute customer metrics from the net sales."""
    return net_out_returns(
        read_table(spark, options.data, "invoice_lines"), options.output
    ).customers


def _return_risk(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train a return risk model on a data folder's customers, products and countries."""
    run = train_return_risk_model(
        read_table(spark, options.data, "invoice_lines"),
        options.output,
        seed=options.seed,
    )
    return run.model.layout.table.orderBy("weight", ascending=False)


def _promote(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Retrain the campaign model with a data folder's new calls, and promote it if it performs better."""
    table_names = ("campaign_contacts", "contact_feed", "contact_outcomes")
    tables = (read_table(spark, options.data, name) for name in table_names)
    criteria = Safeguards(options.margin, options.harm)
    return retrain_and_promote(
        *tables, options.output, seed=options.seed, safeguards=criteria
    ).metrics


def _respond(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train and evaluate a subscription model on a folder of contact files."""
    return train_response_model(
        spark, options.input, options.output, seed=options.seed
    ).confusion_matrix


def _profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare subscribers with non-subscribers in a folder of contact files."""
    records = exports.records(
        read_text_lines(spark, options.input), exports.CONTACT_EXPORT
    )
    return profile_outcomes(
        exports.cast_integer_columns(records, exports.CONTACT_EXPORT)
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in analysis on a data folder."""
    result = discover_analyses()[options.analysis](spark, options.data)
    if not options.output:
        return result
    with VersionedFolder(spark, options.output).new_version() as version:
        return version.write(options.analysis, result)


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge new records from a data folder's feeds into a stored table."""
    return discover_analyses()[options.analysis](spark, options.data, options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stream a data folder's feeds and merge them into a stored table."""
    return discover_analyses()[options.analysis](
        spark, options.data, options.output, options.every
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update line counts and spend per country as invoice files arrive in a folder."""
    start_file_tracking(
        spark, options.input, options.output, options.every
    ).awaitTermination()
    return read_country_totals(spark, options.output)


def _learn_segments(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally update customer segment centroids from a data folder's invoice feed."""
    online_model = OnlineSegmentModel(
        spark, options.output, options.segments, options.seed
    )
    online_model.start(read_table(spark, options.data, "invoice_lines"))
    online_model.follow(
        stream_table(spark, options.data, "invoice_feed"), options.every
    ).awaitTermination()
    return online_model.trail()


def _learn_response(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score a data folder's calls as they are logged, and update the model from their outcomes."""
    online_model = OnlineResponseModel(spark, options.output)
    online_model.start(read_table(spark, options.data, "campaign_contacts"))
    calls, outcomes = (
        stream_table(spark, options.data, name)
        for name in ("contact_feed", "contact_outcomes")
    )
    online_model.follow(calls, outcomes, options.every).awaitTermination()
    return online_model.model().coefficients(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="patronage", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, *folders: str, modules: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if modules:
            subparser.add_argument(
                "analysis",
                choices=sorted(discover_analyses(modules)),
                metavar="analysis",
                help="%(choices)s",
            )
        for folder in folders:
            subparser.add_argument(folder, help=f"the {folder} folder")
        return subparser

    segment = add_command("segment", _segment, "input", "output")
    segment.add_argument(
        "--elbow",
        action="store_true",
        help="try up to --segments, and choose by the elbow",
    )
    add_command("countries", _countries, "input").add_argument(
        "--sql", help=f"a query on the table {DEFAULT_TABLE}"
    )
    audit = add_command("audit", _audit, "input")
    respond = add_command("respond", _respond, "input", "output")
    add_command("profile", _profile, "input")
    infer = add_command("infer", _infer, "input")
    infer.add_argument("--separator", default=";")
    infer.add_argument(
        "--output", help="a folder for the typed records and the broken lines"
    )
    add_command("intake", _intake, "input", "output")
    ledger_mode = add_command(
        "ledger", _ledger, "input", "output"
    ).add_mutually_exclusive_group()
    ledger_mode.add_argument(
        "--delivery",
        help="take the whole folder in under this label, instead of watching it",
    )
    baskets_parser = add_command("baskets", _baskets, "data", "output")
    baskets_parser.add_argument("--min-baskets", type=int, default=baskets.MIN_BASKETS)
    baskets_parser.add_argument("--min-share", type=float, default=baskets.MIN_SUPPORT)
    baskets_parser.add_argument(
        "--min-confidence", type=float, default=baskets.MIN_CONFIDENCE
    )
    add_command("returns", _returns, "data", "output")
    return_risk = add_command("return-risk", _return_risk, "data", "output")
    promote = add_command("promote", _promote, "data", "output")
    promote.add_argument(
        "--margin",
        type=float,
        default=0.0,
        help="standard errors that the gain has to exceed",
    )
    promote.add_argument(
        "--harm", type=float, help="standard errors that no category may lose"
    )
    add_command("run", _run, "data", modules=PLAN_MODULES).add_argument(
        "--output", help="a folder for the result"
    )
    add_command("merge", _merge, "data", "output", modules=["upkeep"])
    stream = add_command("stream", _stream, "data", "output", modules=["streams"])
    watch = add_command("watch", _watch, "input", "output")
    learn_segments = add_command("learn-segments", _learn_segments, "data", "output")
    learn_response = add_command("learn-response", _learn_response, "data", "output")

    for command in (segment, learn_segments):
        command.add_argument("--segments", type=int, default=DEFAULT_NUM_SEGMENTS)
    for command in (segment, respond, learn_segments, return_risk, promote):
        command.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for command in (segment, audit):
        command.add_argument(
            "--date-order", choices=list(DATE_ORDERS.values()), default="dmy"
        )
    for command in (stream, watch, ledger_mode, learn_segments, learn_response):
        command.add_argument(
            "--every",
            help="keep running at this interval, such as '1 minute', instead of ending",
        )
    subparsers.add_parser("list", help="List the ready-made analyses.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, analysis in discover_analyses().items():
            print(f"{name:32}{analysis.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    options.job(build_session(), options).show(options.rows, truncate=False)
