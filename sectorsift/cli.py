"""Turn company web pages into a clean corpus and predict industry codes."""

import inspect
import logging
import pkgutil
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from sectorsift.models.cascade import Cascade
from sectorsift.models.flat import FlatClassifier, Network
from sectorsift.models.store import ModelStore
from sectorsift.operators import metrics
from sectorsift.options import add_settings_arguments, read_settings
from sectorsift.plans import classify, experiments, flat, mirroring, relabelling
from sectorsift.plans.cleaning import HTML_TO_WORDS, CleaningSteps, run_cleaning
from sectorsift.plans.end_to_end import run_sites_to_model
from sectorsift.plans.fetch_queue import find_unfetched_urls, write_queue
from sectorsift.plans.harvest import HarvestSettings, run_harvest
from sectorsift.plans.node_training import NodeTraining, train_nodes
from sectorsift.plans.variants import VARIANTS, VariantStore
from sectorsift.session import build_session
from sectorsift.sources import adoption, buckets, csv_lists, shards
from sectorsift.sources.resources import Resources
from sectorsift.sources.tables import SCHEMAS, repartition_if_small, store
from sectorsift.streaming import corpus as corpus_streams
from sectorsift.streaming import crawl as crawl_streams

_PATH_HELP = {
    "data": "the folder of standard tables, for fetches, word lists and the like",
    "corpus": "the folder of corpus shards",
    "source": "the files to read",
    "output": "where to write the result",
    "backup": "where to copy the corpus first",
    "bucket": "the folder that holds a copy of the harvest",
    "url_list": "a CSV list with the columns line_no, entity_id and url",
    "id_list": "a CSV list with the column entity_id",
    "variants": "the folder of cleaned variants",
    "results": "the folder of experiment results",
    "models": "the folder of saved models",
    "run_id": "the name of the model in that folder",
    "tokenizer": "the tokenizer's JSON file",
    "inbox": "the folder in which files arrive",
}


def _corpus(spark: SparkSession, args: Namespace) -> DataFrame:
    return repartition_if_small(
        shards.read_shards(spark, args.corpus, SCHEMAS["corpus"]), args.corpus
    )


def _load_cascade(spark: SparkSession, args: Namespace) -> Cascade:
    """Load the saved run if one is named, and otherwise the model in the data folder."""
    if args.models:
        model = ModelStore(spark, args.models).load(args.run_id)
        if model.nodes.isEmpty():
            raise FileNotFoundError(f"There is no model {args.run_id} in {args.models}")
        return model
    return Cascade.from_weights(Resources(spark, args.data).table("cascade_model"))


def adopt_list(spark: SparkSession, args: Namespace) -> None:
    """Number the lines of a CSV list of companies and URLs, ready for harvesting."""
    lines = adoption.import_url_list(
        spark, args.source, args.id_column, args.url_column
    )
    csv_lists.write_csv_list(lines, args.output)


def adopt_shards(spark: SparkSession, args: Namespace) -> None:
    """Turn loose Parquet files from another tool into numbered shards."""
    adoption.import_shards(spark, args.source, args.output, dict(args.rename))


def harvest(spark: SparkSession, args: Namespace) -> None:
    """Store the Dutch home page of each listed company, batch by batch."""
    resources = Resources(spark, args.data)
    settings = read_settings(args, HarvestSettings)
    run_harvest(settings, resources.table("fetches"), resources.language_detector)


def mend_bucket(spark: SparkSession, args: Namespace) -> None:
    """Compare a bucket with its harvest folder, and upload what is missing or damaged there."""
    report = mirroring.mend_bucket(
        spark, args.source, args.bucket, upload_timeout=args.timeout
    )
    report.groupBy("finding", "mended").count().show()
    if (
        bad := report.filter("finding != 'intact' AND NOT mended")
        .orderBy("batch_id")
        .first()
    ):
        raise OSError(
            f"Batch {bad.batch_id} could not be mended: {bad.error or bad.finding}"
        )


def fetch_queue(spark: SparkSession, args: Namespace) -> None:
    """Replace the queue of addresses that the crawler must still request, and print its path."""
    lines = csv_lists.read_url_list(spark, args.url_list)
    resources = Resources(spark, args.data)
    missing = find_unfetched_urls(
        lines, resources.table("fetches"), resources.language_detector
    )
    print(write_queue(missing, args.output))


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a stored corpus or harvest, in place unless an output folder is given."""
    steps = read_settings(args, CleaningSteps)
    resources = Resources(spark, args.data)
    run_cleaning(args.corpus, steps, resources, output=args.output, backup=args.backup)


def remove(spark: SparkSession, args: Namespace) -> None:
    """Delete listed companies from a stored corpus."""
    shards.delete_entities(
        spark, args.corpus, csv_lists.read_id_list(spark, args.id_list)
    )


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the old versions of a corpus or queue, which can go once no job uses that folder."""
    for path in shards.superseded(spark, args.source):
        print(path)


def store_by_company(spark: SparkSession, args: Namespace) -> None:
    """Store a corpus in buckets by company, so that relabelling it moves no text."""
    buckets.write_bucketed_table(
        shards.read_shards(spark, args.corpus), args.output, args.buckets
    )


def relabel(spark: SparkSession, args: Namespace) -> None:
    """Give a corpus that is stored by company the current codes of the register."""
    register = Resources(spark, args.data).table("company_codes")
    relabelling.relabel(args.source, register, args.output)


def variants(spark: SparkSession, args: Namespace) -> None:
    """Build cleaned variants of a corpus."""
    resources = Resources(spark, args.data)
    VariantStore(spark, args.variants).build(
        _corpus(spark, args), resources, args.variant_ids
    )


def experiment(spark: SparkSession, args: Namespace) -> None:
    """Run one hierarchical experiment, on a corpus or on a stored variant, and show its report."""
    run = read_settings(args, experiments.Experiment)
    if not (args.corpus if run.variant_id is None else args.variants):
        raise ValueError("Give either --corpus, or --variants and --variant-id")
    if run.variant_id is None:
        corpus = _corpus(spark, args)
    else:
        corpus = VariantStore(spark, args.variants).load(run.variant_id)
    results = experiments.ExperimentStore(spark, args.results)
    experiments.run_experiments(
        [run], lambda _: corpus, Resources(spark, args.data), results
    )
    report = metrics.report(results.metrics.read())
    report.filter(report.run_id == run.run_id).orderBy("metric").show(truncate=False)


def sweep(spark: SparkSession, args: Namespace) -> None:
    """Run every combination of the given options that has not been run yet."""
    grid = read_settings(args, experiments.Grid)
    load_variant = VariantStore(spark, args.variants).load
    results = experiments.ExperimentStore(spark, args.results)
    experiments.run_sweep(grid, load_variant, Resources(spark, args.data), results)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the hierarchical classifier, going on from any nodes saved earlier."""
    settings = read_settings(args, NodeTraining)
    report = train_nodes(
        _corpus(spark, args), args.models, args.run_id, settings, args.start_from
    )
    report.orderBy("converged", "level", "node").show()


def propose(spark: SparkSession, args: Namespace) -> None:
    """Train and save the hierarchical classifier, and propose codes for rows that lack one."""
    models = ModelStore(spark, args.models)
    store(
        classify.propose_codes(_corpus(spark, args), models, args.run_id), args.output
    )


def classify_sites(spark: SparkSession, args: Namespace) -> None:
    """Predict a code for each company on a URL list."""
    lines = csv_lists.read_url_list(spark, args.url_list)
    resources = Resources(spark, args.data)
    fetches = resources.table("fetches")
    model = _load_cascade(spark, args)
    store(classify.classify_companies(lines, fetches, model, resources), args.output)


def audit_register(spark: SparkSession, args: Namespace) -> None:
    """Compare each company's registered code with what a model reads from its harvested page."""
    pages = shards.read_shards(spark, args.source).withColumnRenamed(
        "line_no", "row_no"
    )
    resources = Resources(spark, args.data)
    model = _load_cascade(spark, args)
    store(classify.audit_register(pages, model, resources), args.output)


def sites_to_model(spark: SparkSession, args: Namespace) -> None:
    """Harvest, clean, train and test in one go, and account for every line of the list."""
    steps = read_settings(args, CleaningSteps)
    run = read_settings(args, experiments.Experiment)
    settings = read_settings(args, HarvestSettings)
    resources = Resources(spark, args.data)
    run_sites_to_model(settings, resources, steps, run).groupBy(
        "outcome"
    ).count().show()


def flat_experiment(spark: SparkSession, args: Namespace) -> None:
    """Train, save and measure the flat classifier."""
    settings = read_settings(args, flat.FlatExperiment)
    network = read_settings(args, Network)
    flat.run_flat_experiment(settings, Resources(spark, args.data), network)


def flat_predict(spark: SparkSession, args: Namespace) -> None:
    """Score a corpus with a saved flat classifier."""
    model = FlatClassifier.load(spark, args.models)
    embedded = Resources(spark, args.data).embedder.embed(_corpus(spark, args))
    store(model.predict(embedded), args.output)


def export_subwords(spark: SparkSession, args: Namespace) -> None:
    """Write a corpus as the training set of a transformer."""
    corpus = _corpus(spark, args)
    flat.export_subwords(
        corpus, args.output, args.tokenizer, args.pad_id, split=args.split
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Let a stream job process whatever has arrived since it last ran."""
    resources = Resources(spark, args.data)
    folder = args.output
    match args.job:
        case "harvest":
            fetches = resources.table("fetches")
            job = crawl_streams.HarvestStream(
                folder, fetches, resources.language_detector
            )
        case "snapshot":
            job = crawl_streams.SnapshotStream(spark, folder)
        case "coverage":
            job = crawl_streams.CoverageStream(spark, folder)
        case "clean":
            steps = read_settings(args, CleaningSteps)
            job = corpus_streams.CleaningStream(folder, steps, resources)
        case "deduplicate":
            job = corpus_streams.DeduplicationStream(spark, folder)
        case "classify":
            job = corpus_streams.ClassificationStream(
                spark, folder, _load_cascade(spark, args)
            )
    job.catch_up(args.inbox)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and store its result or show the first rows."""
    result = pkgutil.resolve_name(f"sectorsift.queries.{args.name}")(spark, args.data)
    if args.output:
        store(result, args.output)
    else:
        result.show()


def build_parser() -> ArgumentParser:
    """Return the parser, with a subcommand for every job."""
    parser = ArgumentParser(prog="sectorsift", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, needs: str, *settings: type, takes: str = ""
    ) -> ArgumentParser:
        summary = inspect.getdoc(job)
        options = commands.add_parser(
            job.__name__.replace("_", "-"),
            help=summary,
            description=summary,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        options.set_defaults(run=job)
        for name in (*needs.split(), *takes.split()):
            flag = "--" + name.replace("_", "-")
            options.add_argument(
                flag, required=name in needs.split(), help=_PATH_HELP[name]
            )
        for settings_class in settings:
            add_settings_arguments(options, settings_class)
        return options

    options = command(adopt_list, "source output")
    options.add_argument(
        "--id-column", default="entity_id", help="the company numbers' column"
    )
    options.add_argument("--url-column", default="url", help="the addresses' column")
    command(adopt_shards, "source output").add_argument(
        "--rename", nargs=2, action="append", default=[], metavar=("OLD", "NEW")
    )
    command(harvest, "data", HarvestSettings)
    command(mend_bucket, "source bucket").add_argument(
        "--timeout", type=float, help="the seconds that copying one batch may take"
    )
    command(fetch_queue, "data url_list output")
    command(clean, "corpus", CleaningSteps, takes="data output backup")
    command(remove, "corpus id_list")
    command(superseded, "source")
    command(store_by_company, "corpus output").add_argument(
        "--buckets", type=int, help="how many; by default one per shuffle partition"
    )
    command(relabel, "data source output")
    command(variants, "data corpus variants").add_argument(
        "--variant-ids",
        type=int,
        nargs="+",
        default=list(VARIANTS),
        help="the variants to build",
    )
    command(experiment, "results", experiments.Experiment, takes="data corpus variants")
    command(sweep, "variants results", experiments.Grid, takes="data")
    command(train, "corpus models run_id", NodeTraining).add_argument(
        "--start-from",
        help="an earlier run in the folder, whose models the large nodes start from",
    )
    command(propose, "corpus models run_id output")
    command(classify_sites, "data url_list output", takes="models run_id")
    command(audit_register, "data source output", takes="models run_id")
    stages = HarvestSettings, CleaningSteps, experiments.Experiment
    command(sites_to_model, "data", *stages).set_defaults(**asdict(HTML_TO_WORDS))
    command(flat_experiment, "data", flat.FlatExperiment, Network)
    command(flat_predict, "data corpus models output")
    options = command(export_subwords, "corpus tokenizer output")
    options.add_argument(
        "--pad-id", type=int, required=True, help="the id that fills short rows"
    )
    options.add_argument(
        "--split", action="store_true", help="divide the rows 70/15/15"
    )
    command(
        stream, "inbox output", CleaningSteps, takes="data models run_id"
    ).add_argument(
        "job",
        choices=["harvest", "snapshot", "coverage", "clean", "deduplicate", "classify"],
    )
    command(query, "data", takes="output").add_argument(
        "name", help="its module and name, such as evaluation.run_ranking"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sectorsift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"sectorsift {args.run.__name__}"
    )
    args.run(spark, args)
