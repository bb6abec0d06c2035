"""Harvest, cleaning and experiment in one job that reports an outcome per line of the URL list."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.operators.duplicates import flag_survivors
from sectorsift.operators.labels import attach_codes
from sectorsift.plans.cleaning import HTML_TO_WORDS, CleaningSteps, run_cleaning
from sectorsift.plans.experiments import Experiment, ExperimentStore, run_experiments
from sectorsift.plans.harvest import (
    SHARD_SCHEMA,
    HarvestSettings,
    read_harvest,
    run_harvest,
)
from sectorsift.plans.publishing import shard_folder
from sectorsift.sources import filesystem
from sectorsift.sources.resources import Resources
from sectorsift.sources.shards import read_shards
from sectorsift.sources.tables import SCHEMAS, repartition_if_small, store


def run_sites_to_model(
    harvest_settings: HarvestSettings,
    resources: Resources,
    steps: CleaningSteps = HTML_TO_WORDS,
    experiment: Experiment = Experiment(),
) -> DataFrame:
    """Train and evaluate a classifier from a URL list and the code register.

    The harvest output folder holds the raw ``shards`` and their ``audit``, plus the cleaned
    ``corpus``, the experiment ``results`` and a per-line report in ``lines``. Cleaning always
    extracts the text and attaches the codes.

    Returns:
        The report: each line's ``outcome`` and, if it is ``usable``, its repaired ``code``, final
        ``text``, ``split`` and ``predicted`` code. Other lines get the first matching drop reason:
        ``no_page``, ``duplicate``, ``unlabelled``, ``short`` or ``bad_code``.
    """
    spark = resources.spark
    folder = harvest_settings.output
    raw_path = shard_folder(folder)
    corpus_path = f"{folder}/corpus"
    filesystem.require_not_exists(spark, f"{folder}/lines", "account of the lines")
    run_harvest(
        harvest_settings, resources.table("fetches"), resources.language_detector
    )
    filesystem.make_folder(spark, raw_path)

    steps = replace(steps, extract_html=True, attach_codes=True)
    duplicates_df = run_cleaning(
        raw_path, steps, resources, output=corpus_path, schema=SHARD_SCHEMA
    )
    corpus_df = read_shards(spark, corpus_path, SCHEMAS["corpus"])
    result_store = ExperimentStore(spark, f"{folder}/results")
    run_experiments(
        [experiment],
        lambda _: repartition_if_small(corpus_df, corpus_path),
        resources,
        result_store,
    )

    lines_df = read_harvest(spark, folder).select(
        F.col("line_no").alias("row_no"),
        "entity_id",
        F.col("html").isNull().alias("no_page"),
    )
    lines_df = attach_codes(
        flag_survivors(lines_df, duplicates_df), resources.table("company_codes")
    )
    report_df = (
        lines_df.withColumnRenamed("code", "registered")
        .join(corpus_df.select("row_no", "text"), "row_no", "left")
        .join(result_store.rows.read([(experiment.run_id,)]), "row_no", "left")
    )
    is_usable = F.col("split").isNotNull()
    outcome = (
        F.when(F.col("no_page"), "no_page")
        .when(~F.col("kept"), "duplicate")
        .when(F.col("registered").isNull(), "unlabelled")
        .when(F.col("text").isNull(), "short")
        .when(~is_usable, "bad_code")
        .otherwise("usable")
    )
    report_df = report_df.select(
        F.col("row_no").alias("line_no"),
        "entity_id",
        outcome.alias("outcome"),
        "code",
        F.when(is_usable, F.col("text")).alias("text"),
        "split",
        "predicted",
    )
    return store(report_df, f"{folder}/lines")
