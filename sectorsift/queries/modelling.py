"""Queries that train classifiers and predict codes with them."""

from pyspark.sql import DataFrame, SparkSession

from sectorsift.models.cascade import Cascade
from sectorsift.models.store import ModelStore
from sectorsift.operators.hierarchy import route
from sectorsift.operators.labels import attach_codes, usable
from sectorsift.plans import classify
from sectorsift.plans.end_to_end import run_sites_to_model
from sectorsift.plans.experiments import (
    Experiment,
    ExperimentStore,
    Grid,
    run_experiments,
    run_sweep,
)
from sectorsift.plans.flat import (
    FlatExperiment,
    read_training_log,
    run_flat_experiment,
    train_and_score,
    train_flat,
)
from sectorsift.plans.harvest import HarvestSettings
from sectorsift.plans.node_training import train_nodes
from sectorsift.queries.cleaning import build_variants, store_as_shards
from sectorsift.queries.harvesting import export_url_list
from sectorsift.sources.filesystem import make_folder
from sectorsift.sources.resources import Resources
from sectorsift.sources.tables import load, load_repartitioned, store
from sectorsift.workspace import materialise, new_temp_path

_RUN_ID = "whole-corpus"


def _train_level(spark: SparkSession, data_dir: str, level: int) -> DataFrame:
    """Fit and save one level, and return the predicted probability of each row's true target."""
    corpus_df = load_repartitioned(spark, data_dir, "corpus").select(
        "row_no", "code", "text"
    )
    model_store = ModelStore(spark, new_temp_path(spark, "models"))
    features_df = classify.train_on_corpus(
        corpus_df, model_store, _RUN_ID, levels=[level]
    )
    scored_df = model_store.load(_RUN_ID).probabilities(
        route(usable(features_df), [level]), level
    )
    return scored_df.select("row_no", "node", "target", "probability")


def train_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the first-digit model and return the probability of each row's true first digit."""
    return _train_level(spark, data_dir, 1).drop("node")


def train_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a second-character model per first digit and score its training rows."""
    return _train_level(spark, data_dir, 2)


def train_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a code-suffix model per two-character prefix and score its training rows."""
    return _train_level(spark, data_dir, 3)


def retrain_relabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all nodes, relabel with the latest register codes, and retrain with a warm start.

    Returns one row per node with multiple targets after relabelling: its size, the final
    ``objective``, the number of ``iterations`` and whether training ``converged``.
    """
    corpus_df = load_repartitioned(spark, data_dir, "corpus")
    model_dir = new_temp_path(spark, "models")
    model_store = ModelStore(spark, model_dir)
    classify.train_on_corpus(
        corpus_df.select("row_no", "code", "text"), model_store, _RUN_ID
    )
    previous_run_id = None if model_store.load(_RUN_ID).nodes.isEmpty() else _RUN_ID
    relabelled_df = materialise(
        attach_codes(corpus_df, load(spark, data_dir, "company_codes"))
    )
    return train_nodes(
        relabelled_df, model_dir, "relabelled", start_from=previous_run_id
    ).drop("written_by")


def code_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on rows with usable codes and write predictions for the remaining rows."""
    model_store = ModelStore(spark, new_temp_path(spark, "models"))
    predictions_df = classify.propose_codes(
        load_repartitioned(spark, data_dir, "corpus"), model_store, _RUN_ID
    )
    return store(
        predictions_df.select("row_no", "entity_id", "predicted"),
        new_temp_path(spark, "codes"),
    )


def cascade_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a code for every text with the stored three-level model."""
    model = Cascade.from_weights(load(spark, data_dir, "cascade_model"))
    return model.classify(
        load_repartitioned(spark, data_dir, "corpus").select("row_no", "text")
    )


def classify_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end-to-end classification on the URL list and write one code per company."""
    companies_df = classify.classify_companies(
        load(spark, data_dir, "company_urls"),
        load_repartitioned(spark, data_dir, "fetches"),
        Cascade.from_weights(load(spark, data_dir, "cascade_model")),
        Resources(spark, data_dir),
    )
    return store(companies_df, new_temp_path(spark, "codes"))


def register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit comparing each company's registered code with its home page prediction."""
    audit_df = classify.audit_register(
        load_repartitioned(spark, data_dir, "harvest"),
        Cascade.from_weights(load(spark, data_dir, "cascade_model")),
        Resources(spark, data_dir),
    )
    return store(audit_df, new_temp_path(spark, "register-audit"))


def sites_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run harvesting, cleaning, training and testing, and return each URL list row's outcome."""
    settings = HarvestSettings(
        export_url_list(spark, data_dir), new_temp_path(spark, "sites-to-model")
    )
    return run_sites_to_model(settings, Resources(spark, data_dir))


def _run_single_experiment(
    spark: SparkSession, data_dir: str, experiment: Experiment
) -> DataFrame:
    corpus_df = load_repartitioned(spark, data_dir, "corpus")
    experiment_store = ExperimentStore(spark, new_temp_path(spark, "experiments"))
    run_experiments(
        [experiment], lambda _: corpus_df, Resources(spark, data_dir), experiment_store
    )
    return experiment_store.rows.read().drop("run_id")


def hierarchical_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the cascade on a rebalanced sample's TF-IDF features and predict on the 20% holdout."""
    return _run_single_experiment(spark, data_dir, Experiment())


def run_embedding_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the cascade on embeddings without downsampling and predict on the 20% holdout."""
    return _run_single_experiment(
        spark, data_dir, Experiment(cap=None, embeddings=True)
    )


def run_experiment_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cleaning variants, caps, class weights and features over the 38 standard runs."""
    variants = build_variants(spark, data_dir)
    experiment_store = ExperimentStore(spark, new_temp_path(spark, "experiments"))
    run_sweep(Grid(), variants.load, Resources(spark, data_dir), experiment_store)
    param_cols = ["variant_id", "cap", "weighted", "embeddings"]
    metric_cols = ["n_train", "n_test", "accuracy", "weighted_f1"]
    return experiment_store.results().select(*param_cols, "depth", *metric_cols)


def prepare_flat_experiment(spark: SparkSession, data_dir: str) -> FlatExperiment:
    """Write the corpus as shards and create the model and log directories for a flat experiment."""
    model_dir = new_temp_path(spark, "flat-model")
    log_dir = new_temp_path(spark, "flat-log")
    make_folder(spark, model_dir)
    make_folder(spark, log_dir)
    return FlatExperiment(
        store_as_shards(spark, data_dir, "corpus"), model_dir, log_dir
    )


def flat_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single network over all full codes and predict on the validation and test sets."""
    return run_flat_experiment(
        prepare_flat_experiment(spark, data_dir), Resources(spark, data_dir)
    )


def flat_training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the flat network and return the training progress recorded in its log."""
    settings = prepare_flat_experiment(spark, data_dir)
    train_flat(settings, Resources(spark, data_dir))
    return read_training_log(spark, settings.log_folder)


def flat_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a network on all labelled rows, then score the full corpus."""
    corpus_df = load_repartitioned(spark, data_dir, "corpus")
    embedder = Resources(spark, data_dir).embedder
    scored_df = train_and_score(corpus_df, embedder, new_temp_path(spark, "flat-model"))
    return scored_df.select("row_no", "entity_id", "label_id", "predicted")
