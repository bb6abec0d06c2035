"""Streaming jobs for incoming shards: cleaning, deduplication and classification.

Each job stores its tables and checkpoint in one folder. ``catch_up`` processes all new files in
the inbox and returns; call it again, from any process, to resume from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.functions.markup import tag_text
from sectorsift.functions.text import fingerprint, normalise
from sectorsift.models.cascade import Cascade
from sectorsift.operators.bloom import apply_bloom_filter
from sectorsift.operators.duplicates import drop_entities, filter_by_entities
from sectorsift.operators.lookups import salted_join
from sectorsift.plans.cleaning import CleaningSteps, clean
from sectorsift.sources.ledger import Ledger
from sectorsift.sources.resources import Resources
from sectorsift.sources.tables import SCHEMAS, store
from sectorsift.streaming.inbox import process_available_batches, read_file_stream
from sectorsift.streaming.tables import AppendTable
from sectorsift.workspace import temporary_folder


class CleaningStream:
    """Cleans corpus shards as they arrive and appends the cleaned rows to ``table``."""

    def __init__(self, folder: str, steps: CleaningSteps, resources: Resources):
        if steps.deduplicate:
            raise ValueError(
                "Duplicates span deliveries; use DeduplicationStream for them"
            )
        self._folder = folder
        self._steps = steps
        self._resources = resources
        self.table = AppendTable(resources.spark, f"{folder}/corpus", SCHEMAS["corpus"])

    def catch_up(self, inbox: str) -> None:
        """Process all new shards in ``inbox``."""
        stream_df = read_file_stream(self._resources.spark, inbox, SCHEMAS["corpus"])
        process_available_batches(stream_df, f"{self._folder}/progress", self._receive)

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(clean(batch_df, self._steps, self._resources), batch_id)


class DeduplicationStream:
    """Deduplicates a corpus incrementally, dropping companies that share a page with any other row.

    The folder's ``corpus`` is a plain Parquet table, from which excluded companies are deleted.
    The streaming state holds two aggregates per fingerprint: the row count and the XOR of the
    entity IDs. A micro-batch looks up only its own fingerprints. Removing its contribution from
    both aggregates shows whether a text previously had exactly one row, and from which company.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._corpus = AppendTable(spark, f"{folder}/corpus", SCHEMAS["corpus"])
        self._withdrawn = AppendTable(spark, f"{folder}/withdrawn", "entity_id long")

    def catch_up(self, inbox: str) -> None:
        """Process all new shards in ``inbox``."""
        stream_df = read_file_stream(self._spark, inbox, SCHEMAS["corpus"])
        hashed_df = stream_df.withColumn(
            "text_hash", F.unhex(fingerprint(F.col("text")))
        )
        with_totals_df = hashed_df.unionByName(
            _aggregate_text_counts(hashed_df), allowMissingColumns=True
        )
        process_available_batches(
            with_totals_df, f"{self._folder}/progress", self._receive, "update"
        )

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(self._spark, "delivery") as temp_dir:
            staged_df = store(batch_df, f"{temp_dir}/received")
            records_df = staged_df.filter(F.col("n_rows").isNull()).drop(
                "n_rows", "companies"
            )
            duplicate_ids = store(
                _find_companies_with_shared_text(
                    records_df, staged_df.filter("n_rows > 1")
                ),
                f"{temp_dir}/sharers",
            )
            prior_exclusions = self._withdrawn.read_between(0, batch_id - 1)
            new_exclusions = duplicate_ids.join(
                apply_bloom_filter(prior_exclusions, duplicate_ids, "entity_id"),
                "entity_id",
                "left_anti",
            )
            self._withdrawn.append(new_exclusions, batch_id)

            ids_to_delete = self._withdrawn.read_between(batch_id, batch_id)
            self._delete(ids_to_delete, batch_id)
            excluded_ids = apply_bloom_filter(
                prior_exclusions, records_df, "entity_id"
            ).union(ids_to_delete)
            self._corpus.append(drop_entities(records_df, excluded_ids), batch_id)

    def _delete(self, entity_ids: DataFrame, batch_id: int) -> None:
        """Delete ``entity_ids`` from earlier batches by rewriting the affected partitions.

        Replacing files is not atomic, so the new content is written to a journal first. A batch
        retried after a crash reads from the journal, since the partitions may be partly overwritten.
        """
        journal_path = f"{self._folder}/journal"
        batch_col = F.col("delivery")
        ledger = Ledger(self._spark, f"{journal_path}/_for_{batch_id}")
        corpus_df = self._corpus.read()
        if not len(ledger):
            matched_df = filter_by_entities(
                corpus_df.filter(batch_col < batch_id), entity_ids
            ).select(batch_col)
            if not (
                affected_batches := [
                    row.delivery for row in matched_df.distinct().collect()
                ]
            ):
                return
            retained_df = drop_entities(
                corpus_df.filter(batch_col.isin(affected_batches)), entity_ids
            )
            retained_df.write.mode("overwrite").parquet(journal_path)
            ledger.add(1, {"deliveries": affected_batches})
        retained_df = self._spark.read.schema(corpus_df.schema).parquet(journal_path)
        self._corpus.revise(retained_df, ledger.read(1)["deliveries"])

    def read(self) -> DataFrame:
        """Return the stored corpus."""
        return self._corpus.read_between(0)


def _aggregate_text_counts(df: DataFrame) -> DataFrame:
    grouped = df.filter(F.col("text_hash").isNotNull()).groupBy("text_hash")
    return grouped.agg(
        F.count("*").alias("n_rows"), F.bit_xor("entity_id").alias("companies")
    )


def _find_companies_with_shared_text(
    batch_df: DataFrame, duplicate_counts: DataFrame
) -> DataFrame:
    """Return the batch's companies with duplicate text, plus any whose text was unique until now."""
    totals_df = duplicate_counts.select("text_hash", "n_rows", "companies")
    hashes_df = batch_df.select("row_no", "entity_id", "text_hash")
    duplicates_df = salted_join(
        hashes_df, totals_df.select("text_hash"), ["text_hash"], "left_semi"
    )
    counts_df = totals_df.join(
        _aggregate_text_counts(hashes_df).toDF("text_hash", "n_new", "new_companies"),
        "text_hash",
    )
    prior_entity_ids = counts_df.filter("n_rows - n_new = 1").selectExpr(
        "companies ^ new_companies"
    )
    return duplicates_df.select("entity_id").union(prior_entity_ids).distinct()


class ClassificationStream:
    """Predicts a code for each incoming harvested page and appends it to ``table``."""

    def __init__(self, spark: SparkSession, folder: str, model: Cascade):
        self._spark = spark
        self._folder = folder
        self._model = model
        schema = "row_no long, entity_id long, predicted string"
        self.table = AppendTable(spark, f"{folder}/predictions", schema)

    def catch_up(self, inbox: str) -> None:
        """Process all new shards in ``inbox``."""
        stream_df = read_file_stream(self._spark, inbox, SCHEMAS["harvest"])
        process_available_batches(stream_df, f"{self._folder}/progress", self._receive)

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        html = F.col("html")
        documents = batch_df.select(
            "row_no",
            "entity_id",
            html.isNotNull().alias("has_page"),
            normalise(tag_text(html)).alias("text"),
        )
        prediction = F.when(F.col("has_page"), F.col("predicted"))
        self.table.append(
            self._model.classify(documents).withColumn("predicted", prediction),
            batch_id,
        )
