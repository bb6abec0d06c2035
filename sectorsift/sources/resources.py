"""Lazily loaded lookup tables and reference data for jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sectorsift.operators.embeddings import Embedder
from sectorsift.operators.language import LanguageDetector
from sectorsift.operators.words import Lemmatiser, Stemmer
from sectorsift.sources.filesystem import exists, require_exists
from sectorsift.sources.tables import SCHEMAS, load, load_repartitioned, table_path
from sectorsift.sources.term_lists import TermLists, TermTable, read_terms


@dataclass(frozen=True)
class Resources:
    """Access to the term lists, language samples, lexicon and word vectors in a data directory."""

    spark: SparkSession
    data_dir: str | None = None

    def __post_init__(self):
        if self.data_dir:
            require_exists(self.spark, self.data_dir, "data folder")

    def table(self, name: str) -> DataFrame:
        """Load the standard table ``name``."""
        if not self._has(name):
            raise FileNotFoundError(
                f"This job needs a data folder with the table {name}"
            )
        return load(self.spark, self.data_dir, name)

    def _has(self, name: str) -> bool:
        return bool(self.data_dir) and exists(
            self.spark, table_path(self.data_dir, name)
        )

    @cached_property
    def terms(self) -> TermLists | TermTable:
        """Return the stop words and boilerplate terms, falling back to the Dutch defaults."""
        if not self._has("term_lists"):
            return TermLists.dutch()
        return read_terms(self.table("term_lists"))

    @cached_property
    def language_detector(self) -> LanguageDetector:
        """Return a language detector trained on the language samples."""
        return LanguageDetector(
            load_repartitioned(self.spark, self.data_dir, "language_samples")
        )

    @cached_property
    def lemmatiser(self) -> Lemmatiser:
        """Return a lemmatiser backed by the lexicon."""
        return Lemmatiser(self.table("lexicon"))

    def stemmer(self, path: str) -> Stemmer:
        """Return a stemmer backed by the table at ``path``, which must have the lexicon schema."""
        require_exists(self.spark, path, "stem table")
        return Stemmer(self.spark.read.schema(SCHEMAS["lexicon"]).parquet(path))

    @cached_property
    def embedder(self) -> Embedder:
        """Return an embedder backed by the word vectors."""
        return Embedder(self.table("word_vectors"))
