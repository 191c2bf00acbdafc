"""Intermediate DataFrames shared by multiple jobs."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from almoner.catalog import VALUE_COLUMNS
from almoner.functions.filings import category, highest_pay, mission_length
from almoner.operators.extraction import extract_values
from almoner.operators.labels import is_informative
from almoner.operators.panel import (
    build_one_year_panel,
    build_panel,
    select_longest_missions,
)
from almoner.operators.sampling import assign_splits, random_year_priority
from almoner.sources import index_json
from almoner.sources.tables import read_table, repartition_if_needed

CLASSIFIER_VALIDATION_SHARE = Fraction(1, 10)

# Derived columns available in the panel in addition to the stored values. Each depends on a single
# filing, so it is computed before the shuffle to avoid shuffling its many source columns.
_DERIVED_COLUMNS = {
    "highest_comp": highest_pay,
    "category": category,
    "mission_length": mission_length,
}


@dataclass(frozen=True)
class Inputs:
    """Accessors for the source tables and derived views of a data directory."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def documents(self) -> DataFrame:
        """Return the raw XML filings."""
        return repartition_if_needed(self.table("filing_xml"), "file_name")

    def extracted_values(self) -> DataFrame:
        """Return the field values of all XML filings, parsed in the tasks that read them."""
        return extract_values(self.documents())

    def index_files(self, year: int | None = None) -> DataFrame:
        """Return the published index files, optionally filtered to one year."""
        files = self.table("index_files")
        return files if year is None else files.where(index_json.index_year() == year)

    def parsed_index(self) -> DataFrame:
        """Return the published index files with their parsed entries."""
        return index_json.parse_index_files(self.index_files())

    def published_entries(self) -> DataFrame:
        """Return the Form 990 entries from the published index files."""
        entries = index_json.explode_entries(self.parsed_index())
        return entries.where(entries["form_type"] == index_json.FULL_RETURN_FORM_TYPE)

    def panel(self, *columns: str) -> DataFrame:
        """Return the panel with its key and the given columns (all value columns by default)."""
        derived_cols = {
            name: _DERIVED_COLUMNS[name]()
            for name in columns
            if name in _DERIVED_COLUMNS
        }
        return build_panel(
            self.table("filings").withColumns(derived_cols), columns or VALUE_COLUMNS
        )

    def drawn_years(self, *columns: str) -> DataFrame:
        """Return one randomly sampled panel row per organization."""
        return build_one_year_panel(
            self.table("filings"), random_year_priority(), columns or VALUE_COLUMNS
        )

    def drawn_missions(self) -> DataFrame:
        return self.drawn_years("mission").drop("tax_year")

    def informative_years(self, *columns: str) -> DataFrame:
        """Return each organization's panel row with the longest mission, if it is informative."""
        longest_missions = select_longest_missions(
            self.panel("mission_length", *columns)
        )
        return longest_missions.where(is_informative()).drop("mission_length")

    def classifier_examples(self, *columns: str) -> DataFrame:
        """Return ``informative_years`` with the ``split`` column shared by all classifiers."""
        return assign_splits(
            self.informative_years(*columns), CLASSIFIER_VALIDATION_SHARE
        )
