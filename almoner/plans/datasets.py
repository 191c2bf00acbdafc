"""Jobs that prepare training data: one row per organization, split, balanced and standardized."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from almoner.catalog import FLAG_COLUMNS
from almoner.models import staffing
from almoner.operators import features, labels, sampling
from almoner.operators.panel import select_longest_missions, pack_components
from almoner.operators.tallies import ObservedCounts
from almoner.plans.features import load_or_build_scaled_features
from almoner.plans.inputs import Inputs
from almoner.storage import materialize

MISSION_SAMPLE_SIZES = (5, 10, 30_000)


def random_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one tax year per organization, deterministically so all jobs use the same rows."""
    return pack_components(Inputs(spark, data_dir).drawn_years())


def mission_sample(
    spark: SparkSession, data_dir: str, *, seed: str = "sample"
) -> DataFrame:
    """Draw samples of exactly 5, 10 and 30,000 missions for manual review and word clouds."""
    missions = materialize(Inputs(spark, data_dir).drawn_missions())
    return sampling.sample_exact_sizes(missions, MISSION_SAMPLE_SIZES, ["ein"], seed)


def longest_mission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization's longest mission and that year's flags as classification data.

    Drops organizations whose longest mission is under 40 characters and logs their count.
    """
    panel = Inputs(spark, data_dir).panel("mission_length", "mission", *FLAG_COLUMNS)
    counts = ObservedCounts("organizations with an informative mission")
    informative = counts.where(
        select_longest_missions(panel), labels.is_informative(), rest="n_dropped"
    )
    result = materialize(informative.drop("mission_length"))
    counts.report()
    return result


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the classification data into train, validation and test sets of exact sizes."""
    return Inputs(spark, data_dir).classifier_examples().select("ein", "split")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of each flag in the classification data."""
    counts = labels.count_classes(
        Inputs(spark, data_dir).informative_years(*FLAG_COLUMNS)
    )
    return labels.with_percentages(counts)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flag's class weights and initial log-odds from the training set."""
    train_df = (
        Inputs(spark, data_dir)
        .classifier_examples(*FLAG_COLUMNS)
        .where("split = 'train'")
    )
    return labels.with_class_weights(labels.count_classes(train_df))


def oversample_training(
    spark: SparkSession,
    data_dir: str,
    flag: str = "is_school",
    *,
    seed: str = "oversample",
) -> DataFrame:
    """Balance the training set by oversampling the minority class, and return it shuffled."""
    examples = Inputs(spark, data_dir).classifier_examples(
        "mission", labels.validate_flag(flag)
    )
    balanced = sampling.oversample(examples, flag, seed)
    return balanced.select("ein", "copy_no", "split", "mission", flag)


def regression_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    scaled_dir: str | None = None,
    min_log_staff: float = staffing.LABEL_RANGE[0],
    max_log_staff: float = staffing.LABEL_RANGE[1],
) -> DataFrame:
    """Build the staff-size dataset: scaled features and a split, one year per mid-sized employer.

    ``scaled_dir`` points to an existing ``scaled_features`` output to reuse. Logs how many rows
    the range filter on ln(1 + employees) keeps and drops.
    """
    scaled = load_or_build_scaled_features(Inputs(spark, data_dir), scaled_dir)
    return pack_components(
        staffing.build_examples(scaled, (min_log_staff, max_log_staff))
    )


def standardized_features(
    spark: SparkSession,
    data_dir: str,
    *,
    scaled_dir: str | None = None,
    min_log_staff: float = staffing.LABEL_RANGE[0],
    max_log_staff: float = staffing.LABEL_RANGE[1],
) -> DataFrame:
    """Standardize the staff-size features using means and standard deviations of non-test rows."""
    scaled = load_or_build_scaled_features(Inputs(spark, data_dir), scaled_dir)
    examples = staffing.build_examples(scaled, (min_log_staff, max_log_staff))
    numeric_features = examples.drop(staffing.LABEL, "mission")
    z_scores = features.standardize(
        numeric_features, staffing.NUMERIC_INPUTS, col("split") != "test"
    )
    return pack_components(z_scores)
