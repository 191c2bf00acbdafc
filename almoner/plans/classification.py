"""Jobs that train classifiers to predict flags from mission statements and detect label errors.

Classifiers use the first ``length`` tokens of each mission and a vocabulary of size ``n_ids``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from almoner.catalog import FLAG_COLUMNS
from almoner.models import classifier
from almoner.models.classifier import EPOCHS, VOCAB_SIZE, SEQUENCE_LENGTH, TrainingSpec
from almoner.models.word_model import WordModel
from almoner.operators import evaluation, labels
from almoner.operators.panel import KEY
from almoner.operators.sampling import assign_splits, oversample
from almoner.plans.inputs import CLASSIFIER_VALIDATION_SHARE, Inputs
from almoner.reporting import log_rows, write_report_tables
from almoner.storage import materialize, resolve_output_dir, table_path


def mission_classifier(
    spark: SparkSession,
    data_dir: str,
    flag: str = "is_school",
    *,
    output: str | None = None,
    n_ids: int = VOCAB_SIZE,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Train a mission classifier for one flag and score the test set.

    ``p_error`` is the probability that an organization's label, rather than the model, is wrong.
    Writes the class balance, test metrics, ROC curve, per-epoch metrics, and the largest errors
    and most uncertain predictions (with their missions) to the output directory.
    """
    panel = Inputs(spark, data_dir).panel(
        "mission", "mission_length", labels.validate_flag(flag)
    )
    label_noise = labels.estimate_label_noise(
        labels.build_flag_histories(panel, [flag])
    )
    examples = assign_splits(
        label_noise.select("ein", "mission", flag, "p_error"),
        CLASSIFIER_VALIDATION_SHARE,
    )
    models = classifier.train(examples, classifier.specs_per_epoch(flag), n_ids, length)
    pred = models[TrainingSpec(flag)].probability()
    test_scores = materialize(
        examples.where("split = 'test'").select(
            lit(flag).alias("category"),
            "ein",
            col(flag).alias("actual"),
            pred.alias("pred"),
            "p_error",
            "mission",
        )
    )
    group_cols = ["category"]
    reports = write_report_tables(
        spark,
        resolve_output_dir(spark, output, "mission_classifier"),
        class_balance=labels.with_percentages(labels.count_classes(examples, [flag])),
        test_metrics=evaluation.classification_summary(test_scores, group_cols),
        roc_curve=evaluation.roc_points(test_scores, group_cols),
        training_curve=evaluation.confusion_metrics_by_epoch(
            classifier.score(examples, models), EPOCHS
        ),
        most_mistaken=evaluation.most_mistaken(test_scores, group_cols, "ein"),
        least_certain=evaluation.least_certain(test_scores, group_cols, "ein"),
    )
    log_rows("test metrics", reports["test_metrics"])
    return test_scores.select("ein", "actual", "pred", "p_error")


def oversampled_classifier(
    spark: SparkSession,
    data_dir: str,
    flag: str = "is_school",
    *,
    seed: str = "oversample",
    n_ids: int = VOCAB_SIZE,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Train a flag classifier on an oversampled training set and score all splits.

    ``n_rows`` is an organization's row count after oversampling. Logs the class balance before
    and after oversampling, and the test metrics.
    """
    examples = Inputs(spark, data_dir).classifier_examples(
        "mission", labels.validate_flag(flag)
    )
    balanced = materialize(oversample(examples, flag, seed))
    for stage, df in (("before", examples), ("after", balanced)):
        counts = labels.count_classes(df.where("split = 'train'"), [flag])
        log_rows(f"class balance {stage} oversampling", labels.with_percentages(counts))

    # The classes are now balanced, so the classifier weights every row equally.
    (model,) = classifier.train(balanced, [TrainingSpec(flag)], n_ids, length).values()
    score_cols = [col(flag).alias("actual"), model.probability().alias("pred")]
    scores = materialize(examples.select("ein", "split", *score_cols))
    test_scores = scores.where("split = 'test'")
    log_rows("test metrics", evaluation.classification_summary(test_scores, ["split"]))
    row_counts = balanced.groupBy("ein").agg(count("*").alias("n_rows"))
    return scores.join(row_counts, "ein").select(
        "ein", "split", "n_rows", "actual", "pred"
    )


def flag_classifiers(
    spark: SparkSession,
    data_dir: str,
    *,
    n_ids: int = VOCAB_SIZE,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Train one classifier per flag to see which organization types the mission text predicts.

    Logs the test metrics for each flag.
    """
    examples = Inputs(spark, data_dir).classifier_examples("mission", *FLAG_COLUMNS)
    models = classifier.train(
        examples, [TrainingSpec(flag) for flag in FLAG_COLUMNS], n_ids, length
    )
    test_scores = classifier.score(examples.where("split = 'test'"), models)
    scores = materialize(test_scores.select("category", "ein", "actual", "pred"))
    log_rows("test metrics", evaluation.classification_summary(scores, ["category"]))
    return scores


def training_curve(
    spark: SparkSession,
    data_dir: str,
    flag: str = "is_school",
    *,
    n_ids: int = VOCAB_SIZE,
    length: int = SEQUENCE_LENGTH,
    steps_per_epoch: int | None = None,
) -> DataFrame:
    """Return a classifier's per-epoch train and validation metrics and its final test metrics.

    All epochs have the same number of steps, by default the minimum to converge in five epochs.
    """
    examples = Inputs(spark, data_dir).classifier_examples(
        "mission", labels.validate_flag(flag)
    )
    epoch_specs = classifier.specs_per_epoch(flag)
    models = classifier.train(examples, epoch_specs, n_ids, length, steps_per_epoch)
    return evaluation.confusion_metrics_by_epoch(
        classifier.score(examples, models), EPOCHS
    )


def score_panel(
    spark: SparkSession,
    data_dir: str,
    flag: str = "is_school",
    *,
    output: str | None = None,
) -> DataFrame:
    """Score the mission of every organization-year with the saved classifier for a flag."""
    inputs = Inputs(spark, data_dir)
    model = load_or_train_classifier(
        inputs, flag, resolve_output_dir(spark, output, "score_panel")
    )
    return inputs.panel("mission", flag).select(
        *KEY, col(flag).alias("actual"), model.probability().alias("pred")
    )


def load_or_train_classifier(inputs: Inputs, flag: str, folder: str) -> WordModel:
    """Load a flag's classifier from ``folder``, training and saving it first if it is missing."""
    path = table_path(folder, f"{labels.validate_flag(flag)}_classifier")
    if not WordModel.is_saved(inputs.spark, path):
        examples = inputs.classifier_examples("mission", flag)
        (model,) = classifier.train(examples, [TrainingSpec(flag)]).values()
        model.save(inputs.spark, path)
    return WordModel.load(inputs.spark, path)
