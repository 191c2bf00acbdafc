"""Jobs that train neural networks on numeric features and learned word embeddings.

The per-epoch training history and test metrics are written as tables to ``output``. If
``models_dir`` is set, the final models are saved there as pipelines that take unscaled panel
columns.
"""

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from almoner.ml.features import FeatureScaler
from almoner.ml.network import get_final_epoch_model, build_network_pipeline
from almoner.ml.store import ModelStore
from almoner.models import classifier, staffing
from almoner.models.epochs import TrainingSchedule
from almoner.operators import evaluation
from almoner.operators.labels import validate_flag
from almoner.operators.sampling import oversample
from almoner.plans.features import load_or_build_scaled_features
from almoner.plans.inputs import Inputs
from almoner.reporting import log_rows, write_report_tables
from almoner.session import map_concurrently, run_concurrently
from almoner.storage import materialize, resolve_output_dir

STAFF_DIMENSIONS = 128
FLAG_DIMENSIONS = 32

_PREDICTION_COLUMNS = ("ein", "split", "actual", "epoch_preds", "pred")


def staff_network(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = 10,
    batch_size: int = 32,
    dropout: float = 0.3,
    seed: int = 0,
    output: str | None = None,
    scaled_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Train networks to predict log staff size from "numeric", "text" and "combined" features.

    Returns each model's per-epoch predictions for every organization. ``pred_no_text`` is the final
    prediction with an empty mission, an ablation that shows what the text adds to the numeric
    features. The models are saved as ``staff_numeric``, ``staff_text`` and ``staff_combined``.
    """
    examples = staffing.build_examples(
        load_or_build_scaled_features(Inputs(spark, data_dir), scaled_dir)
    )
    schedule = TrainingSchedule(epochs, batch_size, dropout, seed)
    numeric_features = {"numbers": staffing.NUMERIC_INPUTS}
    text_features = {
        "words": (staffing.N_IDS, staffing.SEQUENCE_LENGTH, STAFF_DIMENSIONS)
    }
    feature_sets = {
        "numeric": numeric_features,
        "text": text_features,
        "combined": numeric_features | text_features,
    }

    def train_and_score(name: str) -> DataFrame:
        params = feature_sets[name] | {"labelCol": staffing.LABEL, "keyCols": ["ein"]}
        model = build_network_pipeline(schedule, **params).fit(
            examples.where("split != 'test'")
        )
        final_model = get_final_epoch_model(model)
        if models_dir:
            serving_model = PipelineModel([FeatureScaler(), *final_model.stages])
            ModelStore(spark, models_dir).save(f"staff_{name}", serving_model)
        scored = _with_predictions(model, examples, staffing.LABEL).withColumn(
            "mission", lit("")
        )
        return materialize(
            final_model.transform(scored).selectExpr(
                f"'{name}' AS model", *_PREDICTION_COLUMNS, "prediction AS pred_no_text"
            )
        )

    score_dfs, baseline = run_concurrently(
        spark,
        lambda: map_concurrently(spark, train_and_score, feature_sets),
        lambda: staffing.fit_baseline(examples),
    )
    scores = reduce(DataFrame.union, score_dfs)
    baseline_scores = examples.select(
        lit("linear"), "split", staffing.LABEL, baseline.predict()
    )
    test = (
        scores.select("model", "split", "actual", "pred")
        .union(baseline_scores)
        .where("split = 'test'")
    )
    epoch_scores = _explode_epochs(scores).where("split != 'test'")
    _write_reports(
        resolve_output_dir(spark, output, "staff_network"),
        training_history=evaluation.regression_errors(
            epoch_scores, ["model", "epoch", "split"]
        ),
        test_metrics=evaluation.regression_errors(test, ["model"]),
    )
    return scores


def mission_network(
    spark: SparkSession,
    data_dir: str,
    flag: str = "is_school",
    *,
    epochs: int = classifier.EPOCHS,
    batch_size: int = 64,
    dropout: float = 0.2,
    seed: int = 0,
    output: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Train a network to predict a flag from missions, oversampling to balance the training set.

    Returns per-epoch probabilities for every organization. The training history and test metrics
    count each organization once. The model is saved under the flag's name.
    """
    examples = Inputs(spark, data_dir).classifier_examples(
        "mission", validate_flag(flag)
    )
    pipeline = build_network_pipeline(
        TrainingSchedule(epochs, batch_size, dropout, seed),
        words=(classifier.VOCAB_SIZE, classifier.SEQUENCE_LENGTH, FLAG_DIMENSIONS),
        labelCol=flag,
        keyCols=["ein", "copy_no"],
        isClassifier=True,
    )
    model = pipeline.fit(
        materialize(oversample(examples.where("split != 'test'"), flag))
    )
    if models_dir:
        ModelStore(spark, models_dir).save(flag, get_final_epoch_model(model))

    scores = materialize(
        _with_predictions(model, examples, flag).select(*_PREDICTION_COLUMNS)
    )
    epoch_scores = _explode_epochs(scores).where("split != 'test'")
    test = scores.where("split = 'test'")
    _write_reports(
        resolve_output_dir(spark, output, "mission_network"),
        training_history=evaluation.confusion_metrics(epoch_scores, ["epoch", "split"]),
        test_metrics=evaluation.classification_summary(test, ["split"]),
    )
    return scores


def network_training_curve(
    spark: SparkSession,
    data_dir: str,
    flag: str = "is_school",
    *,
    epochs: int = classifier.EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return a flag network's metrics per epoch (one full training pass), with its test metrics."""
    scores = mission_network(spark, data_dir, flag, epochs=epochs, seed=seed)
    return evaluation.confusion_metrics_by_epoch(_explode_epochs(scores), epochs)


def _with_predictions(
    model: PipelineModel, examples: DataFrame, label: str
) -> DataFrame:
    output_exprs = [
        f"{label} AS actual",
        "epoch_predictions AS epoch_preds",
        "prediction AS pred",
    ]
    return model.transform(examples).selectExpr(*examples.columns, *output_exprs)


def _explode_epochs(scores: DataFrame) -> DataFrame:
    exploded = scores.drop("pred").selectExpr(
        "*", "posexplode(epoch_preds) AS (place, pred)"
    )
    return exploded.withColumn("epoch", col("place") + 1)


def _write_reports(folder: str, **tables: DataFrame) -> None:
    spark = tables["test_metrics"].sparkSession
    for name, report_df in write_report_tables(spark, folder, **tables).items():
        log_rows(name.replace("_", " "), report_df)
