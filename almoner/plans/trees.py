"""A job that predicts staff size with gradient-boosted trees and reports feature importances."""

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from almoner.ml.features import FeatureScaler
from almoner.ml.store import ModelStore
from almoner.ml.trees import BoostingParams, TreeEnsemble, fit_trees
from almoner.models import staffing
from almoner.operators.evaluation import regression_errors
from almoner.operators.vocabulary import Encoder
from almoner.plans.features import load_or_build_scaled_features
from almoner.plans.inputs import Inputs
from almoner.reporting import log_rows, write_report_tables
from almoner.session import map_concurrently, run_concurrently
from almoner.storage import materialize, resolve_output_dir

# Training stores one value per row and word, so trees use a smaller vocabulary than other models.
N_IDS = 500


def staff_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    n_trees: int = BoostingParams.n_trees,
    depth: int = BoostingParams.depth,
    n_ids: int = N_IDS,
    seed: int = 0,
    output: str | None = None,
    scaled_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Train boosted trees to predict log staff size from "numeric", "text" and "combined" features.

    Returns each model's prediction for every organization. Three tables are written to ``output``:
    ``training_history`` has the train and validation error after each tree, ``test_metrics`` the
    test errors of the models and a linear baseline, and ``input_importance`` the importances of
    each model's numeric and word features. If ``models_dir`` is set, the models are saved there as
    ``staff_trees_<model>``, in pipelines that take unscaled panel columns.
    """
    params = BoostingParams(n_trees, depth, seed=seed)
    examples = staffing.build_examples(
        load_or_build_scaled_features(Inputs(spark, data_dir), scaled_dir)
    )
    encoder, baseline = run_concurrently(
        spark,
        lambda: Encoder.fit(
            examples.where("split != 'test'"), n_ids, staffing.SEQUENCE_LENGTH
        ),
        lambda: staffing.fit_baseline(examples),
    )
    numeric_features = {"numbers": staffing.NUMERIC_INPUTS}
    text_features = {"encoder": encoder}
    feature_sets = {
        "numeric": numeric_features,
        "text": text_features,
        "combined": numeric_features | text_features,
    }

    def train(name: str) -> TreeEnsemble:
        train_df = examples.where("split = 'train'")
        model = fit_trees(train_df, staffing.LABEL, params, **feature_sets[name])
        if models_dir:
            serving_model = PipelineModel([FeatureScaler(), *model.pipeline.stages])
            ModelStore(spark, models_dir).save(f"staff_trees_{name}", serving_model)
        return model

    models = dict(zip(feature_sets, map_concurrently(spark, train, feature_sets)))
    scores, history = run_concurrently(
        spark,
        lambda: materialize(_scores(models, examples)),
        lambda: _training_history(models, examples),
    )
    baseline_scores = examples.select(
        lit("linear"), "ein", "split", staffing.LABEL, baseline.predict()
    )
    reports = write_report_tables(
        spark,
        resolve_output_dir(spark, output, "staff_trees"),
        training_history=history,
        test_metrics=regression_errors(
            scores.union(baseline_scores).where("split = 'test'"), ["model"]
        ),
        input_importance=_feature_importances(spark, models),
    )
    log_rows("test error", reports["test_metrics"])
    return scores


def _scores(models: dict[str, TreeEnsemble], examples: DataFrame) -> DataFrame:
    output_exprs = ["ein", "split", f"{staffing.LABEL} AS actual", "prediction AS pred"]
    score_dfs = [
        model.pipeline.transform(examples).selectExpr(
            f"'{name}' AS model", *output_exprs
        )
        for name, model in models.items()
    ]
    return reduce(DataFrame.union, score_dfs)


def _training_history(
    models: dict[str, TreeEnsemble], examples: DataFrame
) -> DataFrame:
    def evaluate_split(model_split: tuple[str, str]) -> list[tuple]:
        name, split = model_split
        errors = models[name].errors_by_tree(examples.where(col("split") == split))
        return [(name, split, n_trees, mse) for n_trees, mse in enumerate(errors, 1)]

    spark = examples.sparkSession
    model_splits = [
        (name, split) for name in models for split in ("train", "validation")
    ]
    rows = [
        row
        for split_rows in map_concurrently(spark, evaluate_split, model_splits)
        for row in split_rows
    ]
    return spark.createDataFrame(
        rows, "model string, split string, n_trees int, mse double"
    )


def _feature_importances(
    spark: SparkSession, models: dict[str, TreeEnsemble]
) -> DataFrame:
    rows = [
        (name, *importance)
        for name, model in models.items()
        for importance in model.importances()
    ]
    return spark.createDataFrame(
        rows, "model string, kind string, input string, share double"
    )
