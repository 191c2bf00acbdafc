"""Jobs that run batch inference on new returns using saved models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from almoner.ml.regression import growth_pipeline, staff_pipeline
from almoner.ml.store import ModelStore
from almoner.models import staffing
from almoner.operators.evaluation import regression_errors
from almoner.operators.features import GROWTH_MEASURES, with_growth
from almoner.operators.panel import KEY, build_panel
from almoner.plans.ingest import ingest_all_years
from almoner.plans.inputs import Inputs
from almoner.reporting import log_rows
from almoner.session import run_concurrently
from almoner.sources.filing_store import FilingStore
from almoner.storage import resolve_output_dir, save_table

_TRAINABLE_PIPELINES = {"staff": staff_pipeline, "growth": growth_pipeline}


def score_new_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    models_dir: str | None = None,
    staff_model: str = "staff",
) -> DataFrame:
    """Ingest new indexes and XML returns, and predict their staff size and next-year growth.

    The "staff" and "growth" models are loaded from ``models_dir``, which defaults to a subdirectory
    of the output. If either is missing, it is first trained on the stored filings and saved.
    ``staff_model`` may also name a model saved by ``staff_network`` or ``staff_trees``. Predictions
    are written to a table, and errors are logged for rows where ground truth is available.
    """
    output_dir = resolve_output_dir(spark, output, "score_new_returns")
    model_store = ModelStore(spark, models_dir or f"{output_dir}/models")

    def load_or_train(name: str) -> PipelineModel:
        if name in _TRAINABLE_PIPELINES and not model_store.versions(name):
            model_store.save(
                name, _TRAINABLE_PIPELINES[name]().fit(Inputs(spark, data_dir).panel())
            )
        return model_store.load(name)

    staff, growth, _ = run_concurrently(
        spark,
        lambda: load_or_train(staff_model),
        lambda: load_or_train("growth"),
        lambda: ingest_all_years(spark, data_dir, output=f"{output_dir}/delivery"),
    )
    valid_filings = (
        FilingStore(spark, f"{output_dir}/delivery")
        .filings.read()
        .where("status = 'ok'")
    )
    panel = build_panel(valid_filings, order=("index_year", "index_pos"))
    estimates = save_table(estimate(panel, staff, growth), output_dir, "estimates")
    log_rows("error on the new returns", regression_errors(estimates, ["measure"]))
    return estimates


def estimate(
    panel: DataFrame, staff: PipelineModel, growth: PipelineModel
) -> DataFrame:
    """Score an unscaled panel, returning ``pred`` and any ``actual`` per row and ``measure``."""
    # The staff pipeline overwrites the amount columns with scaled values, so it must run last.
    scored = staff.transform(growth.transform(with_growth(panel, keep_last_years=True)))
    stack_rows = [f"'staff', {staffing.LABEL}, prediction"]
    stack_rows += [
        f"'{measure}_growth', {measure}_growth, {measure}_prediction"
        for measure in GROWTH_MEASURES
    ]
    stack_expr = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (measure, actual, pred)"
    )
    return scored.selectExpr(*KEY, stack_expr)
