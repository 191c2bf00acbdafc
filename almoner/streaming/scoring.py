"""Score filings as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from almoner.operators.panel import KEY, clean_filings
from almoner.plans.classification import load_or_train_classifier
from almoner.plans.inputs import Inputs
from almoner.sources.increments import Increments
from almoner.sources.tables import stream_table
from almoner.storage import resolve_output_dir
from almoner.streaming.runner import FILES_PER_BATCH, deduplicate_stream, run_batches

_SCORE_COLUMNS = {
    "entry_id": "bigint",
    "ein": "string",
    "tax_year": "int",
    "actual": "int",
    "pred": "double",
}


def score_stream(
    spark: SparkSession,
    data_dir: str,
    flag: str = "is_school",
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Score each new filing once with the saved classifier, to detect misreported flags early.

    The classifier is trained on the first run only, so all scores come from the same model.
    """
    output_dir = resolve_output_dir(spark, output, "score_stream")
    model = load_or_train_classifier(Inputs(spark, data_dir), flag, output_dir)
    scores = Increments(spark, f"{output_dir}/{flag}_scores", _SCORE_COLUMNS)

    filings = clean_filings(stream_table(spark, data_dir, "filings", files_per_batch))
    scored = filings.withColumn("pred", model.probability()).selectExpr(
        "entry_id", *KEY, f"{flag} AS actual", "pred"
    )
    run_batches(
        deduplicate_stream(scored, "entry_id"),
        lambda batch_df, batch_id: scores.commit(batch_id, batch_df),
        f"{output_dir}/progress/{flag}_scores",
        poll_seconds,
    )
    return scores.read().drop("increment")
