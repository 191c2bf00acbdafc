"""Jobs that train next-word prediction models on mission statements and generate new missions."""

from dataclasses import asdict, replace
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from almoner.ml.features import MissionEncoder
from almoner.ml.recurrent import RecurrentEstimator
from almoner.ml.store import ModelStore
from almoner.models import markov, recurrent
from almoner.models.epochs import TrainingSchedule
from almoner.models.generation import generate_texts
from almoner.models.kneser_ney import KneserNey
from almoner.models.next_word import NextWordModel
from almoner.operators import sampling
from almoner.operators.vocabulary import Encoder, with_next_ids
from almoner.plans.inputs import Inputs
from almoner.plans.text import N_IDS, SEQUENCE_LENGTH
from almoner.reporting import log_rows
from almoner.session import run_concurrently
from almoner.sources.tables import repartition_if_needed
from almoner.storage import materialize

RECURRENT_SCHEDULE = TrainingSchedule(
    epochs=5, batch_size=64, dropout=0, rate=recurrent.LEARNING_RATE
)

_RECURRENT_MODEL_NAME = "recurrent_words"


def training_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = 64, seed: str = "batches"
) -> DataFrame:
    """Build shuffled, full-size batches of next-word examples for an external trainer."""
    missions, encoder = _load_corpus(Inputs(spark, data_dir))
    batches = sampling.shuffled_batches(missions, batch_size, ["ein"], seed)
    return with_next_ids(_encode_missions(batches, encoder))


def word_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    n_ids: int = N_IDS,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Estimate transition probabilities between word ids, including the padding and unknown ids."""
    return markov.transitions(
        _encode_missions(*_load_corpus(Inputs(spark, data_dir), n_ids, length))
    )


def next_word_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    n_ids: int = N_IDS,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Evaluate the Markov model's next-word predictions on training and held-out missions."""
    return markov.evaluate(
        _encode_missions(*_load_split_corpus(Inputs(spark, data_dir), n_ids, length))
    )


def markov_missions(
    spark: SparkSession,
    data_dir: str,
    *,
    n_words: int = 200,
    seed: str = "markov",
    n_ids: int = N_IDS,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Generate a mission for each row of ``start_words`` by sampling from a Markov chain."""
    inputs = Inputs(spark, data_dir)
    missions, encoder = _load_corpus(inputs, n_ids, length)
    model = markov.chain(_encode_missions(missions, encoder), encoder.n_ids)
    return generate_texts(_load_requests(inputs), model, encoder, n_words, seed)


def next_word_model(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = 2,
    n_ids: int = N_IDS,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Train a language model with a context window of ``depth`` words and score held-out missions.

    The model has ``depth * n_ids ** 2`` parameters. Its cross-entropy and accuracy on the
    training set are logged.
    """
    missions, encoder = _load_split_corpus(Inputs(spark, data_dir), n_ids, length)
    encoded = _encode_missions(repartition_if_needed(missions, "ein"), encoder)
    model = NextWordModel.fit(encoded.where("split = 'train'"), encoder.n_ids, depth)
    scores = materialize(model.score(encoded))
    train_metrics = _language_model_metrics(scores.where("split = 'train'"))
    log_rows("language model on its training missions", train_metrics)
    return scores.where("split = 'test'").drop("split")


def long_context_model(
    spark: SparkSession,
    data_dir: str,
    *,
    n_ids: int = N_IDS,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Train a Kneser-Ney language model on full mission prefixes and score held-out missions.

    The model is stored as a table, so it scales to any vocabulary size. Cross-entropy and accuracy
    are logged for both splits, along with the Markov baseline's loss on the held-out split.
    """
    missions, encoder = _load_split_corpus(Inputs(spark, data_dir), n_ids, length)
    encoded = materialize(
        _encode_missions(repartition_if_needed(missions, "ein"), encoder)
    )
    model, baseline_loss = run_concurrently(
        spark,
        lambda: KneserNey.fit(encoded.where("split = 'train'"), encoder.n_ids),
        lambda: markov.smoothed_cross_entropy(encoded, encoder.n_ids),
    )
    return _evaluate_held_out(model.score(encoded), baseline_loss)


def learned_mission_texts(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = 2,
    n_words: int = 200,
    seed: str = "learned",
    n_ids: int = N_IDS,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Generate a mission for each row of ``start_words`` by sampling from the language model.

    The model is trained on all missions and uses a longer context than the Markov chain.
    """
    inputs = Inputs(spark, data_dir)
    missions, encoder = _load_corpus(inputs, n_ids, length)
    model = NextWordModel.fit(_encode_missions(missions, encoder), encoder.n_ids, depth)
    return generate_texts(_load_requests(inputs), model, encoder, n_words, seed)


def recurrent_word_model(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = RECURRENT_SCHEDULE.epochs,
    batch_size: int = RECURRENT_SCHEDULE.batch_size,
    n_units: int = recurrent.N_UNITS,
    seed: int = 0,
    n_ids: int = N_IDS,
    length: int = SEQUENCE_LENGTH,
    models_dir: str | None = None,
) -> DataFrame:
    """Train a recurrent network on the missions for ``epochs`` epochs and score held-out missions.

    The output and logged metrics follow ``long_context_model``, without ``p_predicted``. If
    ``models_dir`` is set, the model and its vocabulary are saved there as ``recurrent_words``.
    """
    missions = _load_split_missions(Inputs(spark, data_dir))
    schedule = replace(
        RECURRENT_SCHEDULE, epochs=epochs, batch_size=batch_size, seed=seed
    )
    pipeline_model = _fit_recurrent(missions, schedule, n_units, n_ids, length)
    if models_dir:
        ModelStore(spark, models_dir).save(_RECURRENT_MODEL_NAME, pipeline_model)
    encoder_model, model = pipeline_model.stages
    encoded = _encode_missions(
        repartition_if_needed(missions, "ein"), encoder_model.encoder()
    )
    baseline_loss = markov.smoothed_cross_entropy(
        encoded, encoder_model.encoder().n_ids
    )
    return _evaluate_held_out(model.transform(encoded), baseline_loss)


def recurrent_mission_texts(
    spark: SparkSession,
    data_dir: str,
    *,
    n_words: int = 200,
    seed: str = "recurrent",
    models_dir: str | None = None,
) -> DataFrame:
    """Generate a mission for each row of ``start_words`` by sampling from the recurrent network.

    Each word is conditioned on all previous words. If ``models_dir`` is set, the model saved there
    by ``recurrent_word_model`` is loaded; otherwise a new one is trained on all missions.
    """
    inputs = Inputs(spark, data_dir)
    if models_dir:
        pipeline_model = ModelStore(spark, models_dir).load(_RECURRENT_MODEL_NAME)
    else:
        missions = materialize(inputs.drawn_missions())
        pipeline_model = _fit_recurrent(missions.withColumn("split", lit("train")))
    encoder_model, model = pipeline_model.stages
    return generate_texts(
        _load_requests(inputs), model.lstm(), encoder_model.encoder(), n_words, seed
    )


def _fit_recurrent(
    missions: DataFrame,
    schedule: TrainingSchedule = RECURRENT_SCHEDULE,
    n_units: int = recurrent.N_UNITS,
    n_ids: int = N_IDS,
    length: int = SEQUENCE_LENGTH,
) -> PipelineModel:
    encoder = MissionEncoder(
        inputCol="mission", outputCol="ids", nIds=n_ids, length=length
    )
    estimator = RecurrentEstimator(
        keyCols=["ein"], nUnits=n_units, schedule=asdict(schedule)
    )
    return Pipeline(stages=[encoder, estimator]).fit(missions)


def _evaluate_held_out(scored: DataFrame, baseline_loss: float | None) -> DataFrame:
    """Log train and test metrics along with the baseline loss, and return the test scores."""
    scores = materialize(scored)
    train = scores.where("split = 'train'")
    test = scores.where("split = 'test'")
    log_rows("language model on its training missions", _language_model_metrics(train))
    test_metrics = _language_model_metrics(test).withColumn(
        "baseline_cross_entropy", lit(baseline_loss)
    )
    log_rows("language model on held-out missions", test_metrics)
    return test.drop("split")


def _language_model_metrics(scores: DataFrame) -> DataFrame:
    return scores.selectExpr(
        "count(*) AS n_positions",
        "avg(-ln(p_target)) AS cross_entropy",
        "avg(int(predicted_id = target_id)) AS accuracy",
    )


def _load_requests(inputs: Inputs) -> DataFrame:
    return repartition_if_needed(inputs.table("start_words"), "request_id")


def _load_corpus(
    inputs: Inputs, n_ids: int = N_IDS, length: int = SEQUENCE_LENGTH
) -> tuple[DataFrame, Encoder]:
    missions = materialize(inputs.drawn_missions())
    return missions, Encoder.fit(missions, n_ids, length)


def _load_split_missions(inputs: Inputs) -> DataFrame:
    return sampling.assign_splits(inputs.drawn_missions(), validation=Fraction(0))


def _load_split_corpus(
    inputs: Inputs, n_ids: int, length: int
) -> tuple[DataFrame, Encoder]:
    missions = _load_split_missions(inputs)
    return missions, Encoder.fit(missions, n_ids, length)


def _encode_missions(missions: DataFrame, encoder: Encoder) -> DataFrame:
    return missions.withColumn("ids", encoder.encode()).drop("mission")
