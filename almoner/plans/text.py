"""Jobs that tokenize, encode and analyze mission statements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, size

from almoner.functions.text import words
from almoner.models.classifier import fit_encoder
from almoner.operators import vocabulary, word_cloud, word_use
from almoner.operators.panel import KEY
from almoner.operators.vocabulary import UNKNOWN_ID, Encoder
from almoner.plans.inputs import Inputs

# The word statistics and language models share one vocabulary and sequence length.
N_IDS = 2_000
SEQUENCE_LENGTH = 50

# The range starts at 10 to skip function words, which have the lowest ids.
COMMON_WORD_IDS = range(10, 200)
TREND_WORDS = ("youth", "elderly", "children", "adults", "women", "families")


def fit_shared_encoder(missions: DataFrame) -> Encoder:
    """Fit the shared vocabulary encoder on one mission per organization."""
    return Encoder.fit(missions, N_IDS, SEQUENCE_LENGTH)


def mission_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every mission in the panel into normalized words."""
    tokens = (
        Inputs(spark, data_dir)
        .panel("mission")
        .select(*KEY, words("mission").alias("tokens"))
    )
    return tokens.withColumn("n_tokens", size("tokens"))


def mission_vocabulary(
    spark: SparkSession, data_dir: str, *, n_ids: int = N_IDS
) -> DataFrame:
    """Rank the top words, using one mission per organization so frequent filers do not dominate."""
    return vocabulary.rank_words(Inputs(spark, data_dir).drawn_missions(), n_ids)


def encode_missions(
    spark: SparkSession,
    data_dir: str,
    *,
    n_ids: int = N_IDS,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encode every mission in the panel as ``length`` word ids: 1 for unknown, 0 for padding."""
    inputs = Inputs(spark, data_dir)
    encoder = Encoder.fit(inputs.drawn_missions(), n_ids, length)
    return inputs.panel("mission").select(*KEY, encoder.encode().alias("ids"))


def token_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative term frequencies by word id, including padding, per classifier example."""
    encoded, _ = _encode_classifier_examples(Inputs(spark, data_dir))
    return vocabulary.term_frequencies(encoded)


def decode_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the classifier's encoded missions back to text to check its vocabulary coverage."""
    encoded, encoder = _encode_classifier_examples(Inputs(spark, data_dir))
    n_unknown = size("ids") - size(array_remove("ids", UNKNOWN_ID))
    decoded = encoded.withColumns(
        {"decoded": encoder.decode("ids"), "n_unknown": n_unknown}
    )
    return decoded.drop("ids")


def word_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of missions containing each vocabulary word, per tax year."""
    inputs = Inputs(spark, data_dir)
    return word_use.compute_popularity(
        inputs.panel("mission"), fit_shared_encoder(inputs.drawn_missions())
    )


def popularity_change(
    spark: SparkSession, data_dir: str, *, before: int = 2010, after: int = 2018
) -> DataFrame:
    """Rank common words by their change in popularity between two tax years."""
    inputs = Inputs(spark, data_dir)
    encoder = fit_shared_encoder(inputs.drawn_missions())
    return word_use.compare_years(
        inputs.panel("mission"), encoder, before, after, COMMON_WORD_IDS
    )


def word_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = TREND_WORDS,
    first_year: int = 2009,
    last_year: int = 2019,
) -> DataFrame:
    """Compute the fraction of missions containing each of ``terms``, per tax year."""
    panel = Inputs(spark, data_dir).panel("mission")
    return word_use.compute_term_trends(
        panel, terms, range(first_year, last_year + 1), SEQUENCE_LENGTH
    )


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words making up at least 0.1% of all tokens in the panel, with a 0.02% error bound."""
    panel = Inputs(spark, data_dir).panel("mission")
    return word_use.frequent_words(panel, min_share=0.001, max_error=0.0002)


def word_cloud_weights(
    spark: SparkSession, data_dir: str, *, n_terms: int = 200
) -> DataFrame:
    """Compute word cloud weights for the top words, using one mission per organization."""
    inputs = Inputs(spark, data_dir)
    return word_cloud.compute_word_weights(
        inputs.drawn_missions(), inputs.table("stop_words"), n_terms
    )


def word_cloud_phrases(
    spark: SparkSession, data_dir: str, *, n_terms: int = 200
) -> DataFrame:
    """Compute word cloud weights with merged plurals, collocations and most common spellings."""
    inputs = Inputs(spark, data_dir)
    return word_cloud.compute_phrase_weights(
        inputs.drawn_missions(), inputs.table("stop_words"), n_terms
    )


def _encode_classifier_examples(inputs: Inputs) -> tuple[DataFrame, Encoder]:
    examples = inputs.classifier_examples("mission")
    encoder = fit_encoder(examples)
    return examples.select("ein", encoder.encode().alias("ids")), encoder
