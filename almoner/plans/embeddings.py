"""Jobs that fit word embeddings on training-set missions, using the classifiers' vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from almoner.models.classifier import VOCAB_SIZE, fit_encoder
from almoner.models.embeddings import N_DIMENSIONS, Embedding
from almoner.plans.inputs import Inputs


def mission_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    n_ids: int = VOCAB_SIZE,
    n_dimensions: int = N_DIMENSIONS,
) -> DataFrame:
    """Return an embedding per "word" and a mean-pooled mission embedding per "organization".

    The embeddings are fitted without flags, so any model can use them without label leakage.
    """
    examples, embedding = _fit_embedding(Inputs(spark, data_dir), n_ids, n_dimensions)
    org_vectors = examples.select(
        lit("organization").alias("kind"),
        col("ein").alias("item"),
        "split",
        embedding.pooled(spark).alias("vector"),
    )
    word_vectors = embedding.words(spark).selectExpr(
        "'word' AS kind", "token AS item", "vector"
    )
    return org_vectors.unionByName(word_vectors, allowMissingColumns=True)


def similar_words(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    n_ids: int = VOCAB_SIZE,
    n_dimensions: int = N_DIMENSIONS,
) -> DataFrame:
    """List each word's ``k`` nearest neighbors, for inspecting the learned embeddings."""
    _, embedding = _fit_embedding(Inputs(spark, data_dir), n_ids, n_dimensions)
    return embedding.neighbours(spark, k)


def _fit_embedding(
    inputs: Inputs, n_ids: int, n_dimensions: int
) -> tuple[DataFrame, Embedding]:
    examples = inputs.classifier_examples("mission")
    train_df = examples.where("split = 'train'")
    return examples, Embedding.fit(train_df, fit_encoder(examples, n_ids), n_dimensions)
