"""Feature statistics, standardization, sampling and per-row dissimilarity."""

from pyspark.sql import DataFrame, SparkSession

from keepset.operators import cosine, euclidean, features
from keepset.operators.sampling import exact_sample
from keepset.sources.catalog import EMBEDDING_DIM, FEATURES, Catalog


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and sample standard deviation, as used for z-scores."""
    return features.feature_stats(Catalog(spark, data_dir).table())


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table with every feature replaced by its z-score."""
    return features.standardize(Catalog(spark, data_dir).table())


def exact_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded uniform sample of exactly 25% of the rows."""
    return exact_sample(Catalog(spark, data_dir).table(), rate=0.25, seed=42)


def dissimilarity_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each embedding's exact mean non-zero Euclidean distance to all other embeddings."""
    embeddings_df = Catalog(spark, data_dir).read("embeddings")
    vectors_df = features.with_vector(embeddings_df, "embedding", EMBEDDING_DIM)
    dissimilarity_df = euclidean.with_vector_dissimilarity(
        vectors_df.select("vec_id", "vector")
    )
    return dissimilarity_df.select("vec_id", "n_others", "dissimilarity")


def dissimilarity_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's mean smoothed cosine distance to all rows in the table."""
    dissimilarity_df = cosine.with_dissimilarity(
        Catalog(spark, data_dir).table(), FEATURES
    )
    return dissimilarity_df.selectExpr("row_id", "_dissimilarity AS dissimilarity")
