"""Loading and training helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from flickfactor.jobs import inputs, training
from flickfactor.operators import als
from flickfactor.operators.cleaning import clean_movies, clean_ratings
from flickfactor.operators.model import FactorModel
from flickfactor.operators.splitting import Split
from flickfactor.sources.scratch import materialize, scratch_path, short_lived_shuffles
from flickfactor.sources.tables import read_table, table_path


def load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned ratings, for queries that read them once."""
    return clean_ratings(read_table(spark, data_dir, "ratings"))


def load_materialized_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the cleaned ratings, for queries that read them more than once."""
    with short_lived_shuffles(spark):
        return materialize(load_clean_ratings(spark, data_dir), "ratings")


def load_clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned movie catalog, for queries that read it once."""
    return clean_movies(read_table(spark, data_dir, "movies"))


def load_materialized_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the cleaned movie catalog, for queries that read it more than once."""
    return inputs.load_catalog(spark, table_path(data_dir, "movies"))


def load_train_test_split(spark: SparkSession, data_dir: str) -> Split:
    """Load the cleaned ratings as an 80/20 train/test split."""
    return inputs.load_split(spark, table_path(data_dir, "ratings"))


def split_and_fit(spark: SparkSession, data_dir: str) -> tuple[Split, FactorModel]:
    """Return the train/test split and an ALS model fitted on the training set."""
    split = load_train_test_split(spark, data_dir)
    return split, als.fit(split.train)


def train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Run the training job and return the directory of the saved model."""
    model_dir = scratch_path(spark, "model")
    training.train(spark, table_path(data_dir, "ratings"), model_dir)
    return model_dir


def load_hashed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog's hashed TF-IDF vectors, as used by the content and hybrid jobs."""
    return inputs.load_vectors(spark, table_path(data_dir, "movies"))
