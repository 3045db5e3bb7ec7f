"""Factor model storage. Every trainer publishes the active model's user and movie factor tables together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, col, raise_error, when

from reelrank.functions.scores import is_finite
from reelrank.layouts import MOVIE_FACTORS, USER_FACTORS
from reelrank.operators.prediction import FactorModel
from reelrank.sources.store import Store


def union_users_and_movies(
    users_df: DataFrame, movies_df: DataFrame, *columns: str
) -> DataFrame:
    """Union user and movie rows into one DataFrame with `side`, `id` and the given columns."""
    return users_df.selectExpr("'user' AS side", "uid AS id", *columns).union(
        movies_df.selectExpr("'movie' AS side", "mid AS id", *columns)
    )


def read_model(store: Store) -> FactorModel:
    """Read the currently published model."""
    return FactorModel(store.read(USER_FACTORS), store.read(MOVIE_FACTORS))


def publish_model(store: Store, model: FactorModel) -> FactorModel:
    """Publish a model and return it as read back from the store. Raise an error if any factor is not finite."""
    all_finite = is_finite(array_min("features")) & is_finite(array_max("features"))
    validated_features = when(all_finite, col("features")).otherwise(
        raise_error("The model is not finite")
    )
    factor_tables = {USER_FACTORS: model.users, MOVIE_FACTORS: model.movies}
    return FactorModel(
        *store.publish_all(
            {
                layout: df.withColumn("features", validated_features)
                for layout, df in factor_tables.items()
            }
        )
    )
