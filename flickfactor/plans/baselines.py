"""Baseline recommenders without matrix factorization: a bias model and neighbourhood-based collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession

from flickfactor.operators import blending, corating, metrics
from flickfactor.operators.baseline import OffsetModel
from flickfactor.operators.content import DEFAULT_SELECTED_MOVIE_ID
from flickfactor.operators.frames import bigint_lit
from flickfactor.operators.ranking import score_desc_order
from flickfactor.plans import sql_fragments as sql
from flickfactor.plans.common import (
    load_hashed_vectors,
    load_train_test_split,
    load_materialized_ratings,
)

_CORATING_COSINES = """
lengths AS (SELECT movie_id, sqrt(sum(rating * rating)) AS length FROM {ratings} GROUP BY 1),
units AS (
    SELECT user_id, movie_id, coalesce(rating / nullif(length, 0), 0) AS weight
    FROM {ratings} JOIN lengths USING (movie_id)
),
corated AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common, sum(a.weight * b.weight) AS similarity
    FROM units a JOIN units b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY ALL
)"""


def bias_baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias model's RMSE, precision, recall and F1 as a baseline for the factor model."""
    split = load_train_test_split(spark, data_dir)
    model = OffsetModel.fit(split.train)
    evaluation = metrics.evaluate(
        model.predict(split.test), model.recommend(), split.relevant()
    )
    n_test = bigint_lit(split.n_test).alias("n_test")
    return evaluation.select(
        n_test,
        "rmse",
        "n_recommended",
        "n_relevant",
        "hits",
        "precision",
        "recall",
        "f1",
    )


BIAS_BASELINE_EVALUATION_SQL = f"""WITH {sql.OFFSETS},
lists AS (SELECT user_id, unnest((SELECT best[1:5] FROM ranked_movies), recursive := true) FROM user_offsets),
counts AS (
    SELECT count(*) AS n_test,
        sqrt(avg(((SELECT mean FROM overall) + coalesce(movie_offset, 0) + coalesce(user_offset, 0) - rating) ^ 2))
            AS rmse,
        (SELECT count(*) FROM lists) AS n_recommended,
        (SELECT count(*) FROM relevant) AS n_relevant,
        (SELECT count(*) FROM lists JOIN relevant USING (user_id, movie_id)) AS hits
    FROM test LEFT JOIN movie_offsets USING (movie_id) LEFT JOIN user_offsets USING (user_id)
)
SELECT *, {sql.RATIOS} FROM counts"""


def bias_baseline_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the bias model's top five unseen movies to every user, including those absent from training."""
    split = load_train_test_split(spark, data_dir)
    recommendations = OffsetModel.fit(split.train).recommend_unseen(
        split.ratings, seen=split.train
    )
    return recommendations.withColumnRenamed("score", "predicted_rating")


BIAS_BASELINE_RECOMMENDATIONS_SQL = f"""WITH {sql.OFFSETS},
offered AS (
    SELECT user_id, unnest((SELECT best FROM ranked_movies), recursive := true)
    FROM (SELECT DISTINCT user_id FROM clean)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(movie_offset, 9) DESC, movie_id)::INT AS rank,
       movie_id, (SELECT mean FROM overall) + movie_offset + coalesce(user_offset, 0) AS predicted_rating
FROM offered LEFT JOIN user_offsets USING (user_id) ANTI JOIN train USING (user_id, movie_id) QUALIFY rank <= 5"""


def hybrid_baseline_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend collaborative and content scores 70/30, using the bias model in place of the factor model."""
    model = OffsetModel.fit(load_train_test_split(spark, data_dir).train)
    candidates = blending.scale_candidates(model.recommend(blending.N_CANDIDATES))
    candidates = blending.with_content_score(
        candidates, load_hashed_vectors(spark, data_dir), DEFAULT_SELECTED_MOVIE_ID
    )
    blended = blending.blend(
        candidates, order=score_desc_order("hybrid_score", "movie_id")
    )
    return blended.select(
        "user_id",
        "movie_id",
        "rank",
        "cf_score",
        "cf_normalized",
        "content_score",
        "hybrid_score",
    )


HYBRID_BASELINE_RECOMMENDATIONS_SQL = f"""WITH {sql.OFFSETS}, {sql.BUCKET_VECTORS},
candidates AS (
    SELECT user_id, movie_id, (SELECT mean FROM overall) + movie_offset + user_offset AS cf_score
    FROM (SELECT *, unnest((SELECT best[1:10] FROM ranked_movies), recursive := true) FROM user_offsets)
),
scored AS (
    SELECT candidates.*, coalesce(similarity, 0) AS content_score, coalesce(
        (cf_score - min(cf_score) OVER ()) / nullif(max(cf_score) OVER () - min(cf_score) OVER (), 0), 0.5
    ) AS cf_normalized
    FROM candidates LEFT JOIN (FROM cosines WHERE movie_id = 1) ON similar_id = candidates.movie_id
)
SELECT user_id, movie_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(hybrid_score, 9) DESC, movie_id)::INT AS rank,
       cf_score, cf_normalized, content_score, hybrid_score
FROM (SELECT *, 0.7 * cf_normalized + 0.3 * content_score AS hybrid_score FROM scored)"""


def corating_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by cosine similarity of their rating vectors."""
    return corating.find_similar_movies(load_materialized_ratings(spark, data_dir))


CORATING_SIMILAR_MOVIES_SQL = f"""WITH {sql.CLEAN_RATINGS}, {_CORATING_COSINES.format(ratings="clean")}
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_id)::INT AS rank,
       similar_id, n_common, similarity
FROM corated WHERE n_common >= 2 AND round(similarity, 9) > 0 QUALIFY rank <= 10"""


def corating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating from the user's own ratings of the twenty most similar movies."""
    split = load_train_test_split(spark, data_dir)
    return corating.predict(
        split.train, split.test.select("user_id", "movie_id", "rating")
    )


CORATING_PREDICTIONS_SQL = f"""WITH {sql.SPLIT}, {_CORATING_COSINES.format(ratings="train")},
neighbours AS (
    SELECT test.user_id, test.movie_id, train.rating AS given, similarity
    FROM test JOIN train USING (user_id)
    JOIN corated ON corated.movie_id = test.movie_id AND similar_id = train.movie_id
    WHERE round(similarity, 9) > 0
    QUALIFY row_number() OVER (
        PARTITION BY test.user_id, test.movie_id ORDER BY round(similarity, 9) DESC, similar_id
    ) <= 20
)
SELECT user_id, movie_id, rating, count(given)::INT AS n_neighbours,
       sum(given * similarity) / sum(similarity) AS prediction
FROM test LEFT JOIN neighbours USING (user_id, movie_id) GROUP BY ALL"""


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all pairs of users who each rated at least twenty movies and have a Jaccard index of at least 0.5."""
    return corating.find_similar_users(load_materialized_ratings(spark, data_dir))
