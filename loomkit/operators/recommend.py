"""Explicit-feedback matrix factorisation of ratings with ``pyspark.ml`` ALS.

MLlib's ALS partitions users and movies into blocks and, each iteration,
ships factor blocks to the rating blocks that need them, so no step ever
builds a user x movie product. Recommendation uses its blocked top-n, and
prediction is a join of the pairs with both factor tables.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCKS_CONF = "spark.loomkit.als.blocks"
INT32_MIN = -(1 << 31)
INT32_MAX = (1 << 31) - 1


def als(rank: int = 20, max_iter: int = 10, reg_param: float = 0.01, seed: int = 0, checkpoint_interval: int = 5, blocks: int = 10) -> ALS:
    """ALS over user_id, movie_id and rating; unseen ids are dropped when predicting.

    The regulariser is scaled by each user's or movie's rating count, as
    MLlib does. ``checkpoint_interval`` cuts the factor lineage every few
    iterations into the session's checkpoint folder, so a lost executor
    recomputes from the last checkpoint rather than from the start. Users and
    movies are each dealt over ``blocks`` blocks, the number of parallel tasks.
    """
    return ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=False,
        userCol="user_id",
        itemCol="movie_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=seed,
        checkpointInterval=checkpoint_interval,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    )


def require_int32_ids(ratings: DataFrame) -> DataFrame:
    """user_id and movie_id as int; an id outside signed 32 bits fails the job instead of wrapping."""

    def checked(c: str):
        beyond = (F.col(c) < INT32_MIN) | (F.col(c) > INT32_MAX)
        message = F.concat(F.lit(f"{c} beyond 32 bits: "), F.col(c).cast("string"))
        return F.when(beyond, F.raise_error(message)).otherwise(F.col(c)).cast("int").alias(c)

    return ratings.select(checked("user_id"), checked("movie_id"), "rating")


def fit_als(train: DataFrame, **params) -> ALSModel:
    """Fit ALS on the ratings of ``train`` after checking that every id fits in 32 bits.

    Unless ``blocks`` is given, the session's setting ``spark.loomkit.als.blocks``
    says how many there are. It is a setting of its own, as the factors' random
    start, and with it the result, depends on the number.
    """
    params.setdefault("blocks", int(train.sparkSession.conf.get(BLOCKS_CONF, "10")))
    return als(**params).fit(require_int32_ids(train))


def factor_table(model: ALSModel) -> DataFrame:
    """side ('user' or 'movie'), id and features of both factor tables."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    movies = model.itemFactors.select(F.lit("movie").alias("side"), "id", "features")
    return users.unionByName(movies)


def predict_pairs(factors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Dot product of user and movie factors for each pair; pairs lacking either drop out.

    ``factors`` is a table as written by :func:`factor_table`, so scoring
    does not need the fitted model object. Both joins are equi-joins on the
    id and can be broadcast by the planner when a factor table is small.
    """
    u = factors.where(F.col("side") == "user").select(F.col("id").alias("user_id"), F.col("features").alias("_u"))
    m = factors.where(F.col("side") == "movie").select(F.col("id").alias("movie_id"), F.col("features").alias("_m"))
    dot = F.aggregate(F.zip_with("_u", "_m", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda s, x: s + x)
    return pairs.join(u, "user_id").join(m, "movie_id").withColumn("prediction", dot).drop("_u", "_m")


def twins(model: ALSModel, n: int) -> DataFrame:
    """For every movie the ``n`` smallest ids among the movies with the same factors: movie_id, ids."""
    same = model.itemFactors.groupBy("features").agg(F.array_sort(F.collect_list("id")).alias("all"))
    return same.select(F.explode("all").alias("movie_id"), F.slice("all", 1, n).alias("ids"))


def recommend(model: ALSModel, n: int = 5, users: DataFrame | None = None) -> DataFrame:
    """Top ``n`` movies per user by predicted score: user_id, rank 1..n, movie_id, score.

    Rated movies are included. Equal scores are ranked by the smaller movie_id.
    MLlib picks any of the movies with equal factors, which score alike for every
    user; each movie it lists therefore stands for all of its kind, and the
    smallest ids among those are taken.
    """
    recs = model.recommendForAllUsers(n) if users is None else model.recommendForUserSubset(users.select("user_id"), n)
    listed = recs.select("user_id", F.inline("recommendations")).join(twins(model, n), "movie_id")
    kinds = listed.groupBy("user_id", "ids").agg(F.max("rating").cast("double").alias("score"))
    ranked = kinds.select("user_id", F.explode("ids").alias("movie_id"), "score").withColumn(
        "rank", F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id"))
    )
    return ranked.where(F.col("rank") <= n).select("user_id", "rank", "movie_id", "score")


def with_titles(recs: DataFrame, catalog: DataFrame, strict: bool = True) -> DataFrame:
    """Add each recommended movie's title, null for a movie that the catalogue lacks.

    With ``strict``, such a movie fails the job, which names all of them.
    """
    joined = recs.join(catalog.select("movie_id", "title", F.lit(True).alias("_known")), "movie_id", "left")
    if strict:
        ids = F.array_sort(F.collect_set(F.when(F.col("_known").isNull(), F.col("movie_id"))))
        # One row; the different movies on the lists are no more than the catalogue's.
        unknown = joined.agg(F.array_join(ids.cast("array<string>"), ", ").alias("_unknown"))
        error = F.raise_error(F.concat(F.lit("recommended movie has no title: "), F.col("_unknown")))
        joined = joined.crossJoin(F.broadcast(unknown)).withColumn("title", F.when(F.col("_unknown") != "", error).otherwise(F.col("title")))
    return joined.drop("_known", "_unknown")
