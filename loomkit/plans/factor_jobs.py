"""Jobs that use the rating factor model: similar titles, recommendation tables, and checks of the model itself.

Every job writes the factors it fitted below the shared folder and works on the
stored table, so its lists and figures can be recomputed from what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import factors as fac
from loomkit.operators import recommend as rec
from loomkit.operators.metrics import regression_metrics
from loomkit.operators.splits import split_by_time
from loomkit.plans import table_jobs
from loomkit.plans.table_jobs import write_table
from loomkit.session import run_dir

LIST_LENGTH = 5
RANK, REG_PARAM, ITERATIONS = 20, 0.01, 10
LIKED_ABOVE = 4.0


def _fit(ratings: DataFrame, root: str, name: str = "factors", **params) -> tuple[DataFrame, DataFrame]:
    """Fit on ``ratings``, store the factors and return those of users and of movies: id, features."""
    settings = {"rank": RANK, "reg_param": REG_PARAM, "max_iter": ITERATIONS, **params}
    stored = write_table(rec.factor_table(rec.fit_als(ratings, **settings)), os.path.join(root, name))
    side = lambda s: stored.where(F.col("side") == s).select("id", "features")
    return side("user"), side("movie")


def _parts(spark: SparkSession, base: str, root: str) -> tuple[DataFrame, DataFrame]:
    """The earlier 80% of ratings by time and the later 20%, stored."""
    path = os.path.join(root, "split")
    table_jobs.time_based_split(spark, base).write.partitionBy("part").parquet(path)
    split = spark.read.schema("user_id int, movie_id int, rating double, ts timestamp, part string").parquet(path)
    return split.where("part = 'train'").drop("part"), split.where("part = 'test'").drop("part")


def similar_movies(spark: SparkSession, base: str) -> DataFrame:
    """For every catalogued and rated movie the five whose factors point most nearly the same way."""
    root = run_dir(spark, "similar_movies")
    _, movies = _fit(table_jobs.latest_ratings(spark, base), root)
    catalog = table_jobs.movie_catalog(spark, base).select(F.col("movie_id").alias("id"), "title")
    size = fac.length(F.col("features"))
    unit = F.transform("features", lambda x: x.cast("double") / F.col("size"))
    known = movies.join(catalog.select("id"), "id", "left_semi").withColumn("size", size).where("size > 0").select("id", unit.alias("features"))
    known = write_table(known, os.path.join(root, "directions"))
    top = fac.top_items(known.withColumn("skip", F.array("id")), known, LIST_LENGTH)
    other = catalog.select(F.col("id").alias("item_id"), F.col("title").alias("similar_title"))
    similarity = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("score")))
    table = top.join(catalog, "id").join(other, "item_id").select(
        F.col("id").alias("movie_id"), "rank", "title", F.col("item_id").alias("similar_id"), "similar_title", similarity.alias("similarity")
    )
    return write_table(table, os.path.join(root, "similar"))


def user_recommendation_feed(spark: SparkSession, base: str) -> DataFrame:
    """Five titled, not yet rated movies for every known user; users without ratings get the most widely rated ones."""
    root = run_dir(spark, "user_recommendation_feed")
    ratings = table_jobs.latest_ratings(spark, base)
    users, movies = _fit(ratings, root)
    catalog = table_jobs.movie_catalog(spark, base).select(F.col("movie_id").alias("item_id"), "title")
    offered = movies.join(catalog.select(F.col("item_id").alias("id")), "id", "left_semi")
    by_model = fac.top_items(fac.with_rated(users, ratings), offered, LIST_LENGTH).withColumn("method", F.lit("model"))

    raters = ratings.groupBy(F.col("movie_id").alias("item_id")).agg(F.count(F.lit(1)).alias("raters"))
    popular = raters.join(catalog.select("item_id"), "item_id", "left_semi").orderBy(F.desc("raters"), "item_id").limit(LIST_LENGTH)
    places = popular.agg(F.array_sort(F.collect_list(F.struct((-F.col("raters")).alias("order"), "item_id"))).alias("places"))
    silent = table_jobs.user_profiles(spark, base).select(F.col("user_id").alias("id")).join(users, "id", "left_anti")
    # One row, the list that all users without ratings share, is added to each of them.
    listed = silent.crossJoin(F.broadcast(places)).select("id", F.posexplode("places").alias("at", "place"))
    by_raters = listed.select(
        "id", (F.col("at") + 1).alias("rank"), "place.item_id", F.lit(None).cast("double").alias("score"), F.lit("popular").alias("method")
    )
    table = by_model.unionByName(by_raters).join(catalog, "item_id")
    columns = [F.col("id").alias("user_id"), "rank", F.col("item_id").alias("movie_id"), "title", "score", "method"]
    return write_table(table.select(*columns), os.path.join(root, "feed"))


def new_user_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Five movies for users who came after training, from their own ratings and the stored movie factors."""
    root = run_dir(spark, "new_user_recommendations")
    train, test = _parts(spark, base, root)
    _, movies = _fit(train, root)
    own = test.join(train.select("user_id").distinct(), "user_id", "left_anti")
    equations = fac.user_equations(own, movies, RANK)
    solved = equations.select(F.col("user_id").alias("id"), "n_ratings", fac.solved_factors(REG_PARAM).alias("features"))
    users = write_table(solved, os.path.join(root, "new_users"))
    top = fac.top_items(fac.with_rated(users, own), movies, LIST_LENGTH).join(users.select("id", "n_ratings"), "id")
    return top.select(F.col("id").alias("user_id"), "rank", F.col("item_id").alias("movie_id"), "score", "n_ratings")


def recommendation_ranking_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """How many movies that users came to like stood on their lists: the model's list beside the most widely rated movies."""
    root = run_dir(spark, "recommendation_ranking_evaluation")
    train, test = _parts(spark, base, root)
    users, movies = _fit(train, root)
    rated = train.select("user_id", "movie_id")
    liked = test.where(F.col("rating") > LIKED_ABOVE).select("user_id", "movie_id").distinct()
    liked = liked.join(rated, ["user_id", "movie_id"], "left_anti").join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    liked = write_table(liked, os.path.join(root, "liked"))
    judged = fac.with_rated(users.join(liked.select(F.col("user_id").alias("id")), "id", "left_semi"), rated)
    judged = write_table(judged, os.path.join(root, "judged"))
    # With one factor, 1 for users and the number of raters for movies, the score is that number.
    raters = train.groupBy(F.col("movie_id").alias("id")).agg(F.array(F.count_distinct("user_id")).alias("features"))
    everyone = judged.withColumn("features", F.array(F.lit(1)))
    lists = fac.top_items(judged, movies, LIST_LENGTH).withColumn("method", F.lit("model"))
    lists = lists.unionByName(fac.top_items(everyone, raters, LIST_LENGTH).withColumn("method", F.lit("popular")))
    lists = write_table(lists.withColumnsRenamed({"id": "user_id", "item_id": "movie_id"}), os.path.join(root, "lists"))

    methods = F.explode(F.array(F.lit("model"), F.lit("popular"))).alias("method")
    found = liked.select("*", methods).join(lists.select("method", "user_id", "movie_id", F.lit(1).alias("hit")), ["method", "user_id", "movie_id"], "left")
    per_user = found.groupBy("method", "user_id").agg(F.count("hit").alias("hits"), F.count(F.lit(1)).alias("liked"))
    figures = per_user.groupBy("method").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("hits").alias("n_hits"),
        (F.sum("hits") / (LIST_LENGTH * F.count(F.lit(1)))).alias("precision_5"),
        F.avg(F.col("hits") / F.col("liked")).alias("recall_5"), F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"),
    )
    both = spark.range(1).select(methods)
    return both.join(figures, "method", "left").fillna(0, ["n_users", "n_hits"])


def als_user_factor_residuals(spark: SparkSession, base: str) -> DataFrame:
    """How exactly each user's factors solve their equations, and how far the last iteration moved them.

    The state one iteration earlier comes from a fit that stops there, with the
    same start and the same stored ratings.
    """
    root = run_dir(spark, "als_user_factor_residuals")
    split = write_table(table_jobs.train_test_split(spark, base), os.path.join(root, "split"))
    train = split.where("part = 'train'").drop("part")
    users, movies = _fit(train, root)
    before, _ = _fit(train, root, "factors_before", max_iter=ITERATIONS - 1)
    equations = fac.user_equations(train, movies, RANK).withColumnRenamed("user_id", "id")
    rows = equations.join(users, "id").join(before.select("id", F.col("features").alias("earlier")), "id")
    earlier = fac.length(F.col("earlier"))
    moved = fac.length(F.zip_with("features", "earlier", lambda a, b: a - b))
    change = F.when(earlier > 0, moved / earlier).alias("change")
    return rows.select(F.col("id").alias("user_id"), "n_ratings", fac.equation_residual(REG_PARAM).alias("residual"), change)


def als_tuning_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Choose rank and regulariser on past ratings, refit the best and judge it on later ones beside each movie's mean rating."""
    root = run_dir(spark, "als_tuning_evaluation")
    train, test = _parts(spark, base, root)
    inner = write_table(split_by_time(train, 0.8), os.path.join(root, "inner"))
    fit_rows, validation = inner.where("part = 'train'").drop("part"), inner.where("part = 'test'").drop("part")

    def judged(rows: DataFrame, later: DataFrame, name: str, rank: int, reg_param: float) -> DataFrame:
        _fit(rows, root, f"factors_{name}", rank=rank, reg_param=reg_param)
        factors = spark.read.parquet(os.path.join(root, f"factors_{name}"))
        pairs = rec.predict_pairs(factors, later.select("user_id", "movie_id", "rating"))
        return write_table(pairs, os.path.join(root, f"predictions_{name}"))

    candidates = []
    for rank in (10, 20):
        for reg_param in (0.1, 0.01):
            error = regression_metrics(judged(fit_rows, validation, f"{rank}_{reg_param}", rank, reg_param)).first()
            candidates.append((rank, reg_param, error["n"], error["rmse"]))
    best = min(candidates, key=lambda c: float("inf") if c[3] is None else c[3])
    predicted = judged(train, test, "best", best[0], best[1])
    final = regression_metrics(predicted).first()
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    baseline = regression_metrics(predicted.join(means, "movie_id"), "rating", "mean").first()
    rows = [(*c, c is best, final["n"], final["rmse"], baseline["rmse"]) for c in candidates]
    return spark.createDataFrame(
        rows, "rank int, reg_param double, n_pairs bigint, rmse double, is_best boolean, test_pairs bigint, test_rmse double, baseline_rmse double"
    )
