"""Reports on who watches and comes back: the audience of a title, the best movies of a genre, users by start month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.plans import rating_jobs, table_jobs

FAN_ABOVE = 4
BEST_OF_GENRE = 10

AUDIENCE_SQL = """
SELECT :title AS title, u.gender, u.age, COUNT(*) AS n_users, COUNT_IF(r.highest > :bound) AS n_fans
FROM (SELECT user_id, MAX(rating) AS highest
      FROM ratings WHERE movie_id IN (SELECT movie_id FROM movies WHERE title = :title)
      GROUP BY user_id) r
LEFT JOIN users u ON r.user_id = u.user_id
GROUP BY u.gender, u.age
"""


def audience(spark: SparkSession, title: str, bound: float) -> DataFrame:
    """Users who rated a title, by gender and age, and those who rated it above the bound; reads the published tables."""
    return spark.sql(AUDIENCE_SQL, args={"title": title, "bound": bound})


def widest_quoted_title(spark: SparkSession) -> str | None:
    """The title with a quotation mark that most users rated; of equal ones the first in byte order."""
    quoted = spark.table("movies").where(F.col("title").rlike("['\"]")).select("movie_id", "title").distinct()
    raters = spark.table("ratings").join(quoted, "movie_id").groupBy("title").agg(F.count_distinct("user_id").alias("n"))
    found = raters.orderBy(F.desc("n"), "title").first()
    return found and found["title"]


def title_audience(spark: SparkSession, base: str) -> DataFrame:
    """The audience of the most widely rated title that holds a quotation mark, which plain SQL text would trip over."""
    rating_jobs.ratings_table(spark, base).createOrReplaceTempView("ratings")
    rating_jobs.movies_table(spark, base).createOrReplaceTempView("movies")
    table_jobs.user_profiles(spark, base).createOrReplaceTempView("users")
    return audience(spark, widest_quoted_title(spark) or "", FAN_ABOVE)


def genre_best_movies(spark: SparkSession, base: str) -> DataFrame:
    """The ten best-rated movies of every genre; few ratings are drawn towards the mean of all.

    Every movie counts as if it had, beside its own ratings, as many more of the overall
    mean as a movie has on average.
    """
    ratings = table_jobs.latest_ratings(spark, base)
    movies = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users"), F.sum("rating").alias("total"))
    overall = movies.agg(F.sum("total").alias("all_total"), F.sum("n_users").alias("all_ratings"), F.count(F.lit(1)).alias("n_movies"))
    mean, usual = F.col("all_total") / F.col("all_ratings"), F.col("all_ratings") / F.col("n_movies")
    scored = movies.crossJoin(F.broadcast(overall)).select(  # one row of totals beside each movie
        "movie_id", "n_users", (F.col("total") / F.col("n_users")).alias("mean_rating"),
        ((F.col("total") + usual * mean) / (F.col("n_users") + usual)).alias("score"),
    )
    genre = F.regexp_replace("genre", r"^\s+|(?<!\s)\s+\z", "").alias("genre")
    genres = rating_jobs.movies_table(spark, base).select("movie_id", F.explode("genres").alias("genre")).select("movie_id", genre).where("genre <> ''").distinct()
    order = Window.partitionBy("genre").orderBy(F.desc("score"), "movie_id")
    best = genres.join(scored, "movie_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST_OF_GENRE)
    catalog = table_jobs.movie_catalog(spark, base).select("movie_id", "title")
    return best.join(catalog, "movie_id", "left").select("genre", "rank", "movie_id", "title", "n_users", "mean_rating", "score")


def user_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """How many of the users who started in a month rate again in each later one.

    A user's months are gathered first; their number is bounded by the calendar, however
    much the user rates.
    """
    day = F.to_date(F.to_utc_timestamp("ts", spark.conf.get("spark.sql.session.timeZone")))
    months = table_jobs.timed_ratings(spark, base).groupBy("user_id").agg(F.collect_set(F.trunc(day, "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    month_no = F.months_between("month", "cohort").cast("int").alias("month_no")
    counts = active.groupBy("cohort", month_no).agg(F.count(F.lit(1)).alias("n_active"))
    started = F.max(F.when(F.col("month_no") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("n_users", started).select("cohort", "month_no", "n_users", "n_active", (F.col("n_active") / F.col("n_users")).alias("retention"))
