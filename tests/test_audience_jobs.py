"""Audience, genre and retention reports against plain recounts."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from loomkit.plans import audience_jobs, rating_jobs, table_jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_title_audience(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = audience_jobs.title_audience(spark, base).toPandas()
    ratings = rating_jobs.ratings_table(spark, base).toPandas()
    movies = rating_jobs.movies_table(spark, base).select("movie_id", "title").toPandas().drop_duplicates()
    users = table_jobs.user_profiles(spark, base).toPandas().set_index("user_id")
    rated = ratings.merge(movies[movies["title"].str.contains("['\"]")], on="movie_id")
    if rated.empty:
        assert got.empty
        return
    counts = rated.groupby("title")["user_id"].nunique()
    title = min(counts[counts == counts.max()].index, key=str.encode)
    highest = rated[rated["title"] == title].groupby("user_id")["rating"].max()
    want = {}
    for user, top in highest.items():
        known = users.loc[user] if user in users.index else {"gender": None, "age": None}
        key = (known["gender"], known["age"] if pd.notna(known["age"]) else None)
        n, fans = want.get(key, (0, 0))
        want[key] = (n + 1, fans + (top > 4))
    assert set(got["title"]) == {title}
    assert {(r.gender, None if pd.isna(r.age) else r.age): (r.n_users, r.n_fans) for r in got.itertuples()} == want


def test_titles_are_never_read_as_sql(spark):
    title = "It's \"here\" \\' OR 1=1 --"
    spark.createDataFrame([(1, title), (2, "x")], "movie_id int, title string").createOrReplaceTempView("movies")
    spark.createDataFrame([(7, 1, 5.0), (7, 1, 2.0), (8, 2, 5.0), (9, 1, 4.0)], "user_id int, movie_id int, rating double").createOrReplaceTempView("ratings")
    spark.createDataFrame([(7, "F", 25)], "user_id int, gender string, age int").createOrReplaceTempView("users")
    got = {tuple(r) for r in audience_jobs.audience(spark, title, 4).collect()}
    assert got == {(title, "F", 25, 1, 1), (title, None, None, 1, 0)}
    assert audience_jobs.audience(spark, title.lower(), 4).count() == 0


def test_sql_over_views_takes_arguments(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    sql = "SELECT COUNT(*) AS n FROM ratings WHERE rating > :bound"
    plain = rating_jobs.ratings_table(spark, base).where("rating > 4").count()
    assert rating_jobs.sql_over_views(spark, base, sql, {"bound": 4}).first()["n"] == plain


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_genre_best_movies(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    ratings = table_jobs.latest_ratings(spark, base).toPandas()
    own = ratings.groupby("movie_id")["rating"].agg(["size", "mean"])
    usual, mean = len(ratings) / len(own), ratings["rating"].mean()
    score = (own["size"] * own["mean"] + usual * mean) / (own["size"] + usual)
    members: dict[str, set] = {}
    for r in rating_jobs.movies_table(spark, base).collect():
        for genre in r["genres"] or []:
            if genre.strip() and r["movie_id"] in own.index:
                members.setdefault(genre.strip(), set()).add(r["movie_id"])
    got = audience_jobs.genre_best_movies(spark, base).toPandas()
    assert set(got["genre"]) == set(members)
    for genre, rows in got.groupby("genre"):
        rows = rows.sort_values("rank")
        best = sorted(members[genre], key=lambda m: (-round(score[m], 12), m))[:10]
        assert rows["movie_id"].tolist() == best and rows["rank"].tolist() == list(range(1, len(best) + 1))
        assert rows["score"].tolist() == pytest.approx(score[best].tolist())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_user_retention_cohorts(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    ratings = table_jobs.timed_ratings(spark, base).toPandas()
    months = (ratings["ts"].dt.year * 12 + ratings["ts"].dt.month).rename("month")
    active = pd.concat([ratings["user_id"], months], axis=1).drop_duplicates()
    active["cohort"] = active.groupby("user_id")["month"].transform("min")
    want = active.groupby(["cohort", active["month"] - active["cohort"]]).size().to_dict()
    got = audience_jobs.user_retention_cohorts(spark, base).collect()
    assert {(r["cohort"].year * 12 + r["cohort"].month, r["month_no"]): r["n_active"] for r in got} == want
    assert all(r["retention"] == r["n_active"] / r["n_users"] and (r["month_no"] or r["retention"] == 1) for r in got)
    assert sum(r["n_users"] for r in got if r["month_no"] == 0) == ratings["user_id"].nunique()
