"""Feeds that stop, resume and get batches again; recommendations with tied scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.operators.recommend import Shelf
from halfstar.plans.feeds import BatchLog, CatalogFeed, RatingFeed, RatingTable, catalog_versions
from halfstar.session import new_run_dir

# Feed lines made up for the tests.
RATING_LINES = [(1, 1, "1::10::4::1000"), (2, 1, "2::10::3::1000"), (3, 2, "1::10::2::2000"),
                (4, 2, "oops"), (5, 3, "1::10::5::1500"), (6, 3, "3::20::1::1000")]
MOVIE_LINES = [(1, 1, "10::Old Name::Drama"), (2, 2, "10::New Name::Drama"), (3, 2, "30::Third::Comedy")]


@pytest.fixture
def history(spark):
    return spark.sql("""SELECT CAST(id AS long) AS user_id, 10L AS movie_id, 3.5D AS rating,
                        timestamp_seconds(500) AS ts FROM VALUES (2), (9) AS t(id)""")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, batch_id int, line string")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_rating_feed_resumes_and_ignores_a_batch_sent_again(spark, history):
    lines = _lines(spark, RATING_LINES)
    whole, stopped = (new_run_dir(spark, "feed") for _ in range(2))
    ids = RatingFeed(spark, whole).run(lines)
    RatingFeed(spark, stopped).run(lines.where("batch_id = 1"))
    RatingFeed(spark, stopped).run(lines)
    RatingFeed(spark, stopped).run(lines.where("batch_id = 2"))
    feeds = [RatingFeed(spark, folder) for folder in (whole, stopped)]
    assert _rows(feeds[0].merged(history, ids)) == _rows(feeds[1].merged(history, ids))
    log = [_rows(feed.history_log(history, ids)) for feed in feeds]
    assert log[0] == log[1] == [(1, 2, 0, 1, 1, 3), (2, 2, 1, 0, 1, 3), (3, 2, 0, 1, 0, 4)]


def test_feed_of_invalid_lines_changes_nothing(spark, history):
    feed = RatingFeed(spark, new_run_dir(spark, "feed"))
    ids = feed.run(_lines(spark, [(1, 1, "oops"), (2, 1, "")]))
    assert feed.merged(history, ids).count() == 2
    assert _rows(feed.history_log(history, ids)) == [(1, 2, 2, 0, 0, 2)]


def _state(table):
    return _rows(table.current()), _rows(table.movie_effects())


@pytest.mark.parametrize("calls", [[[1], [1, 2, 3]], [[3], [1, 2]], [[1, 3], [2], [2]]])
def test_rating_table_is_the_same_in_any_order(spark, history, calls):
    lines = _lines(spark, RATING_LINES + [(7, 2, "9::10::3.5::500")])  # repeats a rating of the history
    whole = RatingTable(spark, new_run_dir(spark, "table"), history)
    whole.run(lines)
    assert _rows(whole.current().select("user_id", "movie_id", "rating", "from_feed")) == [
        (1, 10, 2.0, True), (2, 10, 3.0, True), (3, 20, 1.0, True), (9, 10, 3.5, True)]
    folder = new_run_dir(spark, "table")
    for ids in calls:
        table = RatingTable(spark, folder, history)
        table.run(lines.where(F.col("batch_id").isin(ids)))
    assert _state(table) == _state(whole)


@pytest.mark.parametrize("batches_committed", [0, 1])
def test_rating_table_resumes_after_a_stop(spark, history, monkeypatch, batches_committed):
    lines, folder = _lines(spark, RATING_LINES), new_run_dir(spark, "table")
    whole = RatingTable(spark, new_run_dir(spark, "table"), history)
    whole.run(lines)
    stopping = RatingTable(spark, folder, history)
    commit = stopping.log.commit
    monkeypatch.setattr(stopping.log, "commit", lambda b: commit(b) if b <= batches_committed else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        stopping.run(lines)
    for ids in ([2], [1, 2, 3]):
        RatingTable(spark, folder, history).run(lines.where(F.col("batch_id").isin(ids)))
    assert _state(RatingTable(spark, folder, history)) == _state(whole)


def test_a_later_batch_does_not_shuffle_the_history(spark, history):
    table = RatingTable(spark, new_run_dir(spark, "table"), history)
    table.run(_lines(spark, RATING_LINES))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a large batch
    for stored in spark.catalog.listTables():  # a new session doesn't know the table yet
        if stored.name.startswith("ratings_"):
            spark.sql(f"DROP TABLE {stored.name}")
    try:
        plan = table.current()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    scan = next(i for i, line in enumerate(plan.splitlines()) if "Bucketed: true" in line)
    join = max(i for i, line in enumerate(plan.splitlines()[:scan]) if "SortMergeJoin" in line)
    assert not any("Exchange" in line for line in plan.splitlines()[join:scan])


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame([(10, "First Name", "Drama"), (11, "Other", None)],
                                 "movie_id long, title string, genres string")


@pytest.mark.parametrize("calls", [[[1, 2, 3, 4]], [[1], [3], [2], [4]], [[4], [3, 2], [1, 2]], [[1, 2], [1, 2, 3, 4]]])
def test_catalog_is_the_same_in_any_order(spark, catalog, calls):
    lines = _lines(spark, [(1, 1, "10::Old Name::Drama"), (2, 2, "10::Name::Drama"), (3, 2, "30::Third::Comedy"),
                           (4, 3, "10::Newest::"), (5, 3, "10::New Name::Drama"), (6, 2, "oops"), (7, 4, "30::Third::Comedy")])
    folder = new_run_dir(spark, "catalog")
    for ids in calls:
        found = CatalogFeed(spark, folder, catalog).run(lines.where(F.col("batch_id").isin(ids)))
    assert sorted(map(tuple, found.collect())) == [
        (10, "New Name", "Drama", True), (11, "Other", None, False), (30, "Third", "Comedy", True)]
    history = catalog_versions(catalog, CatalogFeed(spark, folder, catalog).changes())
    assert sorted(map(tuple, history.collect())) == [
        (10, 1, "First Name", "Drama", None, 1), (10, 2, "Old Name", "Drama", 1, 2), (10, 3, "Name", "Drama", 2, 3),
        (10, 4, "New Name", "Drama", 3, None), (11, 1, "Other", None, None, None), (30, 1, "Third", "Comedy", 2, None)]


def test_catalog_merge_resumes_after_a_stop(spark, catalog, monkeypatch):
    lines, folder = _lines(spark, MOVIE_LINES), new_run_dir(spark, "catalog")
    CatalogFeed(spark, folder, catalog).run(lines.where("batch_id = 1"))
    with monkeypatch.context() as stopped:
        stopped.setattr(BatchLog, "commit", lambda *_: 1 / 0)  # before the new catalog counts
        with pytest.raises(ZeroDivisionError):
            CatalogFeed(spark, folder, catalog).run(lines)
    feed = CatalogFeed(spark, folder, catalog)
    assert feed.current().where("movie_id = 10").first().title == "Old Name"
    assert {r.title for r in feed.run(lines).collect()} == {"New Name", "Other", "Third"}


def test_best_movies_equal_a_full_ranking():
    rng = np.random.default_rng(3)
    ids, values = rng.permutation(3000)[:400].astype(np.int64), np.round(rng.normal(0, 0.5, 400), 2)
    shelf = Shelf(ids, values)
    for base, slope in [(3.5, 1.0), (4.9, 0.7), (6.0, 0.7), (0.2, 1.9), (-3.0, 2.0), (3.9, -0.1), (4.0, 0.0)]:
        for n_rated in (0, 30, 395, 400):
            rated = rng.choice(ids, n_rated, replace=False)
            score = dict(zip(ids.tolist(), np.clip(base + slope * values, 0, 5)))
            expected = sorted(set(ids.tolist()) - set(rated.tolist()), key=lambda m: (-round(score[m], 9), m))[:10]
            assert shelf.best(base, slope, (0.0, 5.0), rated, 10)[0].tolist() == expected
