"""Queries against hand-computed values, on five synthetic posts around Monday, 1 July 2024."""

from __future__ import annotations

from datetime import date
from statistics import NormalDist, correlation, mean, stdev

import pytest
from pytest import approx

from postlens.ml.forests import backtest_errors
from postlens.queries.catalog import all_queries
from postlens.session import create_literal_df
from tests.tables import DAY, HOUR, NOW, make_fetch, make_post, write_tables

# Titles have weight 0.3. Polarity and compound scores are 0.7 and 0.4404 for "good", -0.7 and
# -0.5423 for "bad", and 0.5 and -0.296 for "neat gloom". No body contains a sentiment lexicon word.
GOOD = 0.15 * 1.1404
BAD = 0.15 * -1.2423
MIXED = 0.15 * 0.204
MONDAY = date(2024, 7, 1)
WEEK_BEFORE = date(2024, 6, 24)
LONG_AGO = date(2024, 6, 10)
POSTS = [
    make_post(
        "a",
        title="good",
        selftext="bank bank york happy unhappy",
        score=2,
        num_comments=3,
    ),
    make_post(
        "b", title="bad", selftext="york bank", score=None, created_utc=NOW + HOUR - 1
    ),
    make_post(
        "c",
        title="neat gloom",
        selftext="bank happy",
        score=10,
        created_utc=NOW - 7 * DAY,
    ),
    make_post(
        "d",
        "forum",
        None,
        None,
        score=2**40,
        num_comments=2**40,
        created_utc=NOW - 21 * DAY,
    ),
    make_post(
        "e", "other", title="york", selftext="bank", score=None, created_utc=NOW - 1
    ),
]
FETCHES = [
    make_fetch(9, 1, "a", title="good", score=5, num_comments=None),
    make_fetch(9, 1, "a", title="good", score=5, num_comments=None),
    make_fetch(3, 2, "a", title="bad", score=1, num_comments=4),
    make_fetch(2, 2, "a", title="good", score=8, num_comments=1),
    make_fetch(1, 3, "a", title="bad", selftext=None, score=1, num_comments=4),
]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a query and keys its rows by their first `n_keys` columns."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"), posts=POSTS, post_fetches=FETCHES
    )

    def run_query(name: str, n_keys: int) -> dict[tuple, tuple]:
        return {
            row[:n_keys]: row[n_keys:]
            for row in all_queries()[name](spark, data_dir).collect()
        }

    return run_query


def test_sentiment_density(result):
    values = [0.21, -0.21, 0.15, 0]
    bandwidth = stdev(values) * 4**-0.2
    actual = result("sentiment_density", 3)
    assert len(actual) == 200
    for grid_index in (0, 33, 99):
        grid_point = -0.21 - 2 * bandwidth + grid_index / 99 * (0.42 + 4 * bandwidth)
        density = mean(NormalDist(value, bandwidth).pdf(grid_point) for value in values)
        assert actual["forum", "polarity", grid_index] == approx(
            (grid_point, bandwidth, density)
        )


def test_trending_entities(result):
    assert result("trending_entities", 2) == {
        (WEEK_BEFORE, 1): ("bank", 2, 0, 2),
        (WEEK_BEFORE, 2): ("york", 1, 0, 1),
        (MONDAY, 1): ("york", 2, 1, 1),
    }


def test_entity_pairs(result):
    assert result("entity_pairs", 2) == {
        ("bank", "york"): approx((3, 2, (GOOD + BAD) / 3))
    }


def test_entity_sentiment(result):
    bank_scores = [GOOD, BAD, MIXED]
    york_scores = [GOOD, BAD]
    assert result("entity_sentiment", 3) == {
        ("forum", "bank", "ORG"): approx(
            (4, 3, mean(bank_scores), stdev(bank_scores), 12)
        ),
        ("forum", "york", "GPE"): approx(
            (2, 2, mean(york_scores), stdev(york_scores), 2)
        ),
        ("other", "bank", "ORG"): (1, 1, 0, None, 0),
        ("other", "york", "GPE"): (1, 1, 0, None, 0),
    }


def test_daily_sentiment_trend(result):
    monday_mean = (GOOD + BAD) / 2
    assert result("daily_sentiment_trend", 2) == {
        ("forum", LONG_AGO): (1, 0, 0, None, None),
        ("forum", WEEK_BEFORE): approx((1, MIXED, 0, None, None)),
        ("forum", MONDAY): approx((2, monday_mean, 1, MIXED, monday_mean - MIXED)),
        ("other", date(2024, 6, 30)): (1, 0, 0, None, None),
    }


def test_weekly_emotion_trends(result):
    actual = result("weekly_emotion_trends", 3)
    assert len(actual) == 16
    assert actual["forum", LONG_AGO, "joy"] == (1, 0, None)
    assert actual["forum", WEEK_BEFORE, "joy"] == (1, 1, None)
    assert actual["forum", MONDAY, "joy"] == (2, 1, 0)
    assert actual["other", WEEK_BEFORE, "fear"] == (1, 0, None)


def test_analyzer_agreement(result):
    expected_corr = correlation([0.7, -0.7, 0.5, 0], [0.4404, -0.5423, -0.296, 0])
    assert result("analyzer_agreement", 1) == {
        ("forum",): approx(
            (4, expected_corr, 0.3 * (0.2596 + 0.1577 + 0.796) / 4, 1, 1)
        ),
        ("other",): (1, None, 0, 0, 1),
    }


def test_posting_time_profile(result):
    assert result("posting_time_profile", 3) == {
        ("forum", 0, 0): approx(
            (4, (6 + 10 + 2**80) / 3, 10, (GOOD + BAD + MIXED) / 4)
        ),
        ("other", 6, 23): (1, None, None, 0),
    }


def test_post_change_history(result):
    actual = {
        key: values[1:] for key, values in result("post_change_history", 3).items()
    }
    assert actual == {
        (9, "a", 1): approx((GOOD, None, None, None, False)),
        (2, "a", 2): approx((GOOD, 3, None, 0, False)),
        (3, "a", 3): approx((BAD, -7, 3, BAD - GOOD, True)),
        (1, "a", 4): approx((BAD, 0, 0, 0, True)),
    }


def test_prediction_errors(spark):
    schema = "target string, actual double, baseline double, predicted double"
    predictions_df = create_literal_df(
        spark, [("t", 0, 10, 1), ("t", 20, 10, 13), ("flat", 1, 1, 3)], schema
    )
    assert sorted(backtest_errors(predictions_df).collect()) == [
        ("flat", 1, 2, 2, 0, None),
        ("t", 2, 4, 5, 10, 0.75),
    ]
