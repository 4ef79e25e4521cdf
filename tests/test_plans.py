"""Physical plans: no row-at-a-time Python, no Cartesian products, top-k
and per-group limits where they belong, pushed-down scans."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import pytest
from tallyspark.plans import heroes, mart, people, purchases, ratings, words


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_k_is_take_ordered(spark, sf_small):
    for job in (ratings.top_movies, words.top_words, heroes.most_popular_heroes):
        assert "TakeOrderedAndProject" in plan_of(job(spark, sf_small))


def test_scans_are_pruned_and_filtered(spark, sf_small):
    plan = plan_of(ratings.rating_histogram(spark, sf_small))
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,1)" in plan
    assert "ReadSchema: struct<rating:int,rated_at:timestamp>" in plan


def test_items_bought_together_are_counted_where_they_meet(spark, sf_small):
    plan = plan_of(purchases.also_bought_items(spark, sf_small))
    assert "item_a" in plan and not any("item_a" in line for line in plan.splitlines() if "hashpartitioning" in line)


def test_user_activity_counts_movies_and_days_apart(spark, sf_small):
    # Two distinct counts in one pass would expand each line in its task.
    assert "Expand" not in plan_of(ratings.user_activity(spark, sf_small))


def test_events_meet_viewers_before_they_have_titles(spark, sf_small):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        plan = plan_of(mart.described_events(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    by_user = [node for node in plan.split("\n\n") if "hashpartitioning(user_id" in node]
    assert by_user and not any("title" in node for node in by_user)
