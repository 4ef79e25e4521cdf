"""Hand-made inputs with known answers for the parsers and small jobs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyspark.plans import heroes, people, purchases, weather, words


def _folder(tmp_path, **tables):
    for name, frame in tables.items():
        frame.to_parquet(tmp_path / f"{name}.parquet", index=False)
    return str(tmp_path)


def _lines(values):
    return pd.DataFrame({"value": values})


def _numbered(values):
    return pd.DataFrame({"line_no": range(len(values)), "value": values})


def test_people_jobs(spark, tmp_path):
    d = _folder(tmp_path, friend_lines=_lines([
        "0,Ana,12,10", "1,Ana,13,5", "2,Bo,19,4", "3,Bo,19,3", "4,Cy,20,7",
        "5,Cy,21,8,extra", "6,Di,x,1", "7,Ed", "", "8,Ana ,30,1"]))
    assert [tuple(r) for r in people.friends_by_age(spark, d).collect()] == [
        (30, 1), (19, 3), (13, 5), (20, 7), (21, 8), (12, 10)]
    assert [tuple(r) for r in people.friends_by_name(spark, d).collect()] == [
        ("Ana ", 1), ("Bo", 3), ("Ana", 7), ("Cy", 7)]
    assert sorted(r.id for r in people.people_age_range_sql(spark, d).collect()) == [1, 2, 3]
    assert [r.id for r in people.younger_than(spark, d).collect()] == [0, 1, 2, 3, 4]
    assert [r.name for r in people.sorted_names(spark, d).collect()] == [
        "Ana", "Ana", "Ana ", "Bo", "Bo", "Cy", "Cy"]
    with pytest.raises(Exception):
        people.people_of(spark, d, on_error="fail").collect()


def test_readings_and_purchases(spark, tmp_path):
    d = _folder(tmp_path, weather_lines=_lines([
        "S1,20170101,TMIN,-148,,,E,", "S1,20170102,TMIN,-20,,,E,", "S1,20170102,TMAX,-300,,,E,",
        "S2,20170101,TMIN,0,,,E,", "S3,20170101,PRCP,5,,,E,", "S4,20170101,TMIN,-9999,,,E,",
        "S4,20170101,tmin,-50,,,E,", "S5,20171301,TMIN,1,,,E,", "S6,20170101"]),
        purchase_lines=_lines(["1,7,0.10", "1,8,0.20", "2,9,5.00", "2,9,-4.75", "3,1,",
                               "4,1,12.5", ""]))
    assert sorted(tuple(r) for r in weather.min_temperature_by_station(spark, d).collect()) == [
        ("S1", 5.36), ("S2", 32.0)]
    totals = [(r.customer_id, str(r.total)) for r in purchases.total_by_customer(spark, d).collect()]
    assert totals == [(2, "0.25"), (1, "0.30"), (4, "12.50")]


def test_word_counts(spark, tmp_path):
    d = _folder(tmp_path, book_lines=_numbered([
        "Hello, world!", "", "!!!", " hello", "don't", "café olé", "a_b 42", "東京"]))
    got = {r.word: r.n for r in words.word_count(spark, d).collect()}
    assert got == {"42": 1, "a_b": 1, "caf": 1, "don": 1, "ol": 1, "t": 1, "world": 1, "hello": 2}
    legacy = {r.word: r.n for r in words.word_count_legacy_split(spark, d).collect()}
    assert legacy == {**got, "": 2}
    positions = [(r.line_no, r.position, r.word) for r in words.book_words(spark, d).collect()]
    assert (4, 1, "don") in positions and (4, 2, "t") in positions


def test_hero_parsers(spark, tmp_path):
    d = _folder(tmp_path,
                hero_name_lines=_numbered(['1 "ALPHA "', '2 "BETA"', '2 "LATER"', "3 no quotes",
                                           '4 ""', '5 "  "', '5 "LATE"', '6 " X\t "']),
                hero_graph_lines=_numbered(["1 2 ", "1 3", "2 1 4", "3 1 4 4 ", "4 5", "6",
                                            "7 x 2"]))
    assert sorted(tuple(r) for r in heroes.ingest_hero_names(spark, d).collect()) == [
        (1, "ALPHA"), (2, "BETA"), (5, ""), (6, " X")]
    assert [tuple(r) for r in heroes.most_popular_heroes(spark, d, k=5).collect()] == [
        (1, 3, None, 3), (2, 1, "ALPHA", 2), (3, 2, "BETA", 2), (4, 4, None, 1), (5, 6, " X", 0)]
    dist = sorted(tuple(r) for r in heroes.bfs_distances(spark, d, source=1).collect())
    assert dist == [(1, 0), (2, 1), (3, 1), (4, 2), (5, 3)]


def test_numbers_end_where_the_text_ends(spark):
    from tallyspark.functions.parse import parse_decimal, parse_int, parse_long, parse_number
    row = spark.createDataFrame([("5\r", "5\n", "5")], "a string, b string, c string").select(
        *[f(F.col(c)).isNotNull() for f in (parse_int, parse_long, parse_decimal, parse_number) for c in "abc"]).first()
    assert list(row) == [False, False, True] * 4


def test_profile_fields_lose_all_surrounding_white_space(spark):
    from tallyspark.sources.profiles import normalised_profiles
    rows = [(1, 30, "m\t", " Writer \t", "01234")]
    got = normalised_profiles(spark.createDataFrame(
        rows, "user_id bigint, age int, gender string, occupation string, zip_code string")).first()
    assert (got["gender"], got["occupation"]) == ("M", "writer")
