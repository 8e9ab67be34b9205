"""Passengers, products, films, claims and delimited files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL
from halyard.plans import experiments, films, passengers
from halyard.sources.delimited import read_delimited
from halyard.sources.tables import SCHEMAS


@pytest.mark.parametrize("data_dir", [SMALL, ODD])
@pytest.mark.parametrize("job,sql", [
    (passengers.passenger_dataset_build, passengers.PASSENGER_DATASET_SQL),
    (experiments.experiment_lift_timeline, experiments.LIFT_TIMELINE_SQL)])
def test_matches_sql(spark, duck, compare, job, sql, data_dir):
    compare(job(spark, data_dir), duck(data_dir), sql)


def test_film_tags(spark):
    movies = spark.createDataFrame([
        (1, "One", "A  Big day", '[{"id": 1, "name": "Science Fiction"}]', None), (2, "Two", None, "[]", "[]")], SCHEMAS["movies"])
    cast = '[{"name": "C D", "order": 1}, {"name": "A B", "order": 0}, {"name": "E", "order": 2}, {"name": "F", "order": 3}]'
    crew = '[{"name": "X", "job": "Editor"}, {"name": "D One", "job": "Director"}, {"name": "D Two", "job": "Director"}]'
    people = spark.createDataFrame([(1, cast, crew)], SCHEMAS["credits"])
    assert {r.movie_id: r.tags for r in films.item_tags_of(movies, people).collect()} == {
        1: "a big day sciencefiction ab cd e done", 2: ""}


def test_delimited_fields_keep_their_text(spark, tmp_path):
    # a delivery made up for this test
    (tmp_path / "a.txt").write_text('1;7;1234,5;05/03/2024;"a;""b""\n ü ";;\n2;7;N/A;31/12/2023; NA ;;\n3;8;;01/01/2024;null;;\n4;8;;01/01/2024;"";;\n5;8;;01/01/2024;;;\n')
    got = [tuple(r) for r in read_delimited(spark, str(tmp_path), SCHEMAS["payments"]).orderBy("payment_id").collect()]
    assert got == [(1, 7, 1234.5, dt.date(2024, 3, 5), 'a;"b"\n ü '), (2, 7, None, dt.date(2023, 12, 31), " NA "),
                   (3, 8, None, dt.date(2024, 1, 1), "null"), (4, 8, None, dt.date(2024, 1, 1), ""), (5, 8, None, dt.date(2024, 1, 1), None)]


def test_responses_without_a_user_are_no_user(spark):
    rows = [(str(i), "user_response", dt.datetime(2024, 3, 1), user, "e", "control", "m", None, None, 1) for i, user in enumerate(["a", None, "a"])]
    got = experiments.lift_timeline(spark.createDataFrame(rows, SCHEMAS["exp_events"])).first()
    assert (got.users_control, got.clicks_control) == (1, 3)
