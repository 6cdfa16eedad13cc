"""Import of source files: made-up files with every awkward value arrive unchanged."""

import pytest

from reelfeat.operators.charts import monthly_places
from reelfeat.operators.profile import column_profile
from reelfeat.operators.words import keywords
from reelfeat.plans.import_jobs import import_source_files, source_files_import


@pytest.fixture
def files(tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "user_id,movie_id,rating,ts,ingested_at\n"
        '1,2," 3.5 ",100,2024-01-02 03:04:05.000006\n1,2,"",100,2024-01-02 03:04:05.000006\n1,,,,\n')
    (tmp_path / "movies.csv").write_text(
        'movie_id,title,genres\n1,"Say ""hi"", \\ é \U0001f600",\n2,"",a|b\n', encoding="utf-8")
    (tmp_path / "survey_responses.json").write_text('{"response_id": 1, "gender": "", "age": 20.5}\n{}\n')
    (tmp_path / "text_lines").mkdir()
    (tmp_path / "text_lines" / "a.txt").write_bytes(b"one\n\n  two\r\n\tthree \n")
    return tmp_path


def test_values_arrive_unchanged(spark, files):
    tables = import_source_files(spark, str(files), str(files / "out"))
    ratings = {(r["movie_id"], r["rating"], r["ingested_at"] and r["ingested_at"].microsecond)
               for r in tables["ratings"].collect()}
    assert ratings == {(2, " 3.5 ", 6), (2, "", 6), (None, None, None)}
    assert {tuple(r) for r in tables["movies"].collect()} == {
        (1, 'Say "hi", \\ é \U0001f600', None), (2, "", "a|b")}
    assert [r["gender"] for r in tables["survey_responses"].orderBy("response_id").collect()] == [None, ""]
    assert sorted(r["line"] for r in tables["text_lines"].collect()) == ["", "\tthree ", "  two\r", "one"]


def test_profile_of_an_empty_table_and_of_signed_zeros(spark):
    rows = spark.createDataFrame([(0.0, "x"), (-0.0, "x")], "`a b` double, value string")
    assert {tuple(r) for r in column_profile(rows).collect()} == {("a b", 2, 0, 1, None), ("value", 2, 0, 1, 2)}
    assert {tuple(r) for r in column_profile(rows.limit(0)).collect()} == {
        ("a b", 0, 0, 0, None), ("value", 0, 0, 0, 0)}


def test_profile_reads_each_column_alone(spark):
    rows = spark.createDataFrame([(1, "x", 2.5), (1, None, 2.5)], "a long, b string, c double")
    profile = column_profile(rows)
    assert "Generate" not in profile._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in profile.collect()} == {
        ("a", 2, 0, 1, None), ("b", 2, 1, 1, 1), ("c", 2, 0, 1, None)}


def test_places_look_back_one_calendar_month_only(spark):
    january, february, april = 0, 31 * 86_400, 90 * 86_400
    rows = spark.createDataFrame([(1, january), (1, january), (2, january), (2, february), (1, april), (3, -1)],
                                 "movie_id long, ts long")
    assert {(str(r["month"]), r["movie_id"], r["rank"], r["previous_rank"])
            for r in monthly_places(rows).collect()} == {
        ("1969-12-01", 3, 1, None), ("1970-01-01", 1, 1, None), ("1970-01-01", 2, 2, None),
        ("1970-02-01", 2, 1, 2), ("1970-04-01", 1, 1, None)}


def test_keywords_prefer_words_of_few_sources(spark):
    lines = spark.createDataFrame([("a", "the the the,cat"), ("b", "the|dog dog"), ("c", "")],
                                  "source string, line string")
    found = {(r["source"], r["rank"]): r["word"] for r in keywords(lines, "source", 1).collect()}
    assert found == {("a", 1): "the", ("b", 1): "dog"}
