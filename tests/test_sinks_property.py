"""The ranking CSV file round-trips any name, checked on generated names."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kindred.session import new_output_dir
from kindred.sources.sinks import read_scores_csv, write_single_csv

NAMES = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"),
                min_size=0, max_size=12)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(NAMES, st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
                min_size=1, max_size=8))
def test_any_names_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "username string, score double")
    path = new_output_dir(spark, "test_csv_property") + "/csv"
    write_single_csv(df, path, [F.desc("score"), F.asc("username")])
    back = [(r.username, r.score) for r in read_scores_csv(spark, path).collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0].encode("utf-8")))
    assert back == want
