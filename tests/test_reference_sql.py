"""Each query that has reference SQL gives the same rows as DuckDB."""

import os

import duckdb
import pytest

from revlens.plans import queries, reference_sql
from tests.conftest import assert_rows_close, normalize, rows_of, sort_key

TABLES = ("product_reviews", "labelled_sentences", "review_requests", "scoring_times", "prediction_log", "acceptance_cases",
          "model_terms", "deployed_models")


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_reference_sql(spark, tables, duck, name):
    got_df = getattr(queries, name)(spark, tables)
    got = rows_of(got_df)
    cur = duck.execute(reference_sql.sql(name))
    want = sorted((tuple(normalize(x) for x in r) for r in cur.fetchall()), key=sort_key)
    assert [d[0] for d in cur.description] == got_df.columns
    assert_rows_close(got, want)
