"""Each query with a reference SQL statement agrees with DuckDB on the same tables."""

from pathlib import Path

import pytest

import questline
from questline.plans import jobs
from tests.compare import assert_same, duckdb_result

SQL_DIR = Path(questline.__file__).parent / "operators"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
# On the folder with repeated catalog titles the session fact must fail, so
# only results that do not look games up by title are compared there.
NEEDS_UNIQUE_TITLES = {"fact_sessions", "game_engagement", "warehouse_check"}


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, name):
    expected = duckdb_result(sf001, (SQL_DIR / f"{name}.sql").read_text())
    assert_same(getattr(jobs, name)(spark, sf001), expected)


@pytest.mark.parametrize("name", sorted(set(NAMES) - NEEDS_UNIQUE_TITLES))
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = str(data_root / "odd")
    expected = duckdb_result(odd, (SQL_DIR / f"{name}.sql").read_text())
    assert_same(getattr(jobs, name)(spark, odd), expected)


def test_repeated_titles_fail_the_session_fact(spark, data_root):
    with pytest.raises(ValueError, match="game_name"):
        jobs.fact_sessions(spark, str(data_root / "odd"))
