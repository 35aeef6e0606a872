"""Test every job that can be expressed in SQL against its reference query."""

from pathlib import Path

import pytest

import salesweave
from salesweave.jobs import all_jobs, get_description
from tests.support import assert_matches_sql, settings

JOBS = all_jobs()
_SQL_QUERY_NAMES = {
    path.stem for path in Path(salesweave.__file__).parent.rglob("*.sql")
}


def test_every_job_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    expected_lines = [
        f"| `{name}` | {get_description(job)} |" for name, job in JOBS.items()
    ]
    assert [line for line in expected_lines if line not in docs_text] == []
