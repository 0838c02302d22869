"""Test the corpus jobs against their reference SQL and through the CLI."""

import pytest

from boardflow.llm import sql
from boardflow.llm.__main__ import main
from boardflow.llm.decontamination import benchmark_contamination
from boardflow.llm.near_duplicates import near_duplicate_groups
from boardflow.llm.warc import archived_pages
from tests.comparison import assert_matches_sql, assert_same_rows, job_name
from tests.llm.corpus import stored_rows

JOB_SQL_CASES = [
    (near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS_SQL),
    (benchmark_contamination, sql.BENCHMARK_CONTAMINATION_SQL),
    (archived_pages, sql.ARCHIVED_PAGES_SQL),
]


@pytest.mark.parametrize(("job", "statement"), JOB_SQL_CASES, ids=job_name)
def test_job_matches_reference_sql(spark, medium_data, job, statement):
    assert_matches_sql(job(spark, medium_data), medium_data, statement)


def test_job_runs_from_cli(spark, small_data, tmp_path):
    main(["page_main_text", small_data, str(tmp_path / "texts")])
    output_df = spark.read.parquet(str(tmp_path / "texts"))
    assert_same_rows(
        output_df.select("page_id"), stored_rows(small_data, "pages", "page_id")
    )
