"""Check that every query with reference SQL returns the same rows as DuckDB running that SQL on the same tables."""

import pytest

from dealwright.catalog import QUERIES
from dealwright.sql_checks import get_reference_sql
from tests.support import INPUT_TABLES, assert_matches_sql, connect_duckdb

# Queries that join or sort unaggregated rows on a potentially skewed key.
SKEW_SENSITIVE_QUERIES = (
    "attribute_activities_to_deals",
    "complete_deal_patterns",
    "constraint_violations",
    "deals_analytics",
    "longest_silence",
    "loss_reasons",
    "manager_quality_scorecard",
    "transcribe_calls",
    "win_rate_by_segment",
    "winning_activity_sequences",
)


@pytest.fixture(scope="module")
def skewed_folder(sample_folder, tmp_path_factory) -> str:
    """Write a skewed copy of the sample: most activities on one won deal, many tied timestamps, and extra nulls."""
    won_deal_subquery = "(SELECT min(id) FROM deals WHERE stage_semantic_id = 'S')"
    column_overrides = {
        "activities": f"""if(id % 3 = 0, owner_id, {won_deal_subquery}) AS owner_id,
            CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN TIMESTAMP '2024-03-10 02:30:00' ELSE created END AS created,
            if(id % 2 = 0, (SELECT min(recording_url) FROM speech_responses), call_recording_url)
                AS call_recording_url""",
        "deals": """if(id % 2 = 0, 1, company_id) AS company_id, if(id % 3 = 0, NULL, contact_id) AS contact_id,
            if(id % 3 = 1, NULL, assigned_by_id) AS assigned_by_id, if(id % 5 = 0, NULL, currency_id) AS currency_id""",
    }
    folder = tmp_path_factory.mktemp("skewed")
    with connect_duckdb(sample_folder) as connection:
        for name in INPUT_TABLES:
            replace_clause = (
                f"REPLACE ({column_overrides[name]})"
                if name in column_overrides
                else ""
            )
            connection.execute(
                f"COPY (SELECT * {replace_clause} FROM {name}) TO '{folder}/{name}.parquet'"
            )
    return str(folder)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, sample_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_folder),
        get_reference_sql(QUERIES[name]),
        sample_folder,
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
def test_query_matches_reference_sql_with_skewed_keys(spark, skewed_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, skewed_folder),
        get_reference_sql(QUERIES[name]),
        skewed_folder,
    )
