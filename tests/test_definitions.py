"""Test that every query with a reference SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.banks import make_customer, write_bank
from tests.comparing import assert_same_table, run_sql
from tierwise.cli import JOBS, REPORTS
from tierwise.definitions import load_sql_definitions
from tierwise.jobs.customer_scoring import base_csv_handover

DEFINITIONS = load_sql_definitions()
QUERIES = {
    query.__name__: query
    for query in (*JOBS, *REPORTS, base_csv_handover)
    if query.__name__ in DEFINITIONS
}


@pytest.fixture(scope="class")
def results(request, spark, bank):
    """Run the class's selected queries concurrently, since each leaves most cores idle."""
    tests = [test for test in request.session.items if test.cls is request.cls]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda query: query(spark, bank).toArrow(), QUERIES[name])
            for name in (test.callspec.params["name"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
class MatchesItsDefinition:
    def test_query(self, bank, results, name):
        assert_same_table(results[name].result(), run_sql(bank, DEFINITIONS[name]))


class TestOnTheSampleTables(MatchesItsDefinition):
    @pytest.fixture(scope="class")
    @classmethod
    def bank(cls, sample_bank):
        return sample_bank


class TestOnOddRowsSpreadOverManyTasks(MatchesItsDefinition):
    @pytest.fixture(scope="class")
    @classmethod
    def bank(cls, odd_bank, many_tasks_for_class):
        return odd_bank


@pytest.mark.parametrize(
    "master", [[], [make_customer(1)]], ids=["no customer", "one customer"]
)
@pytest.mark.parametrize(
    "name",
    [
        "register_sources",
        "source_quality_profile",
        "source_reconciliation",
        "portfolio_profile",
        "base_csv_handover",
        "impute_missing_values",
        "scale_numeric_features",
        "one_hot_categories",
        "score_auc_roc",
        "activation_waves",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, tmp_path, name, master):
    bank = write_bank(tmp_path, clientes=master)
    assert_same_table(
        QUERIES[name](spark, bank).toArrow(), run_sql(bank, DEFINITIONS[name])
    )
