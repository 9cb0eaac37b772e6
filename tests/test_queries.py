"""Check that every query with a SQL definition returns exactly the same result as that SQL."""

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module, resources

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from screenmart import queries
from screenmart.execution import map_concurrently
from screenmart.queries.definitions import load_sql_definition
from screenmart.queries.layers import (
    gold_data_catalog,
    gold_replace_files,
    gold_star_build,
    silver_clean,
)
from screenmart.queries.quality import quality_report
from tests.comparing import assert_matches_sql, run_duckdb
from tests.made_up import MALFORMED_AGES, make_screening, write_tables

SQL_DEFINED_QUERIES = [
    function
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if function.__module__ == module.name
    and (resources.files(queries) / "sql" / f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def inputs(spark, strained, small_tables, awkward_tables, empty_tables):
    return [(spark, small_tables), (strained, awkward_tables), (spark, empty_tables)]


def compare(query, session, folder):
    assert_matches_sql(
        query(session, folder), load_sql_definition(query.__name__), folder
    )


@pytest.fixture(scope="module")
def comparisons(request, inputs):
    """Run the selected tests' comparisons concurrently, since running small Spark jobs serially leaves cores idle."""
    items = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    selected_queries = [item.callspec.params["query"] for item in items]
    yield {
        query: [pool.submit(compare, query, *args) for args in inputs]
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_its_sql(query, comparisons):
    for future in comparisons[query]:
        future.result()


@pytest.mark.parametrize(
    "query, definition",
    [
        (gold_star_build, "fact_keys_and_measures"),
        (gold_replace_files, "facts_of_latest_deliveries"),
    ],
)
def test_fact_table_has_expected_keys_and_unique_ids(spark, inputs, query, definition):
    def assert_valid_fact_table(session, folder):
        fact_df = query(session, folder)
        assert_matches_sql(
            fact_df.drop("screening_id"), load_sql_definition(definition), folder
        )
        assert (
            fact_df.select("screening_id").dropna().distinct().count()
            == fact_df.count()
        )

    map_concurrently(spark, lambda args: assert_valid_fact_table(*args), inputs)


def test_malformed_age_fails_only_silver_job(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        {
            "screening_raw": [
                make_screening(age=age) for age in [*MALFORMED_AGES, "9" * 50]
            ]
        },
    )
    compare(quality_report, spark, folder)
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="Malformed int in column age"
    ):
        silver_clean(spark, folder)


def test_data_catalog_documents_and_profiles_every_column(spark, awkward_tables):
    entries = {
        (row.table_name, row.column_name): row
        for row in gold_data_catalog(spark, awkward_tables).collect()
    }
    assert len(entries) == 17 + 4 + 3 + 3 + 4
    assert all(entry.description and entry.domain for entry in entries.values())
    assert [entries["dim_demographics", name].domain for name in ("age", "gender")] == [
        "15 to 100",
        "m, f",
    ]
    countries = run_duckdb(load_sql_definition("dim_location"), awkward_tables)[
        "country"
    ].to_pylist()
    entry = entries["dim_location", "country"]
    assert (entry.raw_column, entry.data_type) == ("contry_of_res", "string")
    assert (entry.n_rows, entry.n_missing) == (len(countries), countries.count(None))
    assert entry.n_distinct == len(set(countries) - {None})
