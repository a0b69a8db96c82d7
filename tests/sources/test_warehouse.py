import uuid

import pytest
from pyspark.errors import AnalysisException
from tallymill.sources import warehouse
from tests.helpers import row_multiset, collect_rows

PEOPLE_SCHEMA = "name string, age int"


@pytest.fixture
def database(spark, folder):
    name = f"d{uuid.uuid4().hex}"
    warehouse.create_database(spark, name, folder("database"))
    return name


def test_hive_text_validation_rejects_rows_serialized_as_blank_lines(table):
    df = table("a string, b string", [(" ", "\t"), (" ", "")])
    result = warehouse.validate_for_hive_text(df)
    assert collect_rows(result.accepted) == [(" ", None)]
    assert collect_rows(result.rejected) == [(" ", "\t")]


def test_current_database_resolves_unqualified_names_and_resets_on_exit(
    spark, database
):
    with pytest.raises(AnalysisException, match="already exists"):
        with warehouse.current_database(spark, database):
            warehouse.create_table(spark, "members", PEOPLE_SCHEMA)
            warehouse.create_table(spark, "members", PEOPLE_SCHEMA)
    assert spark.catalog.currentDatabase() == "default"
    assert warehouse.get_table_schemas(spark, database) == {"members": PEOPLE_SCHEMA}


def test_insert_into_appends_by_column_name(spark, table, database):
    warehouse.create_table(spark, f"{database}.people", PEOPLE_SCHEMA)
    warehouse.insert_into(table(PEOPLE_SCHEMA, [("a", 1)]), f"{database}.people")
    warehouse.insert_into(
        table("age int, name string", [(1, "a")]), f"{database}.people"
    )
    assert row_multiset(spark.table(f"{database}.people")) == {("a", 1): 2}


def test_catalog_lists_databases_tables_and_functions_but_not_temp_views(
    spark, database
):
    warehouse.create_table(spark, f"{database}.people", PEOPLE_SCHEMA)
    spark.range(1).createOrReplaceTempView("session_view")
    catalog_df = warehouse.list_catalog_objects(spark, [database])
    assert row_multiset(
        catalog_df.filter("kind <> 'function' OR name = 'split'")
    ) == row_multiset(
        [
            ("database", None, database, None),
            ("table", database, "people", PEOPLE_SCHEMA),
            ("function", None, "split", None),
        ]
    )


def test_run_sql_executes_statements_in_order(spark):
    statements = [
        "CREATE OR REPLACE TEMPORARY VIEW evens AS SELECT id FROM numbers WHERE id % 2 = 0",
        "SELECT sum(id) FROM evens",
    ]
    assert collect_rows(
        warehouse.run_sql(spark, {"numbers": spark.range(5)}, statements)
    ) == [(6,)]
