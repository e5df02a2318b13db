"""Column helpers made callable by name from Spark SQL.

The functions are SQL-bodied temporary functions, so a query that calls them
is planned and code-generated like any built-in expression; no Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    "extract_place": (
        "team STRING",
        "STRING",
        "get(split(regexp_replace(team, '_+$', ''), '_'), 1)",
    ),
    "campaign_result_key": (
        "campaign_id BIGINT, course_campaign_name STRING",
        "STRING",
        "concat(CAST(campaign_id AS STRING), '_', course_campaign_name)",
    ),
}
"""Name: (parameters, result type, body)."""


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the helpers as temporary functions of the session; returns their names."""
    for name, (params, result, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {result} RETURN {body}")
    return list(SQL_FUNCTIONS)
