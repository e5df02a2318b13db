"""Tables as SQL views and helpers callable by name from SQL."""

from __future__ import annotations

from support import assert_same_rows, data_dir
from mailpulse.functions.sql_functions import register_sql_functions
from mailpulse.plans.sql import reference_sql
from mailpulse.sources.tables import Tables

TEAM_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY team ASC NULLS FIRST) AS INT) AS marketing_key,
       upper(team) AS digital_marketing_team,
       upper(extract_place(team)) AS marketing_place
FROM (SELECT DISTINCT digital_marketing_team AS team FROM campaign_details) AS teams
"""


def test_sql_key_function_matches_rates(spark):
    tables = data_dir("odd")
    Tables(spark, tables).register_views()
    register_sql_functions(spark)
    df = spark.sql("""
        SELECT campaign_id, course_campaign_name, campaign_result_key(campaign_id, course_campaign_name) AS campaign_result_key,
               CAST(try_divide(CAST(sum(event_status) AS DOUBLE), CAST(count(event_status) AS DOUBLE)) * 100 AS INT)
                   AS campaign_actual_open_percent,
               sum(event_status) AS campaign_actual_open
        FROM email_open_events GROUP BY campaign_id, course_campaign_name""")
    assert_same_rows(df, tables, reference_sql("open_rate"))
