from __future__ import annotations

from casewatch.llm.tables import saved, make_rolling_saver, staging
from tests.builders import rows


def test_rolling_saver_retains_only_latest_table(spark, scratch):
    save, df = make_rolling_saver(), spark.range(2)
    for _ in range(3):
        df = save(df.selectExpr("id + 10 AS id"))
    assert rows(df) == [(30,), (31,)]
    assert len(list(scratch.glob("table-*"))) == 1


def test_staging_cleans_up_temporary_tables_and_preserves_saved_results(spark, scratch):
    with staging() as stage_table:
        result_df = saved(stage_table(spark.range(2)))
    assert rows(result_df) == [(0,), (1,)]
    assert not list(scratch.glob("staging-*"))
