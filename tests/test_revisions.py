"""Test diffs between extract versions using synthetic cases."""

from __future__ import annotations

from casewatch.quality.revisions import diff_extract_versions
from tests.builders import rows
from tests.usage import stages_of


def make_two_extract_versions(spark, n_rows: int, key: str = "id DIV 2"):
    """Build two extract versions of `n_rows` rows that differ in the first row's `observa`."""
    return spark.range(2 * n_rows).selectExpr(
        "concat('a-', id % 2) AS source_file",
        "id DIV 2 AS source_row",
        "TIMESTAMP_NTZ '2025-01-01' AS published_at",
        f"string({key}) AS nu_notific",
        "IF(id = 1, 'corrected', string(id DIV 2)) AS observa",
    )


def test_diff_parallelism_scales_with_file_size(spark):
    with stages_of(spark) as stages:
        changes = rows(diff_extract_versions(make_two_extract_versions(spark, 200_000)))
    assert changes == [("a-1", 0, "a-0", "changed", ["observa"])]
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) <= 50_000
    )


def test_hot_key_does_not_cause_shuffle_skew(spark):
    with stages_of(spark) as stages:
        changes = rows(
            diff_extract_versions(make_two_extract_versions(spark, 100_000, key="7"))
        )
    assert changes == [("a-1", 7, "a-0", "changed", ["observa"])]
    assert max(stage.shuffleReadRecords() for stage in stages) < 20_000
