"""Track changes to cases across successive published files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    create_map,
    equal_null,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
    zip_with,
)

from casewatch.analysis.indicators import (
    RATE_NUMERATORS,
    COUNT_COLUMNS,
    build_count_aggs,
)
from casewatch.cases import decode, select_keyed_rows, get_raw_fields
from casewatch.codebook import CASE_VALUE_COLUMNS, FILE_ORDER, PUBLICATION_ORDER
from casewatch.functions.columns import zero_if_null, quoted
from casewatch.functions.parsing import nullify_missing_items
from casewatch.functions.rates import percent
from casewatch.operators.changes import build_version_history
from casewatch.operators.dedupe import last_per_key
from casewatch.operators.frames import repartition_by_row_count, evaluate_once
from casewatch.operators.joins import lookup_join
from casewatch.scratch import materialize

_MAX_FULL_ROWS_PER_TASK = 50_000
_ROWS_PER_SAMPLE = 1000


def build_case_history(raw_df: DataFrame) -> DataFrame:
    """Return every distinct published version of each case with its validity period."""
    versions = last_per_key(decode(raw_df), ["case_id", "published_at"], FILE_ORDER)
    return build_version_history(
        versions, "case_id", "published_at", CASE_VALUE_COLUMNS
    )


def compute_point_in_time_indicators(raw_df: DataFrame) -> DataFrame:
    """Compute totals and rates from the latest version of each case as of every publication.

    Each version contributes +1 when published and -1 when superseded, so all point-in-time totals
    can be computed as running sums over one row per publication.
    """
    rows = select_keyed_rows(
        raw_df, [*PUBLICATION_ORDER, "outcome", "icu", "covid_vaccinated"]
    )
    replaced_at = lead("published_at").over(
        Window.partitionBy("case_id").orderBy("published_at")
    )
    deltas = create_map(lit(1), "published_at", lit(-1), "replaced_at")
    cumulative_window = Window.orderBy("moment")
    return (
        last_per_key(rows, ["case_id", "published_at"], FILE_ORDER)
        .withColumn("replaced_at", replaced_at)
        .select("*", explode(deltas).alias("sign", "moment"))
        .filter(isnotnull("moment"))
        .groupBy("moment", "sign")
        .agg(*build_count_aggs())
        .groupBy("moment")
        .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in COUNT_COLUMNS))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in COUNT_COLUMNS}
        )
        .select(
            col("moment").alias("published_at"),
            col("cases").alias("total"),
            "deaths",
            *(
                percent(numerator, "cases").alias(rate)
                for rate, numerator in RATE_NUMERATORS.items()
            ),
        )
    )


def ignored_corrections(raw_df: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the fields where a case's latest row differs from its row in an insert-only table.

    An insert-only table retains the stored row if one exists, and otherwise the case's first row.
    """
    values = struct(*CASE_VALUE_COLUMNS)
    version = values.alias("version")
    first_and_latest = (
        decode(raw_df)
        .groupBy("case_id")
        .agg(
            F.min(struct(*FILE_ORDER, version))["version"].alias("first"),
            F.max(struct(*PUBLICATION_ORDER, version))["version"].alias("latest"),
        )
    )
    stored = cases.select("case_id", values.alias("held")).hint("merge")
    retained = coalesce("held", "first")
    latest = col("latest")
    field_comparisons = (
        struct(lit(name), retained[name].cast("string"), latest[name].cast("string"))
        for name in CASE_VALUE_COLUMNS
    )
    return (
        first_and_latest.join(stored, "case_id", "left")
        .filter(retained != latest)
        .select(
            "case_id",
            inline(array(*field_comparisons)).alias(
                "field", "kept_value", "latest_value"
            ),
            isnotnull("held").alias("stored"),
        )
        .filter(~col("kept_value").eqNullSafe(col("latest_value")))
    )


def diff_extract_versions(raw_df: DataFrame) -> DataFrame:
    """Return the cases added, removed or changed between consecutive versions of an extract.

    Each row is replicated for comparison with the previous and next versions, where they exist, so
    all comparisons share one shuffle and single-version extracts never enter it. Full rows are
    sorted only after that shuffle, with a bounded number of rows per task.
    """
    fields = sorted(set(get_raw_fields(raw_df)) - {"nu_notific"})
    version_pairs = materialize(_pair_consecutive_versions(raw_df))
    (n_rows,) = version_pairs.select(zero_if_null(F.sum("n_rows"))).first()
    paired_rows = lookup_join(raw_df, version_pairs.drop("n_rows"), ["source_file"])
    rows = select_keyed_rows(
        paired_rows,
        [*FILE_ORDER, "previous_file", "later_file"],
        content=array(*map(quoted, fields)),
    )
    rows = lookup_join(
        rows,
        materialize(_find_skewed_case_cutoffs(paired_rows)),
        ["source_file", "case_id"],
        "left",
    )
    rows = rows.filter("coalesce(source_row <= early_row, true)").drop("early_row")
    rows = repartition_by_row_count(
        rows, ["case_id", "later_file"], n_rows, _MAX_FULL_ROWS_PER_TASK
    )
    old, new = col("old"), col("new")
    diffs = (
        rows.groupBy("case_id", "later_file", "previous_file")
        .agg(
            _first_content_from_file("previous_file").alias("old"),
            _first_content_from_file("later_file").alias("new"),
        )
        .filter(~old.eqNullSafe(new))
    )

    equal_mask = zip_with(
        nullify_missing_items("old"), nullify_missing_items("new"), equal_null
    )
    changed_fields = zip_with(
        lit(fields), equal_mask, lambda name, equal: when(~equal, name)
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        evaluate_once(
            diffs, "changed_fields", coalesce(array_compact(changed_fields), array())
        )
        .filter((change_type != "changed") | (size("changed_fields") > 0))
        .select(
            col("later_file").alias("source_file"),
            "case_id",
            "previous_file",
            change_type.alias("change"),
            "changed_fields",
        )
    )


def _first_content_from_file(file_col: str) -> Column:
    """Build an aggregate for the ``content`` of the first row from the file in ``file_col``."""
    return min_by(
        "content", when(col("source_file") == col(file_col), col("source_row"))
    )


def _find_skewed_case_cutoffs(raw_df: DataFrame) -> DataFrame:
    """Return an ``early_row`` cutoff for each case duplicated enough within a file to cause skew.

    No row after the cutoff can be the case's first, so sampling does not affect the final diff.
    """
    sampled = raw_df.filter(pmod(xxhash64(*FILE_ORDER), lit(_ROWS_PER_SAMPLE)) == 0)
    return (
        select_keyed_rows(sampled, FILE_ORDER)
        .groupBy("source_file", "case_id")
        .agg(
            F.min("source_row").alias("early_row"),
            F.max("source_row").alias("late_row"),
        )
        .filter("early_row < late_row")
        .drop("late_row")
    )


def _pair_consecutive_versions(raw_df: DataFrame) -> DataFrame:
    """Pair consecutive extract versions, with one row per file in each pair and its ``n_rows``."""
    extract_window = Window.partitionBy(substring_index("source_file", "-", 1))
    file_info = struct("source_file", "n_rows")
    previous_file_info = lag(file_info).over(
        extract_window.orderBy("issued", "source_file")
    )
    return (
        raw_df.groupBy("source_file")
        .agg(F.max("published_at").alias("issued"), count("*").alias("n_rows"))
        .select(file_info.alias("later"), previous_file_info.alias("previous"))
        .select(
            col("later.source_file").alias("later_file"),
            col("previous.source_file").alias("previous_file"),
            inline(array("previous", "later")),
        )
        .dropna()
    )
