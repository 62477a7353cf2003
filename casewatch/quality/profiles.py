"""Data profiling for raw notifications. Each profile processes all of its columns together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    when,
)

from casewatch.cases import get_first_rows, get_raw_fields, select_attributes
from casewatch.codebook import CODED_FIELDS, FILE_ORDER, REQUIRED_FIELDS
from casewatch.functions.columns import (
    zero_if_null,
    quoted,
    integer_divide,
    sum_if,
    sum_columns,
)
from casewatch.functions.dates import month_of
from casewatch.functions.parsing import digit_code, present, type_name, type_rank
from casewatch.functions.rates import percent
from casewatch.operators.frames import constant_rows, with_totals
from casewatch.operators.ranking import number_rows, top_per_group
from casewatch.scratch import materialize

BLOCK_SIZE = 10
COUNTED_FIELDS = (
    *(field.raw_name for field in CODED_FIELDS.values()),
    "hospital",
    "sg_uf",
)

# Source fields for the indicators. Codes 1 and 2 are informative for all; 3 only for the outcome.
INDICATOR_FIELDS = ("evolucao", "hospital", "uti", "vacina_cov", "vacina")
IGNORED_CODE = 9


def unpivot_fields(raw_df: DataFrame) -> DataFrame:
    """Unpivot the raw fields into one (``position``, ``value``) row per input row and field."""
    values = array(*map(quoted, get_raw_fields(raw_df))).cast("array<string>")
    return raw_df.select(posexplode(values).alias("position", "value"))


def join_all_fields(raw_df: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Add ``column_name`` to statistics keyed by ``position``, keeping fields that have none."""
    fields = constant_rows(
        raw_df.sparkSession, "position", column_name=get_raw_fields(raw_df)
    )
    return fields.join(column_stats, "position", "left")


def select_column_block(
    raw_df: DataFrame, block: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Select a block of raw fields by zero-based index, for paging through a wide table."""
    return raw_df.select(
        *map(
            quoted,
            get_raw_fields(raw_df)[block * block_size : (block + 1) * block_size],
        )
    )


def column_profile(raw_df: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return each raw field's position, block, non-null and missing counts, and inferred type."""
    column_stats = (
        unpivot_fields(raw_df)
        .withColumn("rank", type_rank("value"))
        .groupBy("position")
        .agg(
            count("rank").alias("filled"),
            count_if(isnull("rank")).alias("unfilled"),
            F.max("rank").alias("widest"),
        )
    )
    return join_all_fields(raw_df, column_stats).select(
        "column_name",
        col("position").cast("bigint"),
        integer_divide("position", block_size).alias("block"),
        zero_if_null("filled").alias("non_null"),
        zero_if_null("unfilled").alias("missing"),
        type_name("widest").alias("data_type"),
    )


def value_counts(
    raw_df: DataFrame, columns: Sequence[str] = COUNTED_FIELDS
) -> DataFrame:
    """Count each distinct raw value per column, ranked by descending frequency.

    Missing values are grouped under null and excluded from the ``filled_pct`` denominator.
    """
    counts = (
        raw_df.unpivot([], list(columns), "column_name", "text")
        .groupBy("column_name", present("text").alias("value"))
        .agg(count("*").alias("occurrences"))
    )
    order = [desc("occurrences"), asc_nulls_last("value")]
    has_value = isnotnull("value")
    occurrences = col("occurrences")
    ranked = number_rows(
        counts, order, ["column_name"], filled=sum_if(has_value, occurrences)
    )
    filled_pct = when(has_value, percent(occurrences, "filled")).alias("filled_pct")
    return ranked.select(*counts.columns, filled_pct, "position")


def extract_preview(raw_df: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the raw values of the required fields for the first and last rows of each file."""
    rows = raw_df.select(*FILE_ORDER, *REQUIRED_FIELDS)
    head, tail = (
        top_per_group(rows, ["source_file"], [order], n_rows).withColumn(
            "side", lit(side)
        )
        for side, order in (("head", asc("source_row")), ("tail", desc("source_row")))
    )
    side_window = Window.partitionBy("source_file", "side").orderBy("source_row")
    position = row_number().over(side_window).cast("bigint").alias("position")
    return head.unionByName(tail).select(
        "source_file", "side", position, "source_row", *REQUIRED_FIELDS
    )


def field_completeness(raw_df: DataFrame) -> DataFrame:
    """Count missing, ignored, informative and invalid codes by notifying state, month and field."""
    code, case_count = col("code"), col("count")
    is_informative = code.isin(1, 2) | ((code == 3) & (col("field") == "evolucao"))
    codes = {name: digit_code(name) for name in INDICATOR_FIELDS}
    return (
        get_first_rows(raw_df, "care_state", "notified_on", **codes)
        .groupBy(
            col("care_state").alias("state"),
            month_of("notified_on").alias("month"),
            *codes,
        )
        .count()
        .unpivot(["state", "month", "count"], list(codes), "field", "code")
        .groupBy("state", "month", "field")
        .agg(
            F.sum(case_count).alias("cases"),
            sum_if(code.isNull(), case_count).alias("missing"),
            sum_if(code == IGNORED_CODE, case_count).alias("ignored"),
            sum_if(is_informative, case_count).alias("informative"),
            sum_if(~is_informative & (code != IGNORED_CODE), case_count).alias(
                "invalid"
            ),
        )
        .withColumn("informative_pct", percent("informative", "cases"))
    )


def code_distribution_drift(raw_df: DataFrame) -> DataFrame:
    """Compute the total variation distance of each file's label distribution from the first file's.

    Both distributions sum to 1, so the distance equals the sum of the positive differences from
    the baseline. Labels absent from a file therefore need no row.
    """
    group_cols = ["source_file", "field"]
    distributions = materialize(
        select_attributes(raw_df, ["source_file", *CODED_FIELDS])
        .groupBy("source_file", *CODED_FIELDS)
        .count()
        .unpivot(["source_file", "count"], list(CODED_FIELDS), "field", "label")
        .fillna({"label": ""})
        .groupBy(*group_cols, "label")
        .agg(*sum_columns("count"))
        .withColumn("row_count", F.sum("count").over(Window.partitionBy(*group_cols)))
        .withColumn("share", col("count") / col("row_count"))
    )
    is_baseline = col("source_file") == col("first_file")
    annotated = with_totals(distributions, first_file=F.min("source_file"))
    baseline = annotated.filter(is_baseline).select(
        "field", "label", col("share").alias("base")
    )
    return (
        annotated.filter(~is_baseline)
        .join(baseline, ["field", "label"], "left")
        .groupBy(*group_cols, "row_count")
        .agg(
            F.sum(_positive_part(col("share") - zero_if_null("base"))).alias("distance")
        )
    )


def _positive_part(value: Column) -> Column:
    return greatest(value, lit(0.0))
