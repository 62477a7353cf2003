"""Detect source problems that an update would otherwise silently treat as "no new data"."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count_if,
    exists,
    lit,
    sort_array,
    when,
)

from casewatch.codebook import REQUIRED_HEADER
from casewatch.functions.parsing import whole_number
from casewatch.functions.web import extract_hrefs
from casewatch.operators.dedupe import last_per_key
from casewatch.operators.frames import evaluate_once
from casewatch.scratch import materialize
from casewatch.sources.extracts import SUFFIX, Extracts, has_columns

log = logging.getLogger(__name__)


def collect_source_warnings(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per ``problem`` and ``source``, and log the count of each problem type.

    The latest fetch of a portal page can be flagged ``empty_page`` or ``no_links``; for the latter,
    ``near_misses`` lists the hrefs that only resemble data links. A delivered file can be flagged
    ``not_extract``, ``incomplete`` or ``no_cases``. ``empty_portal`` and ``empty_folder`` have a
    null source and mean that no data links or no extracts were found at all.
    """
    page_checks = materialize(_find_page_problems(pages))
    file_checks = materialize(_find_file_problems(lines))
    problem = col("problem")
    empty_portal = _flag_if_none_usable(page_checks, problem.isNull(), "empty_portal")
    empty_folder = _flag_if_none_usable(
        file_checks, ~problem.eqNullSafe("not_extract"), "empty_folder"
    )
    near_misses = when(problem == "no_links", col("near_misses")).otherwise(array())
    warnings = (
        page_checks.unionByName(file_checks, allowMissingColumns=True)
        .unionByName(empty_portal.union(empty_folder), allowMissingColumns=True)
        .filter(problem.isNotNull())
        .select(problem, "source", near_misses.alias("near_misses"))
    )
    for problem_type, count in sorted(warnings.groupBy(problem).count().collect()):
        log.warning("%s: %d", problem_type, count)
    return warnings


def _find_page_problems(pages: DataFrame) -> DataFrame:
    """Check every fetch before keeping the latest per URL, to avoid shuffling the HTML."""
    has_link = exists("targets", lambda href: href.endswith(SUFFIX))
    is_empty = coalesce("html", lit("")) == ""
    near_misses = F.filter("targets", lambda href: href.rlike(rf"(?i)\Q{SUFFIX}\E"))
    fetches = evaluate_once(pages, "targets", extract_hrefs("html")).select(
        col("url").alias("source"),
        "fetched_at",
        "page_id",
        when(is_empty, "empty_page").when(~has_link, "no_links").alias("problem"),
        sort_array(array_distinct(when(~has_link, near_misses))).alias("near_misses"),
    )
    latest = last_per_key(fetches, ["source"], ["fetched_at", "page_id"])
    return latest.select("source", "problem", "near_misses")


def _find_file_problems(lines: DataFrame) -> DataFrame:
    extracts = Extracts.from_lines(lines)
    headers = extracts.headers.select(
        "source_file", has_columns(REQUIRED_HEADER).alias("complete")
    )
    case_ids = extracts.records(["NU_NOTIFIC"]).select(
        "source_file", whole_number("nu_notific").alias("case_id")
    )
    is_complete = bool_or("complete")
    problem = when(is_complete.isNull(), "not_extract").when(~is_complete, "incomplete")
    return (
        lines.select("source_file")
        .unionByName(headers, allowMissingColumns=True)
        .unionByName(case_ids, allowMissingColumns=True)
        .groupBy(col("source_file").alias("source"))
        .agg(problem.when(F.count("case_id") == 0, "no_cases").alias("problem"))
    )


def _flag_if_none_usable(
    sources: DataFrame, is_usable: Column, problem: str
) -> DataFrame:
    return sources.select(when(count_if(is_usable) == 0, problem).alias("problem"))
