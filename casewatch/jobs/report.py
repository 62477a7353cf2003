"""Generate the Markdown surveillance report with indicators, recent time series and news."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from casewatch.analysis.report_data import report_dataset
from casewatch.collection.news import news_digest
from casewatch.folders import Folder
from casewatch.scratch import materialize

log = logging.getLogger(__name__)

_PERCENTAGE_LABELS = {
    "growth_pct": "Growth: latest 7 dates with cases against the 7 before",
    "mortality_pct": "Mortality",
    "icu_pct": "Admitted to intensive care",
    "vaccination_pct": "Vaccinated against COVID-19",
}
_BAR_WIDTH = 30


def surveillance_report(
    cases: DataFrame, responses: DataFrame, folder: str
) -> DataFrame:
    """Write a new, timestamped report to the folder and return its content as one row.

    ``payload`` is JSON that an analyst or a language model can use to write commentary. The job
    itself calls no external service. Earlier reports are kept.
    """
    latest_response = responses.orderBy(desc("asked_at"), desc("response_id")).limit(1)
    news = (
        news_digest(latest_response).select(struct("news_summary", "sources")).scalar()
    )
    summary = when(isnull("news"), "").otherwise(col("news.news_summary"))
    commentary_input = struct("metrics", "monthly_cases_all", "monthly_cases_by_sex")
    content = materialize(
        report_dataset(cases)
        .withColumn("news", news)
        .select(
            "daily_cases",
            "monthly_cases",
            "metrics",
            summary.alias("news_summary"),
            coalesce("news.sources", array()).alias("sources"),
            to_json(commentary_input, {"ignoreNullFields": "false"}).alias("payload"),
        )
    )
    now = datetime.now(UTC)
    markdown = render_report(content.first(), now)
    file_name = f"surveillance_report_{now:%Y%m%d_%H%M%S_%f}.md"
    log.info(
        "wrote %s", Folder(cases.sparkSession, folder).write_text(file_name, markdown)
    )
    return content.withColumn("report", lit(markdown))


def publish_state_reports(cases: DataFrame, folder: str) -> DataFrame:
    """Write one report record per state to a new folder as JSON Lines, and return the records."""
    records = materialize(report_dataset(cases, ["state"]))
    records.write.json(folder, ignoreNullFields=False)
    return records


def render_report(content: Row, written_at: datetime) -> str:
    """Render one row of report content as Markdown."""
    metrics = content.metrics
    lines = [
        "# Severe respiratory illness: surveillance report",
        "",
        f"Written on {written_at:%Y-%m-%d at %H:%M %Z}.",
        "",
        "## Indicators",
        "",
        "| Indicator | Value |",
        "|---|--:|",
        *(
            f"| {label} | {_format_percentage(metrics[name])} |"
            for name, label in _PERCENTAGE_LABELS.items()
        ),
        f"| Deaths | {metrics.deaths} |",
        f"| Cases | {metrics.total} |",
        "",
        "Rates are shares of all notified cases. The latest dates are still being entered, so",
        "growth tends to read low.",
        "",
        *_render_series_section("Daily cases", "Date", "%Y-%m-%d", content.daily_cases),
        *_render_series_section(
            "Monthly cases", "Month", "%Y-%m", content.monthly_cases
        ),
        "## News",
        "",
        content.news_summary or "No news summary is available.",
    ]
    if sources := [source for source in dict.fromkeys(content.sources) if source]:
        lines += ["", "## Sources", "", *(f"- {source}" for source in sources)]
    return "\n".join(lines) + "\n"


def _format_percentage(value: float | None) -> str:
    return "not available" if value is None else f"{value:.2f}%"


def _render_series_section(
    title: str, date_header: str, date_format: str, series: Sequence[Row]
) -> list[str]:
    max_cases = max((n_cases for _, n_cases in series), default=1)
    rows = (
        f"| {bucket:{date_format}} | {n_cases} | {'█' * max(_BAR_WIDTH * n_cases // max_cases, 1)} |"
        for bucket, n_cases in series
    )
    return [
        f"## {title}",
        "",
        f"| {date_header} | Cases | |",
        "|---|--:|---|",
        *rows,
        "",
    ]
