"""Extract summaries, sources and citations from stored news search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    to_date,
    transform,
)

from casewatch.functions.dates import month_of
from casewatch.functions.web import (
    extract_cited_urls,
    host_of,
    extract_search_sources,
    strip_white_space,
)
from casewatch.operators.ranking import top_per_group


def news_digest(responses: DataFrame) -> DataFrame:
    """Return each response's trimmed summary and its search result URLs in their original order."""
    return responses.select(
        "response_id",
        strip_white_space("content").alias("news_summary"),
        extract_search_sources("executed_tools").alias("sources"),
    )


def check_citations(responses: DataFrame) -> DataFrame:
    """Check whether each URL cited in a summary appears in that response's search results."""
    return (
        responses.filter(col("content").contains("http"))
        .withColumn("sources", extract_search_sources("executed_tools"))
        .withColumn("url", explode(extract_cited_urls("content")))
        .groupBy("response_id", "url")
        .agg(
            count("*").alias("mentions"),
            bool_or(array_contains("sources", col("url"))).alias("in_sources"),
        )
    )


def get_top_hosts(responses: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent hosts in each month's search results."""
    hosts = transform(extract_search_sources("executed_tools"), host_of)
    host_counts = (
        responses.withColumn("host", explode(hosts))
        .filter(col("host") != "")
        .groupBy(month_of(to_date("asked_at")).alias("month"), "host")
        .agg(
            count("*").alias("mentions"),
            count_distinct("response_id").alias("responses"),
        )
    )
    top_hosts = top_per_group(host_counts, ["month"], [desc("mentions"), "host"], top_n)
    return top_hosts.select("month", "position", "host", "mentions", "responses")
