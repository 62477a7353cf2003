"""Archive cases that the publisher has dropped from its reissued extracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, substring_index

from casewatch.cases import select_keyed_rows
from casewatch.jobs.tables import CASES, WITHDRAWN_CASES
from casewatch.operators.dedupe import last_per_key
from casewatch.operators.joins import lookup_join
from casewatch.scratch import staged
from casewatch.sources.store import Store

log = logging.getLogger(__name__)

_EXTRACT_PUBLICATION_ORDER = ("published_at", "source_file")


def remove_withdrawn_cases(raw: DataFrame, store: Store) -> DataFrame:
    """Move withdrawn cases from the case table to the archive and return the archived rows.

    A file's series is its name up to the first hyphen. A case is withdrawn if it appears in
    ``raw`` but not in the latest extract of any series. Both tables are updated in one atomic
    commit, so an interrupted run cannot lose cases.
    """
    series = substring_index("source_file", "-", 1).alias("series")
    latest_extracts = last_per_key(
        raw.select(series, *_EXTRACT_PUBLICATION_ORDER).distinct(),
        ["series"],
        _EXTRACT_PUBLICATION_ORDER,
    )
    with staged(latest_extracts.select("source_file", "series")) as latest_files:
        joined_df = lookup_join(
            select_keyed_rows(raw, _EXTRACT_PUBLICATION_ORDER),
            latest_files,
            ["source_file"],
            "left",
        )
        last_file = F.max(struct(*_EXTRACT_PUBLICATION_ORDER))["source_file"].alias(
            "last_file"
        )
        per_case_df = joined_df.groupBy("case_id").agg(
            last_file, count("series").alias("current_rows")
        )
        with staged(
            per_case_df.filter("current_rows = 0")
        ) as withdrawn_df, store.commit() as txn:
            existing_df = txn.read_matching(CASES, withdrawn_df, "case_id")
            archived_df = txn.append(
                WITHDRAWN_CASES, existing_df.join(withdrawn_df, "case_id")
            )
            txn.replace_keys(CASES, archived_df.select("case_id"), existing_df.limit(0))
    log.info(
        "moved %d cases to the table %s", archived_df.count(), WITHDRAWN_CASES.name
    )
    return archived_df
