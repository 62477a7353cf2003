from __future__ import annotations

from casewatch.llm.short_seeds import find_short_anchors
from casewatch.llm.tables import saved
from casewatch.llm.tasks import SLICE_BYTES
from tests.builders import rows
from tests.llm.corpus import make_documents_df, generate_words, text
from tests.usage import stages_of


def test_common_passage_shuffles_at_most_one_record_per_document(spark):
    documents_df = make_documents_df(
        spark, {n: text(generate_words(1, 23)) for n in range(-5, 995)}
    )
    with stages_of(spark) as stages:
        anchors = rows(
            find_short_anchors(documents_df, 4, saved).selectExpr(
                "doc_id", "inline(anchors)"
            )
        )
    assert anchors == [
        (n, position, -5, position) for n in range(-4, 995) for position in range(20)
    ]
    assert max(stage.shuffleWriteRecords() for stage in stages) <= documents_df.count()


def test_shard_is_processed_in_bounded_batches_without_splitting_documents(spark):
    def get_batch_stats(batch):
        return [
            batch["doc_id"],
            batch["anchors"].value_lengths(),
            [batch.nbytes] * len(batch),
        ]

    documents_df = make_documents_df(
        spark, {n: text(generate_words(n % 100, 1003)) for n in range(200)}
    )
    stats = rows(
        find_short_anchors(
            documents_df,
            4,
            saved,
            get_batch_stats,
            "doc_id bigint, anchors int, bytes int",
        )
    )
    assert [row[:2] for row in stats] == [(n, 1000) for n in range(100, 200)]
    assert max(row[2] for row in stats) <= SLICE_BYTES
