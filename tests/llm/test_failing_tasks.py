"""Tests that results are unchanged when every input task fails partway and is retried."""

from __future__ import annotations

from pyspark import TaskContext

from labelmill.llm import recipe
from labelmill.llm.jaccard_join import find_jaccard_clusters
from labelmill.llm.packing import pack_pieces
from tests.comparing import assert_same_rows
from tests.llm.corpora import PROSE, make_documents
from tests.llm.test_jaccard_join import brute_force_jaccard_join

ROWS = [(i, f"{PROSE} {i % 7}" if i % 3 else f"text {i % 50}") for i in range(600)]


def inject_task_failures(docs):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("A made-up failure")

    return docs.mapInArrow(fail_first_attempt, docs.schema)


def test_jaccard_join_is_unaffected_by_task_retries(spark):
    assert_same_rows(
        find_jaccard_clusters(inject_task_failures(make_documents(spark, ROWS))),
        brute_force_jaccard_join(ROWS),
    )


def test_packing_is_unaffected_by_task_retries(spark):
    docs = make_documents(spark, ROWS)
    retried_df, baseline_df = (
        pack_pieces(recipe.build_token_chunks(df), 64)
        for df in (inject_task_failures(docs), docs)
    )
    assert sorted(retried_df.collect()) == sorted(baseline_df.collect())
