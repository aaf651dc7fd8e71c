"""End-to-end tests of the five-stage pipeline on synthetic and empty corpora."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from labelmill.cluster import create_local_dataframe
from labelmill.llm.frames import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows_preserved, make_documents


def write_tables(spark, folder, rows, labels) -> str:
    make_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels_df = create_local_dataframe(
        spark, labels, "doc_id bigint, quality int, toxic int"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # Synthetic data: every fifth text is made toxic by appending the invented insult "zorblax".
    rng = random.Random(0)
    texts = {
        i: " ".join(f"t{rng.randrange(500)}" for _ in range(60))
        for i in range(100, 300)
    }
    toxic_ids = set(range(100, 300, 5))
    texts |= {i: f"{texts[i]} zorblax" for i in toxic_ids}
    texts |= {400: texts[101], 401: texts[101], 402: f"{texts[102]} more"}
    rows = [
        *EDGE_CASE_ROWS[:-1],
        *((i, text, "en", "abcd"[i % 4]) for i, text in texts.items()),
    ]
    labels = [(i, i % 2, int(i in toxic_ids)) for i in range(100, 250)] + [
        (None, None, None)
    ]
    folder = write_tables(spark, tmp_path, rows, labels)

    docs, id_counts = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(run_stage(spark, docs, folder), name)
        id_counts.append(
            Counter(doc_id for doc_id, _ in assert_rows_preserved(docs, input_df))
        )
    assert Counter(row[0] for row in rows) - id_counts[0] == Counter(toxic_ids)
    assert id_counts[0] - id_counts[1] == Counter([1, 4, None, 101, 400])
    assert id_counts[1] - id_counts[2] == Counter([5, 402])
    assert (
        id_counts[3] <= id_counts[2] + id_counts[2]
        and 1.4 < id_counts[3].total() / id_counts[2].total() < 1.6
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert Counter(piece.doc_id for piece in pieces) == id_counts[3]
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)


def test_cli_writes_sequences_and_refuses_to_overwrite(spark, tmp_path, capsys):
    input_dir = write_tables(
        spark, tmp_path, [(1, "one text"), (2, "one text"), (3, "another")], []
    )
    args = [
        input_dir,
        str(tmp_path / "sequences"),
        "--stages",
        str(tmp_path / "stages"),
    ]
    corpus_pipeline.main(args)
    assert "toxicity: 3 rows\nexact_dedup: 2 rows\n" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="1"):
        corpus_pipeline.main(args)
    (sequence,) = spark.read.parquet(args[1]).collect()
    assert set(sequence.doc_ids) == {2, 3} and len(sequence.token_ids) == 4 * 2048


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
