"""Tests for the CLI that runs a single corpus operator."""

from __future__ import annotations

import pytest

from labelmill.llm.__main__ import main
from labelmill.llm.queries import EXACT_DUPLICATES_SQL
from tests.comparing import assert_matches_sql


def test_writes_output_and_refuses_to_overwrite(
    spark, supplied_folder, tmp_path, capsys
):
    args = ["exact_duplicates", supplied_folder, str(tmp_path / "verdicts")]
    assert main(args) == 0
    assert main(args) == 1 and "exists already" in capsys.readouterr().err
    assert_matches_sql(
        spark.read.parquet(args[2]), EXACT_DUPLICATES_SQL, supplied_folder
    )


def test_error_names_missing_table(spark, tmp_path, capsys):
    assert main(["url_verdicts", str(tmp_path), str(tmp_path / "verdicts")]) == 1
    assert "pages.parquet" in capsys.readouterr().err


def test_help_lists_queries_but_not_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "packed_pieces" in help_text and "pack_pieces" not in help_text
