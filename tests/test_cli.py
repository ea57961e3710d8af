"""The command-line runner lists and runs jobs."""

from __future__ import annotations

from lodestar.__main__ import main


def test_runs_a_job(spark, root, capsys):
    assert main(["corpus_stats", root, "--show", "1"]) == 0
    assert "corpus_stats: 1 rows" in capsys.readouterr().out
