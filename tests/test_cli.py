from types import SimpleNamespace

import pytest

from threadtide import cli


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(
        cli, "session_builder", lambda name: SimpleNamespace(getOrCreate=lambda: spark)
    )


def test_prints_result_by_default(awkward_forum, capsys):
    cli.main(["megathread_submissions", awkward_forum, "marker=ahoy"])
    assert "MEGATHREADS ahoy" in capsys.readouterr().out


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "top_authors The most active authors" in " ".join(
        capsys.readouterr().out.split()
    )


def test_job_help_lists_job_and_archive_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["top_authors", "--help"])
    assert {"limit=25", "start_year=2013"} <= set(capsys.readouterr().out.split())


def test_rejects_unknown_option_before_running_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["top_authors", "nowhere", "limt=3"])
    assert "one of: limit," in capsys.readouterr().err
