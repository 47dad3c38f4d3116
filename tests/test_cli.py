from types import SimpleNamespace

import pandas as pd
import pytest

from loadloom import cli
from loadloom.jobs import JOBS
from loadloom.session import get_checkpoint_dir


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) < set(capsys.readouterr().out.split())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "shared"}, sparkContext=context
            )
        )
        == "shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
