"""The command line runs a named job and writes its result."""

from __future__ import annotations

import tempfile

import pytest

from paddock.__main__ import main
from paddock.plans import careers


def test_cli_writes_job_output(spark, tiny):
    out = tempfile.mkdtemp(prefix="paddock-cli-") + "/winners"
    main(["careers.race_winners", tiny, "--output", out])
    assert spark.read.parquet(out).count() == careers.run_race_winners(spark, tiny).count()


def test_cli_rejects_unknown_job(spark, tiny):
    with pytest.raises(SystemExit):
        main(["careers.no_such_job", tiny])
