"""Tests that Python code sent to executors can be deserialized without this package installed."""

import subprocess
import sys

from pyspark.serializers import CloudPickleSerializer

from tidefit.plans import evaluation, training

ISOLATED_UNPICKLE_SCRIPT = """
import pathlib, pickle, sys
sys.modules["tidefit"] = None
for file in pathlib.Path().iterdir():
    pickle.loads(file.read_bytes())
"""


def test_task_code_deserializes_without_package(spark, small, tmp_path, monkeypatch):
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def capture_dumps(serializer, value):
        payloads.append(original_dumps(serializer, value))
        return payloads[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", capture_dumps)
    for job in (
        training.tuning_report,
        training.per_segment_models,
        evaluation.auc_bootstrap_interval,
    ):
        job(spark, small)

    assert payloads
    for i, payload in enumerate(payloads):
        (tmp_path / str(i)).write_bytes(payload)
    subprocess.run(
        [sys.executable, "-c", ISOLATED_UNPICKLE_SCRIPT], cwd=tmp_path, check=True
    )
