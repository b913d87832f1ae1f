from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

_UNPICKLE_SCRIPT = """
import pickle, sys
sys.modules["postlens"] = None
while sys.stdin.buffer.peek():
    pickle.load(sys.stdin.buffer)
"""


@pytest.fixture(scope="package", autouse=True)
def executors_need_no_copy_of_the_package():
    """Check that everything these tests send to Python workers can be unpickled without importing the library."""
    payloads = set()
    original_dumps = CloudPickleSerializer.dumps

    def dumps_spy(serializer, value) -> bytes:
        payload = original_dumps(serializer, value)
        # A large function is pickled again as a handle to its broadcast, which only a worker can resolve.
        if not isinstance(value, Broadcast):
            payloads.add(payload)
        return payload

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dumps_spy)
        yield
    subprocess.run(
        [sys.executable, "-c", _UNPICKLE_SCRIPT], input=b"".join(payloads), check=True
    )
