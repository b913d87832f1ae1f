from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from postlens.llm.__main__ import main
from tests import tools
from tests.llm import corpus


def test_writes_full_report_and_refuses_to_overwrite(tmp_path):
    args = [
        "document_token_counts",
        tools.get_fixture_dir("sf0.001"),
        str(tmp_path / "counts"),
    ]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert len(pq.read_table(tmp_path / "counts")) == len(
        corpus.read_fixture_rows("documents", "sf0.001")
    )
