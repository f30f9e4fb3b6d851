from __future__ import annotations

import pytest

from cadresync.llm.subwords import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark)
