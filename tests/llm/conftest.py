"""Shared fixtures for the corpus tests."""

import os

import pytest

from tillbook import joins
from tillbook.llm.common import lookups


@pytest.fixture(scope="session")
def tokenizers_present() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabularies")


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch, configure) -> None:
    """Treat every table as too large to broadcast, to simulate a large corpus."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def only_sieves(monkeypatch: pytest.MonkeyPatch, configure) -> None:
    """Treat lookup tables as too large to broadcast, but still broadcast their key prefilters."""
    monkeypatch.setattr(lookups, "_is_small", lambda *_: False)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(params=["broadcast", "sieved", "shuffled"])
def either_join(request: pytest.FixtureRequest) -> None:
    if request.param == "sieved":
        request.getfixturevalue("only_sieves")
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
