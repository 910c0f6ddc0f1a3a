"""Fixture for a dataset large enough for classifier evaluation."""

import pytest

from tests.conftest import sample_folder


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return sample_folder("sf0.1")
