import pytest

from tests.conftest import get_data_dir


@pytest.fixture(scope="session")
def largest_dir():
    """Return a dataset path with enough labels to evaluate a classifier in all four languages."""
    return get_data_dir("sf0.1")
