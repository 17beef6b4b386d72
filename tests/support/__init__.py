"""Synthetic test data and pure Python reference implementations shared across tests."""

import pytest

pytest.register_assert_rewrite("tests.support.stated")
