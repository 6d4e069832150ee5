"""Test data and slow, independent reference implementations for computing expected job output."""

import pytest

pytest.register_assert_rewrite("tests.support.compare", "tests.support.simplified")
