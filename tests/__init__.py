"""Library test suite. Set TEST_DATA_DIR to the sample data directory before running it."""

import pytest

pytest.register_assert_rewrite("tests.support")
