"""Tests for the library. All generated records are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
