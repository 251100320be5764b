"""Test target label validation for the tree models trained on location and date features."""

from dataclasses import replace

import numpy as np
import pytest
from fieldmark.plans import preparation
from fieldmark.runtime import run_in_parallel, materialize
from fieldmark.sources.tables import read_table
from fieldmark.validation import InputError


def test_strict_mode_error_lists_unexpected_labels(spark, sample_dir, empty_dir):
    with pytest.raises(InputError, match="' N-H'"):
        preparation.unexpected_target_values(spark, sample_dir, strict=True)
    assert preparation.unexpected_target_values(spark, empty_dir, strict=True).isEmpty()
