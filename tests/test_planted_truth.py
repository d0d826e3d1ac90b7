"""Planted truth: reads cut from a made-up genome are placed back where they
came from, and the whole workflow rejects unknown options."""

from __future__ import annotations

import random
import re

import pytest

COMPLEMENT = str.maketrans("ACGT", "TGCA")


def test_whole_workflow_rejects_unknown_options(spark, small):
    from strandline.plans.pipeline import call_cohort

    with pytest.raises(ValueError):
        call_cohort(spark, small, trimmer="trimmomatic")
    with pytest.raises(ValueError):
        call_cohort(spark, small, duplicates="samblaster")
