"""Odd rows, an empty table and the folder of tokenizer files."""

from __future__ import annotations

import os

import pytest

from tests.llm.made_up import ODD, SCHEMA


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
