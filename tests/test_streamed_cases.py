"""The cases stream on a few made-up export files."""

import os

import pytest
from docketry.sources.store import TableStore
from docketry.streaming.incremental_cases import MAX_FILES_PER_TRIGGER, NOT_READ, stream_cases

LOOKUP = "case_type string, subtype string"


def test_a_batch_may_not_hold_more_files_than_row_numbers_allow(spark, tmp_path):
    with pytest.raises(ValueError, match="files_per_trigger"):
        stream_cases(spark, str(tmp_path), TableStore(str(tmp_path)), None, str(tmp_path), None, files_per_trigger=MAX_FILES_PER_TRIGGER + 1)


def test_texts_of_parties_are_not_held_for_cases():
    assert {"defendant", "plaintiff"} <= set(NOT_READ) and not {"id", "caption", "cjis", "court_system"} & set(NOT_READ)
