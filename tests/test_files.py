"""Test CSV, JSON and database I/O. The edge-case strings are synthetic."""

import csv
import json

import pytest

from lapledger.operators.ordering import with_row_index
from lapledger.runtime import JOB_ERRORS
from lapledger.sources import files

EDGE_CASE_TEXTS = [
    'a,"b"',
    '"',
    "back\\slash\\",
    r"\N",
    " pad ",
    "two\nlines",
    "cr\rlf\r\n",
    "#hash",
    "Åñé🏁",
    "id",
    "cr\r",
]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.create_text(spark, path, "Å")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "other")
    assert files.read_text(spark, path) == "Å"
