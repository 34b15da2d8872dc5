"""Reading and converting real text files. The malformed lines are made up for the tests."""

import json
import random
from pathlib import Path

import pytest
from tastegrid.plans.ordering import join_chunk_summaries
from tastegrid.session import create_local_df

TWO_FILES = {
    "a.txt": "7:\n11,4,2020-01-05\n12,1\n8:\n10:\n12,5,2020-02-11\n",
    "b.txt": "9:\r\n11,2\r\n7:\r\n13,3\r\n5:",
}
EXPECTED_RATINGS = [(11, 7, 4), (11, 9, 2), (12, 7, 1), (12, 10, 5), (13, 7, 3)]


def write_input_files(input_dir: Path, files: dict[str, str]) -> str:
    input_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (input_dir / name).write_bytes(text.encode())
    return str(input_dir)


def test_missing_chunk_summary_raises_instead_of_dropping_lines(spark):
    lines_df = create_local_df(
        spark, [("a.txt", 0), ("a.txt", 1)], "file_name string, chunk bigint"
    )
    with pytest.raises(Exception, match="splits of the input files changed"):
        join_chunk_summaries(lines_df, lines_df.filter("chunk = 0")).count()
