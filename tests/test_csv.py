"""CSV reading: exact text, NA spellings, inferred types, lenient parsing and file order."""

from __future__ import annotations

import os

import pytest

# A made-up CSV for the test: NA spellings, doubled quotes, an embedded newline,
# a decimal comma, padded numbers, ISO dates and a bad number after the first rows.
MESSY = (
    "id,amount,code,when,note,flag,mixed\n"
    '1,1.5,007,2024-01-05,"say ""hi""",True,x\n'
    '2,NA,7,2024-01-06 10:00:00,"two\nlines",false,1\n'
    "3,2.25,-3,2024-01-07T08:30:00,plain,1,2\n"
    "4,N/A,+12,,,0,3\n"
    '5,"12,5", 42 ,2024-02-30,#N/A,TRUE,4\n'
)


@pytest.fixture()
def messy(tmp_out):
    path = os.path.join(tmp_out, "messy.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(MESSY)
    return path


def test_type_patterns_refuse_a_final_newline(spark):
    from tablewright.functions import tokens as T

    values = {"12": (True, True, False), "12\n": (False, False, False), "1.5\n": (False, False, False), "2026-03-01\n": (False, False, False), "2026-03-01": (False, False, True)}
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for r in df.collect():
        got = df.where(df.s == r.s).select(*[df.s.rlike(p) for p in (T.INT_PATTERN, T.DECIMAL_PATTERN, T.DATETIME_PATTERN)]).first()
        assert tuple(got) == values[r.s]
