"""Fixed token lists used when reading text fields.

These spellings follow the conventions of common CSV readers (pandas defaults)
so that a table reduced here makes the same decisions a pandas user would expect.
"""

from __future__ import annotations

# Field texts read as missing: the empty string and the default NA spellings of pandas' CSV reader.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Boolean spellings, case and spaces mattering.
BOOL_TOKENS = ("True", "False", "true", "false", "0", "1")
BOOL_TRUE = ("True", "true", "1")
BOOL_FALSE = ("False", "false", "0")

# Boolean spellings compared after lower-casing (no trimming).
BOOL_TOKENS_CI = ("true", "false", "0", "1")
BOOL_TRUE_CI = ("true", "1")
BOOL_FALSE_CI = ("false", "0")

# Spellings a CSV type sniffer reads as a boolean column (no 0/1).
BOOL_WORDS = ("True", "False", "true", "false", "TRUE", "FALSE")

# Whole-field patterns for CSV type inference (Java regular expressions; unlike $, \z excludes a final newline).
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\z"

# Name pattern of identifier columns: one of these whole words in the lower-cased name.
ID_NAME_PATTERN = r"\b(id|uuid|guid|ssn|account|email)\b"

# Bucket that replaces category values outside the kept set.
OTHER = "OTHER"
