"""Splitting delimited lines (comma by default) into fields with JVM expressions.

Extract files enclose a field in double quotes when it holds a comma, and no field
holds a double quote itself. One pass over the line finds its fields: each is a run of
quoted stretches and of characters that neither separate nor quote.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, sep: str = ",") -> Column:
    """The raw fields of a line as ``array<string>``, enclosing quotes removed, nothing trimmed.

    A quote that is never closed reaches to the end of the line.
    """
    mark = re.escape(sep)
    field = mark + rf'((?:[^"{mark}]++|"[^"]*+"?+)*+)'
    # every field then begins with a separator, the first one too
    found = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(field), F.lit(1))
    fields = F.transform(found, lambda f: F.btrim(f, F.lit('"')))
    # most lines have no quotes, and a plain split takes a fraction of the time
    return F.when(line.contains('"'), fields).otherwise(F.split(line, mark, -1))


def field_count(line: Column, sep: str = ",") -> Column:
    """The number of fields on a line."""
    return F.size(split_fields(line, sep))


def header_names(header: Column, sep: str = ",") -> Column:
    """Column names of a header line as ``array<string>``, trimmed and in lower case."""
    return F.transform(split_fields(header, sep), lambda f: F.lower(F.trim(f)))
