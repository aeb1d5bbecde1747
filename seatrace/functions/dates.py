"""Date expressions: folder-path dates and lenient text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A folder date is a /yyyy/MM/dd/ segment run anywhere in the path.
_FOLDER_DATE = r"/(\d{4}/\d{2}/\d{2})/"
# Overlapping candidates, for paths whose first candidate is not a real date.
_FOLDER_DATE_ALL = r"(?=/(\d{4}/\d{2}/\d{2})/)"


def path_date(path: Column) -> Column:
    """Date spelled by the first ``/yyyy/MM/dd/`` folder run of a path.

    The run needs exactly 4, 2 and 2 digits forming a valid calendar date; a
    path without one (``ais/incoming/x``, ``ais/2021/3/7/x``) gives null.  The
    common case (the first run is a real date) is one search and one cast; only a
    path whose first run is not a date looks at later runs.
    """
    path = F.concat(F.lit("/"), path)  # a relative path may begin with the year
    run = F.regexp_extract(path, _FOLDER_DATE, 1)
    first = F.replace(run, F.lit("/"), F.lit("-")).try_cast("date")
    candidates = F.regexp_extract_all(path, F.lit(_FOLDER_DATE_ALL), F.lit(1))
    valid = F.filter(F.transform(candidates, lambda s: F.try_to_date(s, "yyyy/MM/dd")),
                     lambda d: d.isNotNull())
    return F.coalesce(first, F.when(run != "", F.try_element_at(valid, F.lit(1))))


def text_date(text: Column, *formats: str) -> Column:
    """Parse trimmed date text with the first format that fits; null otherwise.

    The default accepts ``yyyy-MM-dd`` and ``yyyy/MM/dd``.
    """
    formats = formats or ("yyyy-MM-dd", "yyyy/MM/dd")
    trimmed = F.trim(text)
    return F.coalesce(*[F.try_to_date(trimmed, f) for f in formats])


def normalize_dates(df, col: str, *formats: str):
    """Replace a text column by its parsed date (``yyyy/MM/dd`` or ISO)."""
    return df.withColumn(col, text_date(F.col(col), *formats))
