"""String clean-up."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_prefix(col: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``; case-sensitive, nothing trimmed, NULL stays NULL."""
    return F.regexp_replace(col, F.lit("^" + re.escape(prefix)), F.lit(""))
