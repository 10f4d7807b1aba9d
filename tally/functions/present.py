"""Presentation helpers: rounding for reports meant to be read.

Stored results keep full precision; round only the copy that is shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def rounded(df: DataFrame, places: int = 3) -> DataFrame:
    """``df`` with every floating-point column rounded to ``places`` decimals."""
    return df.select(
        *[
            F.round(F.col(f.name), places).alias(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
