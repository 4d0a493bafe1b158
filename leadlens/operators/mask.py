"""PII-masked previews of published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that hold personal data wherever they are previewed.
MASKED_COLUMNS = ["Email", "Phone", "Address1", "ContactEmail", "ContactPhone", "Body", "LastMessageBody"]
PREVIEW_WIDTH = 80


def mask_value(c):
    """First 4 characters, then min(length - 4, 12) asterisks; 4 or fewer stay."""
    n = F.length(c)
    stars = F.repeat(F.lit("*"), F.least(n - 4, F.lit(12)).cast("int"))
    return F.when(n <= 4, c).otherwise(F.concat(F.substring(c, 1, 4), stars))


def mask_pii(df: DataFrame, width: int = PREVIEW_WIDTH) -> DataFrame:
    """Same rows and columns: personal columns masked, other strings longer
    than ``width`` cut to ``width`` characters plus '...'."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in MASKED_COLUMNS:
            c = mask_value(c)
        elif f.dataType.typeName() == "string":
            c = F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)
