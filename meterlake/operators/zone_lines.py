"""Parse and validate a zone CSV file line by line.

Spark's CSV reader silently repairs stray and unclosed quotes. Every report joins to this dimension,
so lines are matched against a strict regex that lets malformed ones be quarantined instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.schemas import ZONE_COLUMNS

# A field is either fully quoted, with inner quotes doubled, or has no quotes. The quantifiers are
# possessive, so that a line of any length matches in linear time and without recursion.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(ZONE_COLUMNS)) + r"\z"


def _unquote_field(field: str) -> Column:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return F.expr(f"""nullif(IF(startswith({field}, '"'), {unquoted}, {field}), '')""")


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into a ``status`` and, if that is 'ok', the four typed zone columns.

    The other statuses are 'blank', 'header' and 'malformed'. Empty fields become null, and all
    other text is preserved as is.
    """
    fields = {
        name: F.regexp_extract("raw_line", _RECORD_PATTERN, group_index)
        for group_index, name in enumerate(ZONE_COLUMNS, start=1)
    }
    status = (
        F.when(F.col("raw_line") == "", "blank")
        .when(F.col("locationid").rlike(r"\A(?i)locationid\z"), "header")
        .when(F.col("locationid").rlike(r"\A[0-9]{1,18}\z"), "ok")
        .otherwise("malformed")
    )
    return (
        lines.withColumns(fields)
        .withColumns({name: _unquote_field(name) for name in ZONE_COLUMNS})
        .withColumn("status", status)
        .selectExpr(
            *lines.columns,
            "status",
            *(
                f"IF(status = 'ok', CAST({name} AS {dtype}), NULL) AS {name}"
                for name, dtype in ZONE_COLUMNS.items()
            ),
        )
    )
