"""Convert Python values to Spark SQL identifiers, literals and schemas."""

import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_name(name: str) -> str:
    """Return a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_schema(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{sql_name(name)} {data_type}" for name, data_type in columns.items()
    )


def array_literal(values: np.ndarray) -> Column:
    """Build a single literal from a vector or matrix, avoiding ``lit``'s JVM call per element."""
    element_type = "bigint" if np.issubdtype(values.dtype, np.integer) else "double"
    array_type = "array<" * values.ndim + element_type + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), array_type)
