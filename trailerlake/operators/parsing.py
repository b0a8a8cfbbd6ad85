"""Strict parsing of JSON text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, explode, from_json, lit

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def parse_json_column(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse `json_col` into the struct `output_col`, or null unless it is exactly one JSON object.

    `from_json` returns partial results for truncated input and ignores trailing content. To detect
    both, the text is wrapped in an envelope whose last field is only reached if the text ends where
    the object does. A field of the wrong type becomes null without affecting other fields.
    """
    wrapped_json = concat(lit('{"found":['), json_col, lit('],"closed":true}'))
    envelope_schema = f"found array<struct<{schema}>>, closed boolean, flawed string"
    # The explode blocks predicate pushdown, which would cause the JSON to be parsed again.
    envelope = explode(
        array(from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS))
    )
    is_well_formed = f"""
        _frame.closed AND size(_frame.found) = 1
        AND (_frame.flawed IS NULL OR try_parse_json({json_col}) IS NOT NULL)"""
    return df.withColumn("_frame", envelope).selectExpr(
        "* EXCEPT (_frame)",
        f"IF({is_well_formed}, get(_frame.found, 0), NULL) AS {output_col}",
    )
