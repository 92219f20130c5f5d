"""Parse JSON transfer messages using the declared transfer schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import parse_timestamp
from ledgerloom.sources.outcomes import LOADED, MALFORMED, NO_ID
from ledgerloom.sources.schemas import RAW_TRANSFERS

# Spark's default parser options would accept invalid JSON.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark's parser rejects numbers longer than 1,000 digits, although they are valid JSON.
_LONG_NUMBER_CHARS = 900
_NUMBER_CHAR = r"[-+.\deE]"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NO_LONG_NUMBER = (
    rf'{_STRING}|[^"\d-]++|(?!{_NUMBER_CHAR}{{{_LONG_NUMBER_CHARS}}}){_NUMBER_CHAR}++'
)
_NEXT_LONG_NUMBER = rf"\G((?:{_NO_LONG_NUMBER})*+)({_NUMBER})(?=\s*+[,}}\]])"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding its ``outcome`` and, if 'loaded', its raw transfer columns.

    A payload is 'malformed' unless it is exactly one JSON object, and 'no_id' if it has no transfer
    id. Missing keys and unparseable timestamps become null; extra keys are ignored.
    """
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the payload
    # in an array with a sentinel holding its hash, then check that the sentinel is element two.
    payload_hash = F.xxhash64("payload").cast("string")
    payload = _quote_long_numbers(F.col("payload"))
    wrapped = F.concat(
        F.lit("["), payload, F.lit(',{"_seal":'), payload_hash, F.lit("}]")
    )
    fields = ", ".join(f"{name}: string" for name in [*RAW_TRANSFERS.columns, "_seal"])
    message = F.get("values", 0)
    is_object = message.isNotNull() & (F.get("values", 1)["_seal"] == payload_hash)
    has_id = message["transfer_id"].isNotNull()
    outcome = F.when(is_object, F.when(has_id, LOADED).otherwise(NO_ID)).otherwise(
        MALFORMED
    )
    is_loaded = F.col("outcome") == LOADED
    return (
        messages.withColumn(
            "values", F.from_json(wrapped, f"array<struct<{fields}>>", _STRICT_JSON)
        )
        .withColumn("outcome", outcome)
        .withColumns(
            {name: F.when(is_loaded, message[name]) for name in RAW_TRANSFERS.columns}
        )
        .withColumns(
            {name: parse_timestamp(F.col(name)) for name in RAW_TRANSFERS.instants}
        )
        .drop("values")
    )


def _quote_long_numbers(payload: Column) -> Column:
    """Quote very long numeric values so they parse as strings. Invalid JSON stays invalid."""
    quoted = F.regexp_replace(payload, _NEXT_LONG_NUMBER, '$1"$2"')
    return F.when(F.octet_length(payload) > _LONG_NUMBER_CHARS, quoted).otherwise(
        payload
    )
