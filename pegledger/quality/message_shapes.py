"""Profile the JSON paths and types of each message type over time to detect schema drift.

A renamed or restructured field appears as one path ending and another starting, so the change is
visible before a report silently misses it.
"""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, isnotnull, regexp_replace, udf, when

from pegledger.functions.dates import to_utc_date
from pegledger.functions.json import BODY, JSON_STRING, with_body
from pegledger.session import add_package_to_pythonpath
from pegledger.sources import Sources
from pegledger.sources.schemas import MESSAGE_KEY

UNREADABLE_SHAPE = [("$", "unreadable")]

# Reduce JSON to a skeleton: keep keys, empty string values and truncate numbers to their first digit.
_JSON_TOKEN_PATTERN = (
    rf'({JSON_STRING})\s*+(:)|(")(?:[^"\\]++|\\.)*+(")|-?(\d)[\d.eE+-]*+|\s++'
)
_JSON_TOKEN_REPLACEMENT = "$1$2$3$4$5"
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
}


def message_schema_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct message count and date range per message type, `path` and `json_type`.

    Messages are grouped by JSON skeleton, so the Python UDF runs once per structure rather than per
    message. Null messages, invalid JSON and objects with duplicate keys are marked unreadable.
    """
    messages = with_body(Sources(spark, source_dir).read("tx_messages"), "message")
    skeleton = when(
        isnotnull(BODY),
        regexp_replace("message", _JSON_TOKEN_PATTERN, _JSON_TOKEN_REPLACEMENT),
    )
    add_package_to_pythonpath(spark)
    paths_udf = udf(
        typed_paths, "array<struct<path: string, json_type: string>>", useArrow=True
    )
    date_aggs = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    return (
        messages.withColumns(
            {
                "skeleton": skeleton,
                "first_date": to_utc_date(),
                "last_date": to_utc_date(),
            }
        )
        .select(*MESSAGE_KEY, "message_type", "skeleton", "first_date", "last_date")
        .distinct()
        .groupBy("message_type", "skeleton")
        .agg(count("*").alias("messages"), *date_aggs)
        .select("*", inline(paths_udf("skeleton")))
        .groupBy("message_type", "path", "json_type")
        .agg(F.sum("messages").alias("messages"), *date_aggs)
    )


def typed_paths(skeleton: str | None) -> list[tuple[str, str]]:
    """Return the sorted, distinct (path, type) pairs for all values in a JSON skeleton."""
    try:
        stack, paths = [
            ("$", json.loads(skeleton or "", object_pairs_hook=_require_unique_keys))
        ], set()
    except ValueError:
        return UNREADABLE_SHAPE
    while stack:
        path, value = stack.pop()
        # A JSON escape can decode to an unpaired surrogate, which cannot be encoded as UTF-8.
        paths.add(
            (
                path.encode(errors="replace").decode(),
                _JSON_TYPES.get(type(value), "null"),
            )
        )
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    return sorted(paths)


def _require_unique_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(fields := dict(pairs)) < len(pairs):
        raise ValueError("An object repeats a name")
    return fields
