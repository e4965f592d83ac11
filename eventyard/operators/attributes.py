"""Which attributes events carry: a catalogue of their top-level keys and the kinds of their values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.functions import variants as V

# Strings longer than this are compared by a 256-bit digest, so long texts are not shuffled.
LONGEST_COMPARED = 80


def attribute_catalog(raw: DataFrame) -> DataFrame:
    """One row per event type and top-level attribute found in its rows.

    Columns: event_type, attribute, events (rows that have it), share (of all rows of the type), nulls,
    kinds (of the other values, sorted and joined by commas) and distinct_strings. If a key repeats in an
    object its last value counts; text that is not a JSON object has no keys.
    """
    members = F.try_variant_get(V.parse(F.col("attributes")), "$", "map<string,variant>")
    values = raw.select("event_type", F.explode(members).alias("attribute", "value"))
    name = V.kind(F.col("value"))
    kind = (
        F.when(name == "VOID", F.lit(None))
        .when(name == "STRING", "string")
        .when(name == "BOOLEAN", "boolean")
        .when(name.startswith("ARRAY"), "array")
        .when(name.startswith("OBJECT"), "object")
        .otherwise("number")
    )
    text = V.as_string(F.col("value"))
    compared = F.when(F.length(text) > LONGEST_COMPARED, F.concat(F.lit("digest:"), F.sha2(text, 256))).otherwise(
        F.concat(F.lit("text:"), text)
    )
    found = (
        values.select("event_type", "attribute", kind.alias("kind"), compared.alias("string"))
        # Equal values are counted first, so a common attribute does not fill one task.
        .groupBy("event_type", "attribute", "kind", "string")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("event_type", "attribute")
        .agg(
            F.sum("n").alias("events"),
            F.coalesce(F.sum(F.when(F.col("kind").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.concat_ws(",", F.sort_array(F.collect_set("kind"))).alias("kinds"),
            F.count("string").alias("distinct_strings"),
        )
    )
    totals = raw.groupBy("event_type").agg(F.count(F.lit(1)).alias("total"))
    return found.join(totals, "event_type").select(
        "event_type", "attribute", "events", (F.col("events") / F.col("total")).alias("share"), "nulls", "kinds", "distinct_strings"
    )


ATTRIBUTE_CATALOG_SQL = """
WITH o AS (SELECT event_type, CAST(attributes AS JSON) AS j FROM events_raw
           WHERE json_valid(attributes) AND json_type(attributes) = 'OBJECT'),
k AS (SELECT event_type, e.key AS attribute, e.type AS type, e.value AS value FROM o, json_each(j) e),
t AS (SELECT event_type, count(*) AS total FROM events_raw GROUP BY ALL)
SELECT event_type, attribute, count(*) AS events, count(*) / any_value(total) AS share, count(*) FILTER (WHERE type = 'NULL') AS nulls,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds,
       count(DISTINCT value ->> '$') FILTER (WHERE kind = 'string') AS distinct_strings
FROM (SELECT *, CASE type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                          WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind FROM k)
JOIN t USING (event_type) GROUP BY ALL
"""
