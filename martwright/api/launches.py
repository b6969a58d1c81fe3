"""Flatten JSON arrays of launches, track schema drift and detect changes between snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    map_from_entries,
    map_zip_with,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from martwright.api.documents import FETCH_ORDER, latest_per_url
from martwright.functions import json_values as json
from martwright.functions.parsing import parse_date
from martwright.operators.json_columns import ALLOW_DUPLICATE_KEYS_CONF, with_json_array
from martwright.operators.rows import with_computed_once
from martwright.operators.timeline import Timeline
from martwright.schemas import VARIANT
from martwright.session import settings
from martwright.workspace import materialize

# Launch read schemas, one per job. Leaf fields stay variants until their JSON type is checked.
_LAUNCH_WITH_PAYLOADS_TYPE = """struct<
    launch_id: variant, mission: variant, launch_date: string, success: variant,
    vehicle: struct<name: variant>,
    payloads: array<struct<payload_id: variant, mass_kg: variant, customers: array<string>>>
>"""
_COMPARED_FIELDS_TYPE = "struct<launch_id: variant, mission: variant, success: variant>"
_ALL_FIELDS_TYPE = "map<string, variant>"


def parse_launch_lists(responses: DataFrame, launch_type: str) -> DataFrame:
    """Parse HTTP 200 responses whose body is a single JSON array into a ``launches`` column.

    The result is materialized. Elements are cast individually, so a type mismatch at any depth
    nulls only the mismatched value.
    """
    ok_responses = responses.where("http_status = 200")
    parsed = with_json_array(
        ok_responses, "body", "elements", VARIANT, origin=col("url")
    )
    launches = transform(
        "elements", lambda element: try_variant_get(element, "$", launch_type)
    )
    launch_lists = parsed.where("elements IS NOT NULL").withColumn("launches", launches)
    with settings(responses.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        return materialize(launch_lists.select("url", *FETCH_ORDER, "launches"))


def flatten_payloads(responses: DataFrame) -> DataFrame:
    """Flatten each URL's latest launch list into one typed row per payload.

    A launch without payloads gets one row at position 0. Values of the wrong JSON type become null.
    """
    return (
        latest_per_url(parse_launch_lists(responses, _LAUNCH_WITH_PAYLOADS_TYPE))
        .select("url", posexplode("launches").alias("launch_offset", "launch"))
        .select(
            "*", posexplode_outer("launch.payloads").alias("payload_offset", "payload")
        )
        .select(
            "url",
            expr("launch_offset + 1 AS launch_pos"),
            expr("coalesce(payload_offset + 1, 0) AS payload_pos"),
            json.integer_value(col("launch.launch_id")).alias("launch_id"),
            json.text_value(col("launch.mission")).alias("mission"),
            parse_date(col("launch.launch_date")).alias("launch_date"),
            json.boolean_value(col("launch.success")).alias("success"),
            json.text_value(col("launch.vehicle.name")).alias("vehicle_name"),
            json.text_value(col("payload.payload_id")).alias("payload_id"),
            json.number_value(col("payload.mass_kg")).alias("mass_kg"),
            array_size("payload.customers").alias("customer_count"),
        )
    )


def field_inventory(responses: DataFrame) -> DataFrame:
    """Return occurrences, URL count and first/last seen time per top-level field and JSON type."""
    return (
        parse_launch_lists(responses, _ALL_FIELDS_TYPE)
        .withColumn("launch", explode("launches"))
        .select("url", "fetched_at", explode("launch").alias("field_name", "value"))
        .groupBy("field_name", json.json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("occurrences"),
            count_distinct("url").alias("url_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def diff_snapshots(responses: DataFrame) -> DataFrame:
    """Return the launches added, removed or changed between consecutive snapshots of each URL.

    Snapshots are first pruned to the compared fields, so only those are shuffled, and only once.
    """
    snapshots = _build_snapshots(parse_launch_lists(responses, _COMPARED_FIELDS_TYPE))
    timeline = Timeline(responses, ["url"], FETCH_ORDER)
    snapshot_pairs = timeline.annotate(snapshots, previous={"earlier": col("snapshot")})

    def classify(_launch_id: Column, before: Column, after: Column) -> Column:
        added_or_removed = when(before.isNull(), "added").when(
            after.isNull(), "removed"
        )
        return added_or_removed.when(before != after, "changed")

    diff = map_zip_with(
        map_from_entries("earlier"), map_from_entries("snapshot"), classify
    )
    return (
        snapshot_pairs.select("*", explode(diff).alias("launch_id", "change_kind"))
        .dropna(subset="change_kind")
        .select("response_id", "launch_id", "url", "fetched_at", "change_kind")
    )


def _build_snapshots(df: DataFrame) -> DataFrame:
    """Replace ``launches`` with a ``snapshot`` of the first mission and success per integer id."""

    def to_entry(launch: Column, position: Column) -> Column:
        fields = (
            coalesce(to_json(launch[n]), lit("null")) for n in ("mission", "success")
        )
        launch_id = json.integer_value(launch["launch_id"])
        return struct(launch_id.alias("id"), position, array(*fields).alias("fields"))

    sorted_lists = with_computed_once(
        df, by_id=sort_array(transform("launches", to_entry))
    )
    deduplicated_entries = expr("""
        transform(
            filter(by_id, (it, i) -> it.id IS NOT NULL AND NOT it.id <=> get(by_id, i - 1).id),
            it -> struct(it.id, it.fields)
        )
    """)
    return sorted_lists.select(
        "url", *FETCH_ORDER, deduplicated_entries.alias("snapshot")
    )
