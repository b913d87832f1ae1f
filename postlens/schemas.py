"""Explicit schemas for the stored tables, so jobs neither depend on schema inference nor incur its cost."""

POINT = "struct<latitude: double, longitude: double>"

FEED_LINE = "line_id bigint, received_at timestamp, payload string"

STATUS = (
    f"id bigint, user_id bigint, text string, geo_location {POINT}, "
    "media_entities array<struct<id: bigint>>, ts timestamp, received_at timestamp"
)
STATUS_COLUMNS = (
    "id",
    "user_id",
    "text",
    "geo_location",
    "media_entities",
    "ts",
    "received_at",
)

POST = f"id bigint, user_id bigint, text string, location {POINT}, has_media boolean, ts timestamp"
POST_COLUMNS = ("id", "user_id", "text", "location", "has_media", "ts")

ARCHIVED_POST = f"{POST}, window_end_ms bigint"
