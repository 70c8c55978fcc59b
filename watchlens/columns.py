"""Column names and types of the watch log and its enrichment."""

# The five columns that describe a view; cleaning and duplicate detection use them.
INPUT_COLUMNS = ["user_id", "video_id", "watch_time_sec", "skip_rate_pct", "watch_date"]

# Columns of a stored view log: the five inputs, the collector's record id and two clocks.
STORED_COLUMNS = [
    "log_id",
    "user_id",
    "video_id",
    "watch_time_sec",
    "skip_rate_pct",
    "watch_date",
    "event_ts",
    "received_ts",
]

# Columns that enrichment appends to every row.
DERIVED_COLUMNS = [
    "watch_segment",
    "skip_segment",
    "engagement_score",
    "video_avg_watch",
    "replay_score",
]

ENRICHED_COLUMNS = STORED_COLUMNS + DERIVED_COLUMNS

STORED_SCHEMA = (
    "log_id BIGINT, user_id BIGINT, video_id STRING, watch_time_sec BIGINT, "
    "skip_rate_pct BIGINT, watch_date DATE, event_ts TIMESTAMP_NTZ, received_ts TIMESTAMP_NTZ"
)

ENRICHED_SCHEMA = (
    STORED_SCHEMA
    + ", watch_segment INT, skip_segment INT, engagement_score BIGINT, "
    "video_avg_watch DOUBLE, replay_score DOUBLE"
)

# Header names used by uploaded CSV and JSON files, mapped to our column names.
UPLOAD_NAMES = {
    "UserID": "user_id",
    "VideoID": "video_id",
    "WatchTime_sec": "watch_time_sec",
    "SkipRate_pct": "skip_rate_pct",
    "Date": "watch_date",
}

# The standard metrics reported per group by most summaries.
STANDARD_METRICS = ["views", "avg_watch", "avg_skip", "avg_engagement", "avg_replay"]
