"""Schemas of the input tables and of the intermediate datasets passed between jobs."""

from __future__ import annotations

from collections.abc import Mapping

from ordercast.functions.windows import TRAILING_DAYS, WHOLE_WINDOW

Schema = Mapping[str, str]

# The a_type and score_level codes that have dedicated feature columns.
BROWSE, FOLLOW = 1, 2
SUMMED_ACTION_TYPES = (BROWSE, FOLLOW)
RATED_LEVELS = (1, 2, 3)

PROFILE_SCHEMA = {"user_id": "bigint", "age": "int", "sex": "int", "user_lv_cd": "int"}
ACTION_SCHEMA = {
    "user_id": "bigint",
    "sku_id": "bigint",
    "a_date": "date",
    "a_num": "int",
    "a_type": "int",
}
ORDER = {
    "user_id": "bigint",
    "sku_id": "bigint",
    "o_id": "bigint",
    "o_date": "date",
    "o_area": "int",
    "o_sku_num": "int",
}
COMMENT_SCHEMA = {
    "user_id": "bigint",
    "comment_create_tm": "timestamp_ntz",
    "o_id": "bigint",
    "score_level": "int",
}
EXPORTED_PROFILE_SCHEMA = {**PROFILE_SCHEMA, "nickname": "string"}

_LOAD_METADATA_SCHEMA = {"loaded_at": "timestamp_ntz"}
_FILE_LINE_SCHEMA = {"file_id": "bigint", "file_name": "string", "line_no": "bigint"}

TABLE_SCHEMAS: dict[str, Schema] = {
    "user_profiles": PROFILE_SCHEMA,
    "user_actions": {**ACTION_SCHEMA, **_LOAD_METADATA_SCHEMA},
    "user_orders": {**ORDER, **_LOAD_METADATA_SCHEMA},
    "user_comments": {**COMMENT_SCHEMA, **_LOAD_METADATA_SCHEMA},
    "sku_catalog": {
        "sku_id": "bigint",
        "cate": "int",
        "price": "double",
        "title": "string",
    },
    "outside_scores": {
        "user_id": "bigint",
        "model_name": "string",
        "prob": "double",
        "day_estimate": "double",
    },
    "submissions": {
        "submission_id": "bigint",
        "list_pos": "bigint",
        "user_id": "bigint",
        "pred_date": "date",
    },
    "export_lines": {**_FILE_LINE_SCHEMA, "feed": "string", "line_text": "string"},
    "profile_export_lines": {**_FILE_LINE_SCHEMA, "line_bytes": "binary"},
}

ACTION_FEATURES = sorted(
    f"action_{a_type}_{days}"
    for a_type in SUMMED_ACTION_TYPES
    for days in (WHOLE_WINDOW, *TRAILING_DAYS)
)
ORDER_FEATURES = ["o_sku_sum", "o_area", "max_count"]
COMMENT_FEATURES = [f"score_level_{level}" for level in RATED_LEVELS]
FEATURES = sorted(ACTION_FEATURES + ORDER_FEATURES + COMMENT_FEATURES)

FEATURE_TABLE_SCHEMA = {
    "user_id": "bigint",
    **dict.fromkeys(FEATURES, "bigint"),
    "o_area": "int",
}
LABEL_TABLE_SCHEMA = {"user_id": "bigint", "earliest_date": "date", "bought": "int"}
DAILY_ACTION_SCHEMA = {
    "user_id": "bigint",
    "a_date": "date",
    "a_type": "int",
    "a_num_sum": "bigint",
    "n_rows": "bigint",
    "last_loaded_at": "timestamp_ntz",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema mapping to a Spark DDL string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in schema.items()
    )
