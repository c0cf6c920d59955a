"""DuckDB SQL equivalents of the CSV export queries."""

from shelfrank.queries.inputs_sql import (
    BOTH_ORDERS,
    HAS_IDS,
    HASHED_CATALOG,
    VALID_TIME,
    recommendation_ctes,
    comparison_report_sql,
    list_scores_cte,
    signal_ctes,
    split_ctes,
    build_query,
)


def _text_field_sql(column: str) -> str:
    return f"nullif(fields[list_position(header, '{column}')], '')"


def _integer_field_sql(column: str) -> str:
    return f"if(regexp_full_match({_text_field_sql(column)}, '-?[0-9]+'), try({_text_field_sql(column)}::BIGINT), NULL)"


_LOADED = f"""
    lines AS (
        SELECT file_name, line_no, if(
            line_no = min(line_no) OVER (PARTITION BY file_name),
            regexp_replace(line_text, '^' || chr(65279), ''), line_text) AS line_text
        FROM event_csv_lines),
    records AS (
        SELECT file_name, line_no, [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields FROM lines),
    files AS (
        SELECT *, array_to_string([
            name FOR name IN ['visitorid', 'itemid', 'event', 'timestamp']
            IF NOT list_contains(header, name)], ',') AS missing_columns
        FROM (
            SELECT file_name, arg_min(fields, line_no) AS header, count(*) - 1 AS data_lines
            FROM records GROUP BY file_name)),
    loaded AS (
        SELECT file_name, {_integer_field_sql("visitorid")} AS visitorid, {_integer_field_sql("itemid")} AS itemid,
            {_text_field_sql("event")} AS event, {_integer_field_sql("timestamp")} AS timestamp_ms
        FROM records JOIN files USING (file_name) WHERE missing_columns = '' AND {VALID_TIME})"""

LOAD_EVENT_FILES = build_query(
    _LOADED,
    "SELECT visitorid, itemid, event, epoch_ms(timestamp_ms) AS event_time FROM loaded",
)

EVENT_FILE_AUDIT = build_query(
    _LOADED,
    f"""
    SELECT file_name, missing_columns = '' AS is_accepted, missing_columns, data_lines,
        count(timestamp_ms) AS loaded_lines, data_lines - loaded_lines AS rejected_lines,
        count(timestamp_ms) FILTER (NOT ({HAS_IDS})) AS null_id_lines
    FROM files LEFT JOIN loaded USING (file_name)
    GROUP BY file_name, missing_columns, data_lines""",
)

CSV_TO_PREFERENCES = build_query(
    _LOADED,
    signal_ctes("loaded"),
    "SELECT visitorid, itemid, preference AS user_preference_score FROM pairs",
)

CSV_TO_EVALUATION_REPORT = build_query(
    _LOADED,
    split_ctes("loaded"),
    signal_ctes("train"),
    HASHED_CATALOG,
    recommendation_ctes("truth", catalog="hashed"),
    list_scores_cte(BOTH_ORDERS, "list_order", catalog="hashed"),
    comparison_report_sql("list_order", "baseline", "decision")
    + " WHERE EXISTS (FROM scores)",
)
