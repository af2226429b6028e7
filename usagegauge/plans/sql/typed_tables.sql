-- Validation, routing and the seven typed tables, continuing from the CTE
-- events (line_id, file_path, item_pos, log_event_id, body, attributes,
-- scope, resource).  Defines, in order:
--   checked        per event: required-key errors, numeric errors and
--                  warnings, timestamp warning, categorical warnings, time
--   validated      errors, warnings and is_valid of every event
--   passed         the valid events
--   session_info, sessions
--   x_<table>      typed rows of each fact table before the NOT NULL check
--   <table>        the loaded rows (no NULL in a required column)
--   employees      the staff roster
-- A number is optional white space, sign, digits with optional fraction and
-- exponent (single underscores between digits), or nan/inf/infinity.
, checked AS (
    SELECT *,
        CASE body
            WHEN 'code_assistant.api_request' THEN ['session.id', 'user.id', 'event.timestamp', 'model',
                'input_tokens', 'output_tokens', 'cost_usd', 'duration_ms']
            WHEN 'code_assistant.tool_decision' THEN ['session.id', 'user.id', 'event.timestamp',
                'tool_name', 'decision']
            WHEN 'code_assistant.tool_result' THEN ['session.id', 'user.id', 'event.timestamp',
                'tool_name', 'success', 'duration_ms']
            WHEN 'code_assistant.user_prompt' THEN ['session.id', 'user.id', 'event.timestamp',
                'prompt_length']
            WHEN 'code_assistant.api_error' THEN ['session.id', 'user.id', 'event.timestamp', 'error']
            ELSE CAST([] AS VARCHAR[])
        END AS required_keys,
        attributes['event.timestamp'] AS ts_text
    FROM events
),
numbers AS (
    SELECT *,
        list_transform(
            list_filter(['input_tokens', 'output_tokens', 'cache_creation_tokens', 'cache_read_tokens',
                         'duration_ms', 'cost_usd', 'prompt_length', 'attempt', 'tool_result_size_bytes'],
                lambda k: map_contains(attributes, k) AND NOT coalesce(
                    regexp_full_match(attributes[k], '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
                    OR regexp_full_match(attributes[k], '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?(?i:nan|inf|infinity)[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'),
                    false)),
            lambda k: 'invalid_' || k) AS numeric_errors,
        list_transform(
            list_filter(['input_tokens', 'output_tokens', 'cache_creation_tokens', 'cache_read_tokens',
                         'duration_ms', 'prompt_length', 'attempt', 'tool_result_size_bytes'],
                lambda k: map_contains(attributes, k) AND coalesce(
                    (regexp_full_match(attributes[k], '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
                     OR regexp_full_match(attributes[k], '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?(?i:inf|infinity)[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'))
                    AND TRY_CAST(regexp_replace(attributes[k], '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}_]', '', 'g') AS DOUBLE) < 0,
                    false)),
            lambda k: 'Negative value for ' || k || ': ' || attributes[k]) AS numeric_warnings,
        list_transform(list_filter(required_keys, lambda k: NOT map_contains(attributes, k)),
                       lambda k: 'missing_' || k) AS missing_errors,
        list_filter([
            CASE WHEN map_contains(attributes, 'decision')
                      AND NOT coalesce(attributes['decision'] IN ('accept', 'reject'), false)
                 THEN 'Unexpected value for decision: ' || coalesce(attributes['decision'], 'None') END,
            CASE WHEN map_contains(attributes, 'success')
                      AND NOT coalesce(attributes['success'] IN ('true', 'false'), false)
                 THEN 'Unexpected value for success: ' || coalesce(attributes['success'], 'None') END],
            lambda w: w IS NOT NULL) AS categorical_warnings,
        coalesce(regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}\.[0-9]{1,6}Z')
                 AND TRY_CAST(substr(ts_text, 1, 19) AS TIMESTAMP) IS NOT NULL, false) AS ts_strict,
        CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
             THEN TRY_CAST(substr(ts_text, 1, 19) AS TIMESTAMP)
                  + to_microseconds(CAST(rpad(substr(regexp_extract(ts_text, '\.([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT))
                  - to_minutes(CASE regexp_extract(ts_text, '([+-])([0-9]{2}):([0-9]{2})$', 1)
                        WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
                      * (60 * coalesce(TRY_CAST(regexp_extract(ts_text, '([+-])([0-9]{2}):([0-9]{2})$', 2) AS BIGINT), 0)
                         + coalesce(TRY_CAST(regexp_extract(ts_text, '([+-])([0-9]{2}):([0-9]{2})$', 3) AS BIGINT), 0)))
        END AS event_time
    FROM checked
),
validated AS (
    SELECT line_id, file_path, item_pos, log_event_id, body, attributes, scope, resource, event_time,
        CASE WHEN body IS NULL THEN ['missing_body']
             ELSE missing_errors || numeric_errors
        END AS errors,
        CASE WHEN body IS NULL THEN CAST([] AS VARCHAR[])
             ELSE CASE WHEN ts_text IS NOT NULL AND ts_text <> '' AND NOT ts_strict
                       THEN ['Non-standard timestamp format: ' || ts_text]
                       ELSE CAST([] AS VARCHAR[]) END
                  || numeric_warnings
                  || categorical_warnings
        END AS warnings
    FROM numbers
),
flagged AS (
    SELECT *, len(errors) = 0 AS is_valid FROM validated
),
passed AS (
    SELECT * FROM flagged WHERE is_valid
),
session_info AS (
    SELECT line_id, item_pos, log_event_id, event_time,
           attributes['session.id'] AS session_id, attributes['user.id'] AS user_id,
           attributes['user.email'] AS email, attributes['organization.id'] AS organization_id,
           attributes['terminal.type'] AS terminal_type,
           resource['os.type'] AS os_type, resource['os.version'] AS os_version,
           resource['host.arch'] AS host_arch, resource['host.name'] AS host_name,
           resource['service.version'] AS service_version
    FROM passed
),
ranked_session_events AS (
    SELECT *,
           row_number() OVER (PARTITION BY session_id
                              ORDER BY event_time ASC NULLS LAST, log_event_id ASC NULLS FIRST,
                                       line_id, item_pos) AS event_rank,
           min(event_time) OVER (PARTITION BY session_id) AS started_at,
           max(event_time) OVER (PARTITION BY session_id) AS ended_at,
           count(*) OVER (PARTITION BY session_id) AS n_events
    FROM session_info
    WHERE session_id IS NOT NULL AND session_id <> ''
),
sessions AS (
    SELECT session_id, user_id, email, organization_id, terminal_type, os_type, os_version,
           host_arch, host_name, service_version, started_at, ended_at,
           CAST(n_events AS BIGINT) AS event_count
    FROM ranked_session_events
    WHERE event_rank = 1
),
typed AS (
    SELECT line_id, item_pos, body, attributes,
           attributes['session.id'] AS session_id, attributes['user.id'] AS user_id,
           attributes['user.email'] AS email, event_time AS "timestamp",
           map_from_entries(list_transform(
               ['input_tokens', 'output_tokens', 'cache_creation_tokens', 'cache_read_tokens',
                'duration_ms', 'prompt_length', 'attempt', 'tool_result_size_bytes'],
               lambda k: {'key': k, 'value': CASE WHEN regexp_full_match(attributes[k],
                   '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?[0-9](_?[0-9])*[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
                   THEN TRY_CAST(regexp_replace(attributes[k], '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}_]', '', 'g') AS BIGINT) END})) AS whole
    FROM passed
),
x_api_requests AS (
    SELECT line_id, item_pos, session_id, user_id, email, "timestamp",
           attributes['model'] AS model,
           CASE WHEN map_contains(attributes, 'input_tokens') THEN whole['input_tokens'] ELSE 0 END AS input_tokens,
           CASE WHEN map_contains(attributes, 'output_tokens') THEN whole['output_tokens'] ELSE 0 END AS output_tokens,
           CASE WHEN map_contains(attributes, 'cache_creation_tokens') THEN whole['cache_creation_tokens'] ELSE 0 END AS cache_creation_tokens,
           CASE WHEN map_contains(attributes, 'cache_read_tokens') THEN whole['cache_read_tokens'] ELSE 0 END AS cache_read_tokens,
           CASE WHEN NOT map_contains(attributes, 'cost_usd') THEN CAST(0 AS DOUBLE)
                WHEN regexp_full_match(attributes['cost_usd'], '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*[+-]?([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
                THEN CASE WHEN isfinite(TRY_CAST(regexp_replace(attributes['cost_usd'], '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}_]', '', 'g') AS DOUBLE))
                          THEN TRY_CAST(regexp_replace(attributes['cost_usd'], '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}_]', '', 'g') AS DOUBLE) END
           END AS cost_usd,
           CASE WHEN map_contains(attributes, 'duration_ms') THEN whole['duration_ms'] ELSE 0 END AS duration_ms
    FROM typed WHERE body = 'code_assistant.api_request'
),
x_tool_decisions AS (
    SELECT line_id, item_pos, session_id, user_id, email, "timestamp",
           attributes['tool_name'] AS tool_name, attributes['decision'] AS decision,
           attributes['source'] AS source
    FROM typed WHERE body = 'code_assistant.tool_decision'
),
x_tool_results AS (
    SELECT line_id, item_pos, session_id, user_id, email, "timestamp",
           attributes['tool_name'] AS tool_name,
           coalesce(lower(attributes['success']) = 'true', false) AS success,
           CASE WHEN map_contains(attributes, 'duration_ms') THEN whole['duration_ms'] ELSE 0 END AS duration_ms,
           attributes['decision_source'] AS decision_source, attributes['decision_type'] AS decision_type,
           CASE WHEN attributes['tool_result_size_bytes'] IS NULL OR attributes['tool_result_size_bytes'] = ''
                THEN CAST(NULL AS BIGINT) ELSE whole['tool_result_size_bytes'] END AS result_size_bytes
    FROM typed WHERE body = 'code_assistant.tool_result'
),
x_user_prompts AS (
    SELECT line_id, item_pos, session_id, user_id, email, "timestamp",
           CASE WHEN map_contains(attributes, 'prompt_length') THEN whole['prompt_length'] ELSE 0 END AS prompt_length
    FROM typed WHERE body = 'code_assistant.user_prompt'
),
x_api_errors AS (
    SELECT line_id, item_pos, session_id, user_id, email, "timestamp",
           attributes['model'] AS model, attributes['error'] AS error_message,
           attributes['status_code'] AS status_code,
           CASE WHEN map_contains(attributes, 'attempt') THEN whole['attempt'] ELSE 1 END AS attempt,
           CASE WHEN map_contains(attributes, 'duration_ms') THEN whole['duration_ms'] ELSE 0 END AS duration_ms
    FROM typed WHERE body = 'code_assistant.api_error'
),
api_requests AS (
    SELECT * EXCLUDE (line_id, item_pos) FROM x_api_requests
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL AND model IS NOT NULL
      AND input_tokens IS NOT NULL AND output_tokens IS NOT NULL AND cost_usd IS NOT NULL
      AND duration_ms IS NOT NULL
),
tool_decisions AS (
    SELECT * EXCLUDE (line_id, item_pos) FROM x_tool_decisions
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND tool_name IS NOT NULL AND decision IS NOT NULL
),
tool_results AS (
    SELECT * EXCLUDE (line_id, item_pos) FROM x_tool_results
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND tool_name IS NOT NULL AND success IS NOT NULL AND duration_ms IS NOT NULL
),
user_prompts AS (
    SELECT * EXCLUDE (line_id, item_pos) FROM x_user_prompts
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND prompt_length IS NOT NULL
),
api_errors AS (
    SELECT * EXCLUDE (line_id, item_pos) FROM x_api_errors
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
employees AS (
    SELECT email, full_name, practice, level, location FROM staff_roster
)
