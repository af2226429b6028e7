SELECT line_id, item_pos, body,
       CASE body
           WHEN 'code_assistant.api_request' THEN 'api_requests'
           WHEN 'code_assistant.tool_decision' THEN 'tool_decisions'
           WHEN 'code_assistant.tool_result' THEN 'tool_results'
           WHEN 'code_assistant.user_prompt' THEN 'user_prompts'
           WHEN 'code_assistant.api_error' THEN 'api_errors'
       END AS target
FROM passed
