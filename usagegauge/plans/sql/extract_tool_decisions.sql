SELECT * FROM x_tool_decisions
