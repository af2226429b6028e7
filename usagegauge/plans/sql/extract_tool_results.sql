SELECT * FROM x_tool_results
