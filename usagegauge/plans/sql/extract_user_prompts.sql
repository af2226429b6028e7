SELECT * FROM x_user_prompts
