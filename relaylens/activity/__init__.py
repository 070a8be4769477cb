"""Account activity metrics over the full history: active users, retention, shifts and segments."""
