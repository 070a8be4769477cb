"""Note and engagement analytics over the full history of deduplicated events."""
