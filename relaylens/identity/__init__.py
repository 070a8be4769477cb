"""Profile history and impersonation detection."""
