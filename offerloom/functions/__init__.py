"""Column expressions whose results do not depend on the session's time zone or ANSI mode."""
