"""DataFrame operators: merges, integrity checks, windows, calendars and risk figures."""
