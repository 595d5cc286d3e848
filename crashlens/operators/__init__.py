"""DataFrame operators of the crash analysis, grouped by subject."""
