"""DataFrame -> DataFrame operators for monthly panels."""
