"""Reading, loading, generating, appending and exporting tables."""
