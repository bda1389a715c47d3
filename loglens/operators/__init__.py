"""DataFrame-to-DataFrame operators; each works on tables and, where Spark allows, streams."""
