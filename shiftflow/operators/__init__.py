"""DataFrame-to-DataFrame operators over landed records and stored tables."""
