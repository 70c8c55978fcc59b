"""DataFrame-to-DataFrame operators over watch logs."""
