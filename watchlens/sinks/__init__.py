"""Writers: CSV and JSON Lines exports with exact round trips."""
