"""Input tables, lookup tables and published output tables."""
