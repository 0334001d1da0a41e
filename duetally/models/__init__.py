"""Models that prioritise titles for manual review."""
