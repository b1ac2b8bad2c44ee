"""Binary classification metrics, computed for many groups of scored examples at once."""
