"""Multi-step plans: profile, recommend, apply, validate and report."""
