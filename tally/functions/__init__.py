"""Column expressions used by the jobs: audit rules, typed casts, line and token splitting."""
