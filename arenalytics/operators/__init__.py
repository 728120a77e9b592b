"""DataFrame operators: relational work, reports, profiles, tests, models and text."""
