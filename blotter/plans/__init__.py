"""Ready-made jobs. Each takes a session and a data folder holding the feed and its
lookups (``incident_reports``, ``offense_codes``, ``offense_taxonomy``, ``model_runs``,
``model_scores``) and returns a DataFrame."""
