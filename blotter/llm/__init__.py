"""Operators for preparing language-model training text: tokenising, de-duplication,
decontamination, language identification, secret scanning, vector search and scoring."""
