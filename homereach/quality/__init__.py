"""Data quality reports on missing source data, load validation failures and scoring coverage."""
