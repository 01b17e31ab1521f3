"""The KPI star schema for the dashboard: three dimension tables, two fact tables and their derived datasets."""
