"""The formatted zone: landing data mapped to canonical neighbourhood ids, joined and typed."""
