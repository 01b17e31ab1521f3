"""Generic DataFrame operators that return exact results even with heavily skewed keys."""
