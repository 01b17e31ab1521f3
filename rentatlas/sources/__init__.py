"""The landing zone: listings, incident reports, income documents and the two name lookups."""

# By default, a file stream ignores files modified over a week before the newest one. Late-arriving files
# keep their original modification times, so raise the limit to avoid skipping them.
LATE_FILE_OPTIONS = {"maxFileAge": "36500d"}
