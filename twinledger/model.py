"""Side names, keys and column names shared by the jobs.

Two systems hold the same history of engine washes. ``left`` is the legacy warehouse and ``right``
its replacement. Extracts contain only strings, which are compared exactly; nulls never match.
"""

LEFT = "left"
RIGHT = "right"
SIDES = (LEFT, RIGHT)

WASH_KEY = ("esn", "wash_date")
WASH_CODES = ("wash_type", "source_type", "engine_family")
WASH_COLUMNS = WASH_KEY + WASH_CODES
# Records with different dates can only be the same wash if they match on these columns.
WASH_SERIES = ("esn", "wash_type")

STATS_KEY = ("esn", "event_date")
STATS_REQUIRED = (*STATS_KEY, "flight_dttm")
# Date columns to which the legacy warehouse appends a time of day.
DATETIME_COLUMNS = ("event_date", "flight_dttm")

# Take-off exhaust temperature margin before and after an event.
MARGIN_PREFIX = "tk_egthdm_"
MARGINS = ("tk_egthdm_bfr", "tk_egthdm_aft")

# The exporter's row index column: its name in a table, and Spark's default name in a CSV file.
INDEX_COLUMNS = ("row_index", "_c0")

# Placeholder serial number that both systems use for unidentified engines.
UNIDENTIFIED_ESN = "99999999"

# Dates fewer than this many days apart may be the same event.
TOLERANCE_DAYS = 7
