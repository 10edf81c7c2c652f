"""Date constants for the predefined queries. The jobs themselves take dates as arguments."""

from datetime import date, datetime

FIRST_BUSINESS_DAY = date(2021, 1, 1)
LAST_BUSINESS_DAY = date(2023, 3, 31)

# The warehouse's first daily run, and the first run after the last business day.
FIRST_RUN = datetime(2022, 8, 11, 7)
FINAL_RUN = datetime(2023, 4, 1, 7)

# Sentinel value that the source system stores when no date was entered.
PLACEHOLDER_DATE = date(1970, 1, 1)
