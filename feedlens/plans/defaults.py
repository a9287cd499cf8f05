"""Default dates and experiment settings, used by entry points when the caller omits them.

The CLI does not use these dates: it reads the system clock or requires an explicit date.
"""

from __future__ import annotations

from datetime import date, datetime

from feedlens.operators.experiments import Arms
from feedlens.periods import Period

LOGS_START = date(2023, 8, 21)
NOW = datetime(2023, 10, 20, 18, 7)
RUN_DATE = NOW.date()
COMPLETE_DAYS = Period(LOGS_START, date(2023, 10, 19))
COHORT_DAYS = 30
DROP_DAY = date(2023, 10, 12)

AA_WEEK = Period(date(2023, 9, 21), date(2023, 9, 27))
AA_ARMS = Arms(2, 3)
AB_WEEK = Period(date(2023, 9, 28), date(2023, 10, 4))
AB_ARMS = Arms(1, 2)
RANKING_PAIRS = (Arms(0, 3), AB_ARMS)
PRE_TREATMENT_PERIOD = Period(last=AA_WEEK.last)
GROUPS = (0, 1, 2, 3)
