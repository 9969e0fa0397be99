"""Defaults shared by the jobs."""

from __future__ import annotations

from datetime import date

# The business day the jobs report on when no date is given.
DEFAULT_AS_OF = date(2025, 6, 30)
