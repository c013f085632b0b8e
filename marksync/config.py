"""Job settings.

Every rule that is a business choice rather than a data fact lives here, with the value the
grade-posting jobs use by default. Jobs never read the clock: the run time is ``as_of``
(epoch seconds), so a rerun of the same inputs gives the same outputs.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from decimal import Decimal

# Activity names (compared lower-cased, trailing spaces removed) that mark a final assessment.
# The first six are accepted by both programs; the letter program also accepts the seventh.
FINAL_NAMES_BOTH = (
    "final examination",
    "final exam",
    "final quiz",
    "final capstone",
    "capstone",
    "final project",
)
FINAL_NAMES_LETTER_ONLY = ("final examination verification",)
# Name prefixes that also mark a final assessment (multi-part finals and verification exams).
FINAL_PREFIXES_BOTH = ("final exam part ",)
FINAL_PREFIXES_LETTER_ONLY = ("final exam v",)

# Pass-program courses whose names start with these (case-insensitive) are never posted.
EXCLUDED_FULLNAME_PREFIXES = ("master ",)
EXCLUDED_SHORTNAME_PREFIXES = ("lccon.online", "lcres.online")

# Ledger reason texts written by the settle and backfill steps.
REASON_POSTED = "posted to registrar"
REASON_POSTED_AGAIN = "posted to registrar again"
REASON_SECTION_FETCHED = "csobjectid fetched"
REASON_UNREADABLE = "unreadable response"
# Registrar message meaning the grade is already there; treated as a success.
MESSAGE_ALREADY_GRADED = "[Student already has a final grade]"

# Ledger grades that are withdrawals rather than grades (case-sensitive).
DROP_GRADES = ("Withdrawal", "No Show")

# Free-text date formats accepted for ledger and legacy grade dates, tried in order.
GRADE_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "d MMM yyyy")

# Date text the registrar expects, e.g. "05 Oct 2022".
REGISTRAR_DATE_FORMAT = "dd MMM yyyy"

SECONDS_PER_DAY = 86400


@dataclass(frozen=True)
class Config:
    """Arguments of the posting and reconciliation jobs.

    ``as_of`` defaults to 2025-08-01 00:00 UTC, the close of the term the bundled jobs report
    on; scheduled runs pass their own start time.
    ``letter_lookback_days`` / ``pass_lookback_days``: only learners with evidence newer than
    ``as_of - days`` are posted; ``None`` means no look-back (any time after the epoch).
    """

    as_of: int = 1754006400
    letter_categories: tuple[int, ...] = (1, 2)
    pass_categories: tuple[int, ...] = (3, 4)
    letter_lookback_days: int | None = 60
    pass_lookback_days: int | None = 60
    zone: str = "America/Chicago"
    pass_threshold_percent: Decimal = Decimal("70")
    registrar_method: str = "sis"
    section_page_size: int = 250
    shard: str = "all"
    final_names_both: tuple[str, ...] = FINAL_NAMES_BOTH
    final_names_letter_only: tuple[str, ...] = FINAL_NAMES_LETTER_ONLY
    final_prefixes_both: tuple[str, ...] = FINAL_PREFIXES_BOTH
    final_prefixes_letter_only: tuple[str, ...] = FINAL_PREFIXES_LETTER_ONLY
    excluded_fullname_prefixes: tuple[str, ...] = EXCLUDED_FULLNAME_PREFIXES
    excluded_shortname_prefixes: tuple[str, ...] = EXCLUDED_SHORTNAME_PREFIXES
    drop_grades: tuple[str, ...] = DROP_GRADES
    grade_date_formats: tuple[str, ...] = GRADE_DATE_FORMATS
    extra: dict = field(default_factory=dict, compare=False)

    def with_(self, **changes) -> "Config":
        return replace(self, **changes)

    def cutoff(self, days: int | None) -> int:
        """Evidence must be strictly newer than this epoch second."""
        if days is None:
            return 0
        return self.as_of - SECONDS_PER_DAY * days

    @property
    def letter_cutoff(self) -> int:
        return self.cutoff(self.letter_lookback_days)

    @property
    def pass_cutoff(self) -> int:
        return self.cutoff(self.pass_lookback_days)

    def all_time(self) -> "Config":
        """Same settings with no look-back for either program."""
        return replace(self, letter_lookback_days=None, pass_lookback_days=None)


DEFAULT = Config()
