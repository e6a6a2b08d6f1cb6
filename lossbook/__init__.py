"""Financial audit of hotel-booking support tickets, built on Spark."""

from lossbook.config import Company, Period, RecoveryPolicy, Thresholds, Tolerances
from lossbook.session import build_session
from lossbook.storage import scratch_scope
from lossbook.tables import InputRejected

__all__ = [
    "Company",
    "InputRejected",
    "Period",
    "RecoveryPolicy",
    "Thresholds",
    "Tolerances",
    "build_session",
    "scratch_scope",
]
