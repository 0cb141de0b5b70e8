"""Marketing performance tracking on Spark: plan tracking, forecasts and publications per account."""

from pacewright.config import Labels, Settings
from pacewright.session import build_session

__all__ = ["Labels", "Settings", "build_session"]
