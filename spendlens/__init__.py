"""Attribution, ROI analysis, forecasting and budget allocation for retail advertising on Apache Spark."""

from spendlens.config import Config
from spendlens.period import Period
from spendlens.session import build_session

__all__ = ["Config", "Period", "build_session"]
