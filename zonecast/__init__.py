"""Quarter-hour demand forecasting, model monitoring and model governance on Spark."""

from zonecast.errors import MissingInputError
from zonecast.periods import Period
from zonecast.session import get_session, local_session
from zonecast.settings import Settings

__all__ = ["MissingInputError", "Period", "Settings", "get_session", "local_session"]
