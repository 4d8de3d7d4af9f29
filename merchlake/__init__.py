"""Order, stock and catalog analytics for a merchandise shop, as Spark jobs."""

from merchlake.periods import Period
from merchlake.session import build_session

__all__ = ["Period", "build_session"]
