"""Payment-routing analytics on Spark: select the best provider per checkout from a log of payment attempts."""

from payroute.settings import DEFAULTS, Settings, TreeLimits

__all__ = ["DEFAULTS", "Settings", "TreeLimits"]
