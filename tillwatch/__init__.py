"""Card-payment analytics on Spark that turns raw messages into hourly fraud metrics."""

from tillwatch.rules import CURRENT_RULES, EARLIER_RULES, Rules
from tillwatch.sources.warehouse import Warehouse

__all__ = ["CURRENT_RULES", "EARLIER_RULES", "Rules", "Warehouse"]
